"""Personal data in texts, by weak supervision.

Patterns report e-mail and IP addresses, card and phone numbers. Further number runs
and spelled-out addresses are only proposed. Labelers that look at a span's form, at
lists of known prefixes and at the words before it vote on every span. Expectation
maximisation estimates from their agreement how reliable each labeler is, and its
verdicts train a logistic classifier that decides which proposed spans are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_slices
from salesmart.session import new_work_dir, ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "contact")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_DOMAIN = re.compile(r"[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]+(?: ?[\[(](?:dot|DOT)[\])] ?[A-Za-z0-9-]+)+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Words that announce personal data, and words that announce other numbers.
PRIVATE_WORDS = re.compile(
    r"\b(?:phone|tel|telephone|mobile|cell|fax|call|whatsapp|e-?mail|mail|contact|card|visa|mastercard|iban|account|ssn|passport|ip)\b", re.I)
OTHER_WORDS = re.compile(r"\b(?:isbn|issn|doi|order|invoice|item|part|version|page|no|nr|sku|serial|sum|total)\b", re.I)
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "35", "36", "38")
CONTEXT_CHARS = 40
LABELERS = 4


def luhn(digits: str) -> bool:
    """True if the digits' check sum is right."""
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _name_start(text: str, end: int, done: int, marks: str) -> int:
    """Where the run of ASCII letters, digits and ``marks`` before ``end`` starts, not before ``done``."""
    first = end
    while first > done and (text[first - 1] in marks or text[first - 1].isascii() and text[first - 1].isalnum()):
        first -= 1
    return first


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Found from the @ outwards, so that long words without one cost nothing.
    done, at = 0, text.find("@")
    while at >= 0:
        first = _name_start(text, at, done, "._%+-")
        m = _DOMAIN.match(text, at) if first < at else None
        if m:
            yield first, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def _spelled_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Addresses like ``name (at) host (dot) org``, found from the bracket outwards."""
    done = 0
    for m in _SPELLED_DOMAIN.finditer(text):
        end = m.start() - (m.start() > done and text[m.start() - 1] == " ")
        first = _name_start(text, end, done, "._-")
        if first < end:
            yield first, m.end()
            done = m.end()


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every base and proposed span, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    numbers = []
    if "." in text:
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p) < 256 for p in m[0].split(".") if len(p) < 400)
                  and max(len(p.lstrip("0")) for p in m[0].split(".")) < 4]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() < 9:
            continue
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
        elif 9 <= len(digits) <= 19:
            numbers.append((m.start(), 4, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    numbers += [(a, 5, b) for a, b in _spelled_addresses(text)]
    # A proposed span inside a reported one, or inside a longer word, is no span of its own.
    word = lambda i: 0 <= i < len(text) and text[i].isalnum()
    taken = sorted(spans)
    starts, reach = [a for a, _, _ in taken], [0, *accumulate((b for _, _, b in taken), max)]
    for a, kind, b in numbers:
        if not word(a - 1) and not word(b) and reach[bisect_left(starts, b)] <= a:
            spans.append((a, kind, b))
    return sorted(spans)


def votes(text: str, start: int, kind: int, end: int) -> int:
    """The labelers' votes as base-3 digits: 0 against, 1 no opinion, 2 for."""
    span, digits = text[start:end], _NOT_DIGIT.sub("", text[start:end])
    before = text[max(0, start - CONTEXT_CHARS):start]
    form = 2 if kind in (0, 3, 5) or kind == 1 and not digits.startswith("0") or kind == 2 else 1
    if kind == 4:
        form = 2 if len(digits) in (10, 16) else 1 if len(digits) in (9, 11, 15) else 0
    check = 1 if kind not in (2, 4) else 2 if luhn(digits) else 0
    if kind == 1:
        listed = 0 if span.startswith(("0.", "127.", "255.")) else 2
    elif kind in (2, 4):
        listed = 2 if digits.startswith(CARD_PREFIXES) and len(digits) in (15, 16) else 1
    else:
        listed = 2 if kind == 3 or re.search(r"\b(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)\Z", span, re.I) else 1
    context = 2 if PRIVATE_WORDS.search(before) else 0 if OTHER_WORDS.search(before) else 1
    return ((form * 3 + check) * 3 + listed) * 3 + context


def _vote_matrix(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes // 3 ** i % 3 for i in range(LABELERS - 1, -1, -1)], 1)


def estimate_labels(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How likely spans with these votes are personal data, and each labeler's reliability.

    ``counts`` says how many spans have each combination of votes. Votes are taken to
    depend only on the truth; the first guess is their majority.
    """
    vote = _vote_matrix(codes)
    share = 1 / (1 + np.exp(-(vote - 1).sum(1) * 1.5))
    for _ in range(rounds):
        chance = np.empty((2, LABELERS, 3))
        for truth, weight in enumerate((counts * (1 - share), counts * share)):
            for v in range(3):
                chance[truth, :, v] = (weight[:, None] * (vote == v)).sum(0) + 1
        chance /= chance.sum(2, keepdims=True)
        prior = np.clip((counts * share).sum() / max(counts.sum(), 1), 0.01, 0.99)
        odds = np.log(prior / (1 - prior)) + sum(
            np.log(chance[1, i, vote[:, i]] / chance[0, i, vote[:, i]]) for i in range(LABELERS))
        share = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return share, chance[1, :, 2] / (chance[1, :, 2] + chance[0, :, 2])


def train_classifier(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic classifier for soft labels, by gradient steps with a small penalty."""
    x = np.concatenate([features, np.ones((len(features), 1))], 1)
    w, share = np.zeros(x.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(steps):
        w -= 2.0 * (x.T @ (share * (1 / (1 + np.exp(-x @ w)) - labels)) + 1e-4 * w)
    return w


def _features(kinds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    vote = _vote_matrix(codes)
    return np.concatenate([(vote == 2).astype(float), (vote == 0).astype(float), np.eye(len(KINDS))[kinds]], 1)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns ``doc_id`` and ``spans``, an array of (start, kind, end, votes) ordered by
    start and kind; kinds are indexes of ``KINDS``, offsets count characters. Every base
    span is kept; of the others, those that the classifier accepts. All spans of all
    documents take part in the estimates, as counts per combination of kind and votes, of
    which there are a few hundred. Null and empty texts have no spans; repeated rows get
    the same ones; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("votes", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, offsets in text_slices(batch.column(1)):
                rows = [[{"start": a, "kind": k, "end": b, "votes": votes(t, a, k, b)} for a, k, b in find_spans(t or "")]
                        for t in batch.column(1).slice(first, len(offsets) - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows)), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    path = new_work_dir(spark, "personal-data") + "/spans"
    docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<start:long,kind:int,end:long,votes:int>>").write.parquet(path)
    found = spark.read.parquet(path)
    seen = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().orderBy("kind", "votes").toPandas()
    kinds, codes, counts = (seen[c].to_numpy().astype(np.int64) for c in ("kind", "votes", "count"))
    accepted = F.array().cast("array<int>")
    if len(seen):
        labels, _ = estimate_labels(codes, counts)
        features = _features(kinds, codes)
        weights = train_classifier(features, labels, counts)
        good = np.concatenate([features, np.ones((len(features), 1))], 1) @ weights > 0
        accepted = F.array(*[F.lit(int(k * 100 + c)) for k, c in zip(kinds[good], codes[good])]).cast("array<int>")
    return found.select("doc_id", F.filter("spans", lambda s: (s["kind"] < len(BASE_KINDS)) | F.array_contains(
        accepted, s["kind"] * 100 + s["votes"])).alias("spans"))


def span_report(found: DataFrame) -> DataFrame:
    """One row per document with the number of base spans of each kind and the places of all."""
    names = F.array(*map(F.lit, KINDS))
    places = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)],
        F.sha2(places(F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        places("spans").alias("spans"))
