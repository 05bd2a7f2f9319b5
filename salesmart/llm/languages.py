"""Language identification by cross-parsing with suffix automata.

A text is cut into phrases, each the longest piece that also occurs somewhere in the
training text of a language. In its own language a text needs few, long phrases. A
suffix automaton of the training text knows all of its pieces, so parsing takes one step
per byte: follow the text while the automaton can, else begin the next phrase. The
language that needs the fewest phrases wins, after dividing by what longer training text
would save (phrases grow as its logarithm).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_slices
from salesmart.session import ship_package

PASSAGES, PASSAGE_CHARS = 100, 400
MODEL_BYTES = 400_000
STRETCH = 256
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Parsing tables of every learned language."""

    languages: list[str]
    """Sorted by code point."""
    classes: np.ndarray
    """The class of each byte: letters have their own, all other ASCII characters share one."""
    tables: list[np.ndarray]
    """For each language, by state + class: the next state, inverted where a new phrase begins."""
    savings: list[float]
    """Logarithm of each language's training length."""


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton, from state 0, for all pieces of ``text``."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new, at = len(edges), last
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in edges[at]:
            edges[at][c] = new
            at = link[at]
        if at >= 0:
            to = edges[at][c]
            if length[to] > length[at] + 1:
                # The pieces up to here end in more places than the longer ones of ``to``: they get their own state.
                copy = len(edges)
                edges.append(dict(edges[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and edges[at].get(c) == to:
                    edges[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return edges


def parsing_table(text: bytes, classes: int) -> np.ndarray:
    """The automaton of ``text`` (class numbers) as a table that restarts where no piece goes on.

    States are multiples of ``classes`` + 1. The last class stands for the end of a text
    and leads back to the start without a new phrase.
    """
    edges, width = suffix_automaton(text), classes + 1
    restart = np.zeros(width, np.int32)
    for c, to in edges[0].items():
        restart[c] = to * width
    table = np.repeat(~restart[None], len(edges), 0)
    rows, columns, to = np.array([(s, c, t) for s, own in enumerate(edges) for c, t in own.items()]).reshape(-1, 3).T
    table[rows, columns] = to * width
    table[:, classes] = 0
    return table.ravel()


def train(texts: dict[str, str]) -> LanguageModel:
    """A model from one training text per language."""
    languages = sorted(texts)
    data = [np.frombuffer(texts[x].lower().encode(), np.uint8) for x in languages]
    known = np.zeros(256, bool)
    for own in data:
        known[own] = True
    known[:97] = known[123:128] = False
    # Class 0: everything in ASCII but letters. Class 1: bytes that no training text has.
    classes = np.where(np.arange(256) < 128, 0, 1).astype(np.int32)
    classes[known] = np.arange(2, 2 + known.sum())
    n = 2 + int(known.sum())
    tables = [parsing_table(classes[own].astype(np.uint8).tobytes(), n) for own in data]
    return LanguageModel(languages, classes, tables, [float(np.log2(len(own) + 2)) for own in data])


def count_phrases(model: LanguageModel, data: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Normalised phrases of each document (rows) in each language; texts are parsed in stretches of ``STRETCH`` bytes."""
    sizes = np.diff(documents)
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, ends = documents[owner] + nth * STRETCH, documents[owner + 1]
    at = starts[None] + np.arange(STRETCH)[:, None]
    steps = np.where(at < ends, model.classes[data[np.minimum(at, max(len(data) - 1, 0))]], np.int32(model.classes.max() + 1)) if len(
        data) else np.zeros((0, 0), np.int32)
    out = np.zeros((len(sizes), len(model.languages)))
    for i, (table, saving) in enumerate(zip(model.tables, model.savings)):
        state, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
        for step in steps:
            to = table[state + step]
            begins = to >> 31
            phrases -= begins
            state = to ^ begins
        out[:, i] = np.bincount(owner, phrases, len(sizes)) * saving
    return out


def learn_languages(labelled: DataFrame, passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS,
                    model_bytes: int = MODEL_BYTES) -> LanguageModel:
    """Learn from the rows of ``labelled`` (text, lang) that have both.

    Each language is learned from at most ``passages`` passages of ``passage_chars``
    characters out of different texts, picked by a hash of the text; with many languages
    each gets less, so that all training text together has about ``model_bytes`` characters.
    """
    rows = labelled.filter("lang is not null and text != ''").select("lang", "text", F.xxhash64("text").alias("hash"))
    place = F.pmod("hash", F.lit(passages))
    # Hashes alone decide which texts are wanted; copies of a text have one hash.
    wanted = rows.groupBy("lang", place.alias("place")).agg(F.min("hash").alias("hash")).select("lang", "hash")
    start = F.pmod(F.shiftright("hash", 20), F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1) + 1
    passage = F.substring("text", start.cast("int"), F.lit(passage_chars))
    found = rows.select("lang", "hash", passage.alias("passage")).join(wanted, ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    texts: dict[str, list[str]] = {}
    for r in sorted(found.collect()):
        texts.setdefault(r.lang, []).append(r.passage)
    share = model_bytes // max(len(texts), 1)
    return train({lang: "\n".join(own)[:share] for lang, own in texts.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text); other columns are ignored.

    Returns ``doc_id``, ``lang_pred`` and ``score``: how many more phrases the next best
    language needs, as a share of its phrases (0 to 1; 1 if only one language is known).
    Whole texts count. Null texts, those without a letter, and all texts under a model
    without languages give ``und`` and 0; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by ``model_bytes``
    names = np.array([*model.languages, UNKNOWN], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, data, documents in text_slices(batch.column(1)):
                n = len(documents) - 1
                best, score = np.full(n, len(model.languages)), np.zeros(n)
                full = np.flatnonzero(np.diff(documents)) if model.languages else []
                if len(full):
                    phrases = count_phrases(model, data, documents)[full]
                    best[full] = phrases.argmin(1)
                    ranked = np.sort(phrases, 1)
                    score[full] = 1 - ranked[:, 0] / ranked[:, 1] if len(model.languages) > 1 else 1.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    return docs.select("doc_id", lettered.alias("text")).mapInArrow(judge, "doc_id long, lang_pred string, score double")
