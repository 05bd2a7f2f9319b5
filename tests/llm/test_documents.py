"""Operators on whole documents against brute force over small rows made for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from salesmart.llm import jaccard_join, jobs, mixing, personal_data, quality, secret_scan, url_filter
from salesmart.llm.edit_fingerprints import fingerprint_columns, likeness, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited_copies(n=60, seed=3):
    rng, texts = random.Random(seed), []
    for _ in range(n // 6):
        words = [f"t{rng.randrange(5000)}" for _ in range(rng.choice([4, 12, 80, 400]))]
        for edits in (0, 0, 1, 2, 4, 9):
            own = list(words)
            for _ in range(edits):
                own[rng.randrange(len(own))] = f"e{rng.randrange(9999)}"
            texts.append(" ".join(own))
    return texts


def linked(texts, size, percent):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_linked_groups_equal_brute_force(documents):
    texts = [None, "", "one", "One", *edited_copies()]
    for size, similarity in ((3, 0.9), (5, 0.8)):
        rows = sorted(jaccard_join.link_documents(documents(texts), size, similarity).collect())
        assert [(r.n_shingles, r.component_id) for r in rows] == linked(texts, size, round(100 * similarity))


def test_chains_of_short_texts_stay_whole(documents):
    rng, texts = random.Random(5), []
    for chain in range(150):
        # Each text drops the first word of the one before and adds one at its end.
        words = [f"c{chain}w{i}" for i in range(40)]
        texts += [" ".join(words[i:i + 21]) for i in range(20)]
    rng.shuffle(texts)
    rows = sorted(jaccard_join.link_documents(documents(texts), 3, 0.9).collect())
    assert [(r.n_shingles, r.component_id) for r in rows] == linked(texts, 3, 90)


def test_one_document_of_each_group_stays(documents):
    docs = documents(["a b c d", "a b c d", None, "", "x"])
    kept = jaccard_join.one_per_group(docs, jaccard_join.link_documents(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4] and kept.columns == docs.columns


def test_fingerprints_follow_edits(documents, odd_texts):
    words = [f"v{i * 7 % 1009}" for i in range(600)]
    texts = [*odd_texts, " ".join(words), " ".join([*words[:450], *map(str, range(150))]), " ".join(map(str, range(9000, 9600)))]
    prints = fingerprint_columns(documents(texts).select("doc_id", "text"), {"text": "fingerprint"}).cache()
    by_id = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert by_id[3] == by_id[4] and by_id[0] == by_id[1] == "f" * 256
    n = len(odd_texts)
    a, b = prints.toDF("i", "a"), prints.toDF("j", "b")
    near = {(r.i, r.j): r.s for r in a.join(b, a.i < b.j).select("i", "j", likeness(a.a, b.b).alias("s")).collect()}
    assert near[n, n + 1] > 0.4 and near[n, n + 2] < 0.1
    assert (4, 3) in {(r.doc_id, r.match_id) for r in similar_documents(prints).collect()}


def test_mix_reaches_its_targets(documents):
    docs = documents([None, "", *(" ".join(["w"] * (i % 37 + 1)) for i in range(300))])
    rows = mixing.mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-6
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    assert mixing.take_documents(docs, mixing.mix_sources(docs)).columns == docs.columns


def test_copied_examples_are_not_live(documents):
    # Made-up credentials: the first is in three sources, the second in one.
    texts = ['token = "aaaabbbbccccdddd1111"'] * 5 + ['é password: "Zk3vQ9xT7mB2wL5p" end', None, ""]
    docs = documents(texts)
    found = secret_scan.find_secrets(docs)
    live = {r.doc_id: r.live for r in found.filter("kind = 'assign'").collect()}
    assert live == {**dict.fromkeys(range(5), False), 5: True}
    span = found.filter("doc_id = 5").first()
    assert texts[5][span.start:span.end] == 'password: "Zk3vQ9xT7mB2wL5p'
    masked = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(docs, found).collect()}
    assert masked[5] == 'é password: "[secret]" end' and masked[0] == texts[0] and masked[6] is None


def test_personal_data(documents):
    # Made-up addresses and numbers.
    texts = ["mail a.b@mail.example.com or 10.1.2.300", "call +1 (555) 010-2030 at 10.1.2.3", "card 4539 5787 6362 1486", None, "é@b.c"]
    rows = {r.doc_id: r for r in personal_data.span_report(personal_data.find_personal_data(documents(texts))).collect()}
    assert [(rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) for i in range(5)] == [
        (1, 0, 0, 0), (0, 1, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert rows[0].spans.startswith("email:5:25")


def plain_spans(text):
    """All base spans and spelled-out addresses by the plain patterns, which take quadratic time on long words."""
    digits = lambda s: [int(c) for c in s if c.isdigit()]
    luhn = lambda d: sum(sum(divmod(x * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) < 256),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    base = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))
    spelled = r"[A-Za-z0-9._-]+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]+(?: ?[\[(](?:dot|DOT)[\])] ?[A-Za-z0-9-]+)+"
    inside = lambda i: 0 <= i < len(text) and text[i].isalnum()
    return base, [(m.start(), 5, m.end()) for m in re.finditer(spelled, text) if not inside(m.start() - 1) and not inside(m.end())
                  and not any(a < m.end() and m.start() < b for a, _, b in base)]


def test_personal_spans_equal_the_plain_patterns():
    # Random strings of made-up pieces; none is a real address or number.
    rng, pieces = random.Random(7), ["ab", "-", "_", ".", " ", "(at)", "[AT]", "(dot)", "@", "é", "+1", "4539 5787", " 6362 1486", "10.1", "7", "(", ")"]
    kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randint(3, 14)))
        found, (base, spelled) = personal_data.find_spans(text), plain_spans(text)
        assert [s for s in found if s[1] < 4] == base and [s for s in found if s[1] == 5] == spelled, text
        kinds.update(kind for _, kind, _ in found)
    assert kinds == set(range(6))
    for text in ("x" * 1_000_000 + "(at)", "1234567890, a@b.example " * 40_000):
        assert {kind for _, kind, _ in personal_data.find_spans(text)} <= {0, 4}


def test_quality_on_held_out_documents(spark, small):
    docs, labels = spark.read.parquet(f"{small}/documents.parquet"), spark.read.parquet(f"{small}/labels.parquet")
    judged = quality.judge_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = judged.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed").toPandas()
    assert (held_out.kept == (held_out.quality == 1)).mean() > 0.95
    assert quality.judge_quality(docs, labels.limit(0)).filter("kept = base_failed").count() == 0


def test_longest_url_entry_wins(spark):
    pages = spark.createDataFrame([(1, "http://A.b.org/x/1?q"), (2, "https://b.org"), (3, None), (4, "b.org/x/"), (5, "x://bb.org/x/")],
                                  "page_id long, url string")
    rows = [tuple(r) for r in url_filter.judge_urls(pages, [("org/", True), ("b.org/x/", False)]).orderBy("page_id").collect()]
    assert rows == [(1, "a.b.org", "/x/1", "b.org/x/", "block"), (2, "b.org", "", None, "allow"), (3, "", "", None, "allow"),
                    (4, "", "", None, "allow"), (5, "bb.org", "/x/", "org/", "allow")]


def test_block_list_is_read_from_its_file(spark, scratch_dir):
    # Made-up hosts.
    urls = ["http://www.junk.example/a", "http://shop.example/ads/1", "http://shop.example/", "http://sub.example.org/en/1"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    lines = ["# hosts", "", " Junk.example ", "shop.example/ads/", "example.org"]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch_dir}/blocked")
    rows = jobs.url_verdicts(spark, scratch_dir, f"{scratch_dir}/blocked").orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block", "block", "allow", "block"]


def test_forest_finds_outliers():
    rng = np.random.default_rng(0)
    forest = quality.IsolationForest(rng.normal(size=(2000, 3)) ** 2)
    assert forest.scores(np.full((1, 3), 40.0))[0] > forest.scores(rng.normal(size=(500, 3)) ** 2).max()
