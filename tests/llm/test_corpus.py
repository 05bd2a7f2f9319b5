"""Manifest, collocations and language identification against brute force and held-out documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from salesmart.llm import collocations, jobs, languages, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, n int"


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([hashed(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, at):
    out = []
    for level in tree[:-1]:
        first = at // 8 * 8
        out.append("".join(level[first:at] + level[at + 1:first + 8]))
        at //= 8
    return out


def proofs(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    groups = defaultdict(list)
    for r in rows:
        groups[r.lang].append(r)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: sorted(groups[x], key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r))) for x in names}
    trees = {x: levels([leaf(r) for r in groups[x]]) for x in names}
    top = levels([trees[x][-1][0] for x in names])
    return [(r.doc_id, leaf(r), trees[x][-1][0], top[-1][0], hashed(*siblings(trees[x], i), *siblings(top, k)))
            for k, x in enumerate(names) for i, r in enumerate(groups[x])]


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_manifest_equals_brute_force(spark, odd_texts, scratch_dir):
    # More than two blocks in one language, single documents, null ids and extra columns with clashing names.
    rows = [(i, odd_texts[i % len(odd_texts)], ["en", "de", None, ""][i % 4] if i < 40 else "en", f"s{i % 3}", i, "x", 1) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None, None, None), (1300, "alone", "zz", None, 5, None, 2)], SCHEMA)
    root = manifest.write_manifest(docs, f"{scratch_dir}/manifest")
    got = manifest.check_documents(docs, f"{scratch_dir}/manifest")
    expected = proofs(docs.collect())
    assert in_order(got.select("doc_id", "leaf", "subroot", "root", "proof_sha256").collect()) == in_order(expected)
    assert got.filter("verified and folded_root = root").count() == len(expected) and expected[0][3] == root


def test_changed_missing_and_new_documents_are_found(documents, scratch_dir):
    docs = documents([f"text {i}" for i in range(30)])
    manifest.write_manifest(docs, f"{scratch_dir}/manifest")
    now = docs.filter("doc_id != 3").withColumn("text", F.when(F.col("doc_id") == 4, "Text").otherwise(F.col("text")))
    now = now.unionByName(docs.limit(1).withColumn("doc_id", F.lit(99).cast("long")))
    wrong = {r.doc_id: (r.leaf is None, r.folded_root is None) for r in manifest.check_documents(now, f"{scratch_dir}/manifest").collect()
             if not r.verified}
    assert wrong == {3: (False, True), 4: (False, False), 99: (True, True)}


def test_manifest_of_nothing(documents, scratch_dir):
    none = documents(["x"]).limit(0)
    assert manifest.write_manifest(none, f"{scratch_dir}/none") == ""
    assert manifest.check_documents(none, f"{scratch_dir}/none").count() == 0


def test_block_addresses_are_a_permutation():
    for height in range(5):
        places = manifest.addresses(height)
        assert [len(p) for p in places] == [8 ** d for d in range(height + 1)]
        assert sorted(x for p in places for x in p) == list(range(sum(map(len, places))))


def phrases(rows, min_count, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    for lang, f in counts.items():
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i:i + k]]}
        scored = []
        for p in frequent - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark, small, odd_texts):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("lang", "text", F.lit(1).alias("n"), F.lit("x").alias("words"))
    odd = spark.createDataFrame([(x, t, 1, "x") for t in [*odd_texts, "No. New York, new york", "a b a b a b a\tb"] for x in ("en", None)], docs.schema)
    docs = docs.unionByName(odd)
    rows = [(r.lang, r.text) for r in docs.collect()]
    # Small groups split frequent beginnings over several trees.
    for min_count, top, group in ((2, 500, 300), (10, 5, 1 << 19)):
        got = collocations.mine_collocations(docs, min_count, top, group).collect()
        assert sorted(map(tuple, got)) == phrases(rows, min_count, top)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, medium):
    judged = jobs.document_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    held_out = judged.filter("held_out").toPandas()
    assert len(held_out) > 100 and (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.score.between(0, 1).all()


def test_texts_without_a_language(documents, odd_texts):
    docs = documents(odd_texts)
    model = languages.train({"en": "one and the other", "de": "zwei wörter und mehr"})
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_languages(docs, model).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0) and found[3] == found[4] and found[5][0] == "de"
    none = languages.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(docs, none).collect()} == {"und"}
    assert languages.identify_languages(docs.limit(0), model).count() == 0


def test_phrases_are_the_longest_matches():
    text, parsed = b"\x02\x03\x02\x04\x03\x02", [2, 3, 2, 2, 4, 3, 5, 2]
    table, state, phrases_begun = languages.parsing_table(text, 6), 0, 1
    for c in parsed:
        to = table[state + c]
        phrases_begun += to < 0
        state = to if to >= 0 else ~to
    # 2 3 2 | 2 4 3 | 5 (unknown) | 2 goes on from the start
    assert phrases_begun == 3
