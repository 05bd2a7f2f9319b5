"""Token files, packing and length totals against plain encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import packing, token_files, token_lengths
from salesmart.llm.token_ids import default_tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def plain(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]


def test_token_files_give_back_every_id(spark, documents, odd_texts, scratch_dir):
    token_files.write_token_files(documents(odd_texts), f"{scratch_dir}/ids", default_tokenizer())
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/ids").collect())
    expected, start = [], 0
    for i, ids in enumerate(plain(odd_texts)):
        expected.append((i, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in rows] == expected
    shard = spark.read.parquet(f"{scratch_dir}/ids").first().asDict()
    first = shard["doc_ids"][0]
    assert token_files.read_document(shard, 0).tobytes() == expected[first][3]


def test_frequent_pairs_are_replaced():
    ids = np.tile(np.array([5, 6, 7, 8, 1]), 400)
    ends = np.arange(5, len(ids) + 1, 5)
    symbols, symbol_ends, rules = token_files.compress(ids, ends)
    grammar = token_files.Grammar(9, rules, token_files.rule_lengths(9, rules))
    assert len(symbols) < len(ids) / 2 and len(symbol_ends) == len(ends)
    assert (grammar.expand(symbols) == ids).all()


def test_packing_covers_every_id_once(documents, odd_texts):
    ids = plain(odd_texts)
    pieces = packing.pack_documents(documents(odd_texts), default_tokenizer(), 256).collect()
    documents_seen, sequences = {}, {}
    for p in pieces:
        assert bytes(p.ids) == ids[p.doc_id][p.start:p.start + p.length].tobytes() and p.doc_tokens == len(ids[p.doc_id])
        documents_seen.setdefault(p.doc_id, []).append((p.start, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in (*documents_seen.values(), *sequences.values()):
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
    sizes = [sum(n for _, n in s) for s in sequences.values()]
    assert len(documents_seen) == len(ids) and all(n <= 256 and n & (n - 1) == 0 for n in sizes)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = grid[np.argsort(packing.hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_totals_for_context_limits(documents, odd_texts):
    lengths = [len(i) for i in plain(odd_texts)]
    totals = token_lengths.context_totals(token_lengths.length_histogram(documents(odd_texts), default_tokenizer()))
    for limit in (1, 3, 299, 10**6):
        assert token_lengths.truncated_total(totals, limit).first().tokens == sum(min(n, limit) for n in lengths)
    assert token_lengths.length_quantile(totals, 0.5).first().n_tokens == sorted(lengths)[(len(lengths) - 1) // 2]
    for r in totals.collect():
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)


def test_empty_tables(documents, spark, scratch_dir):
    none = documents(["x"]).limit(0)
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert token_lengths.length_histogram(none, default_tokenizer()).count() == 0
    token_files.write_token_files(none, f"{scratch_dir}/none", default_tokenizer())
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
