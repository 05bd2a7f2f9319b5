from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts, with doc_ids from 0 and two sources."""
    def make(texts):
        rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture()
def odd_texts():
    """Null, empty, blank, repeated, non-ASCII and long texts, made up for the tests."""
    words = [f"w{i * i % 97}" for i in range(3000)]
    return [None, "", " \n\t", "one", "one", "Zwei Wörter", "é ́x İstanbul 日本語 👩‍👧", " ".join(words), "x" * 70_000,
            " ".join(words[:300]), " ".join(words[:299]), " ".join(reversed(words[:400])), "a\x00b \x00", "<|endoftext|> it's 3,5"]
