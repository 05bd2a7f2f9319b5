"""Token ids of whole texts, encoded once per distinct word.

The tokenizer drops white space before it looks at anything else, so no token
reaches over a space or a line break and a text's ids are its words' ids in
order. Words repeat far more often than texts do: each task encodes a word when
it first meets it and copies its ids afterwards. The result equals encoding the
whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.words import text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SLICE_BYTES = 4 << 20
MAX_CACHED_CHARS = 32
MAX_CACHED_WORDS = 600_000
_GROUP = 100


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, whose tasks share its words."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    ``path`` is the tokenizer's JSON file. At most ``MAX_CACHED_WORDS`` words of up
    to ``MAX_CACHED_CHARS`` characters are remembered, the first that are met; the
    others are encoded again in each slice.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self.id_type = "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._starts = np.zeros(1, np.int64)
        # NUL is a token of its own; between words, it shows where each one's ids end.
        (self._nul,) = self._tokenizer.encode("\0", add_special_tokens=False).ids

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in one array, and each word's number of ids."""
        if any("\0" in w for w in words):
            ids = self._encode(words)
            return np.concatenate(ids), np.array([len(x) for x in ids], np.int64)
        ids = np.concatenate(self._encode(
            [" \0 ".join([*words[i:i + _GROUP], ""]) for i in range(0, len(words), _GROUP)]))
        cuts = np.flatnonzero(ids == self._nul)
        return ids[ids != self._nul], np.diff(cuts, prepend=-1) - 1

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct words: an array of ids, and each word's first id and number of ids in it."""
        at = np.fromiter((self._known.get(w, -1) for w in words), np.int64, len(words))
        unseen = np.flatnonzero(at < 0)
        lengths = self._starts[at + 1] - self._starts[at] if len(self._known) else np.zeros(len(at), np.int64)
        starts, all_ids = self._starts[at], self._ids
        if len(unseen):
            new = [words[i] for i in unseen]
            ids, counts = self._encode_words(new)
            after = np.cumsum(counts)
            lengths[unseen], starts[unseen] = counts, len(self._ids) + after - counts
            all_ids = np.concatenate([self._ids, ids])
            room = MAX_CACHED_WORDS - len(self._known)
            keep = next((i for i, w in enumerate(new[:room]) if len(w) > MAX_CACHED_CHARS), min(room, len(new)))
            if keep > 0:
                self._known.update(zip(new[:keep], range(len(self._known), len(self._known) + keep)))
                self._starts = np.concatenate([self._starts, len(self._ids) + after[:keep]])
                self._ids = all_ids[:self._starts[-1]].copy()
        return all_ids, starts, lengths

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start.

        The second array has one more entry than there are texts. A null is an
        empty text. ``end_id``, if given, follows each text's ids.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        if isinstance(coded, pa.ChunkedArray):
            coded = coded.combine_chunks()
        distinct = coded.dictionary.to_pylist()
        # Short words first: only a prefix of the new words is remembered.
        order = sorted(range(len(distinct)), key=lambda i: len(distinct[i]) > MAX_CACHED_CHARS)
        ids, starts, lengths = self._word_ids([distinct[i] for i in order])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        at = place[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = lengths[at]
        after = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(starts[at] - after[:-1], lengths) + np.arange(after[-1])
        ids, ends = ids[source], after[words.offsets.to_numpy() - words.offsets[0].as_py()]
        if end_id is not None:
            ids, ends = np.insert(ids, ends[1:], np.uint32(end_id)), ends + np.arange(len(ends))
        return ids, ends

    def encode_slices(self, texts: pa.Array, end_id: int | None = END_ID) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``encode`` for slices of about ``SLICE_BYTES``, each with its first text's index."""
        for first, _, offsets in text_slices(texts, SLICE_BYTES):
            yield first, *self.encode(texts.slice(first, len(offsets) - 1), end_id)
