"""Hashed word and character n-gram features of distinct words, as flat numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripscope.llm.text import mixed, stable_hashes


class Features(NamedTuple):
    """Feature ``bucket[i]`` belongs to word ``word[i]``; ``n_words`` words in all."""

    word: np.ndarray
    bucket: np.ndarray
    n_words: int

    def word_sums(self, table: np.ndarray) -> np.ndarray:
        """Per word, the summed rows of ``table`` (buckets by columns) over its features."""
        return np.stack([np.bincount(self.word, table[self.bucket, k], self.n_words) for k in range(table.shape[1])], 1)

    def per_word(self) -> np.ndarray:
        """The number of features of each word."""
        return np.bincount(self.word, minlength=self.n_words)


def features(words: pa.Array, buckets: int, grams: tuple[int, ...], affixes: tuple[int, ...] = ()) -> Features:
    """Each word itself, its n-grams of bytes between ``<`` and ``>``, and its first and last bytes, hashed."""
    marked = pc.binary_join_element_wise("<", words, ">", "").cast(pa.binary())
    offsets = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset : marked.offset + len(marked) + 1].astype(np.int64)
    data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(data))  # bytes from here to the end of the word
    found_word, found_hash = [np.arange(len(words))], [stable_hashes(words)]
    spread = mixed(data + np.uint64(257))
    for n in sorted({*grams, *affixes}):
        if len(data) < n:
            continue
        h = np.zeros(len(data) - n + 1, np.uint64)
        for k in range(n):
            h = h * np.uint64(0x100000001B3) + spread[k : len(data) - n + 1 + k]
        h = mixed(h + np.uint64(n))
        if n in grams:
            at = np.flatnonzero(left[: len(h)] >= n)
            found_word.append(owner[at])
            found_hash.append(h[at])
        if n in affixes:
            long = np.flatnonzero(sizes >= n)
            for seed, at in ((1, offsets[:-1][long]), (2, offsets[1:][long] - n)):
                found_word.append(long)
                found_hash.append(mixed(h[at] + np.uint64(seed)))
    return Features(np.concatenate(found_word), (np.concatenate(found_hash) % np.uint64(buckets)).astype(np.int64), len(words))
