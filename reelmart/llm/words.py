"""Tokenize a batch of texts into flat arrays of words.

Words are delimited by ASCII whitespace. Several arrays here are segmented by ``offsets``: segment
``i`` spans the elements from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges of length ``sizes[i]`` starting at each ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions in any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas)[:-1] > 0


def join_with_spaces(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join words with spaces, padding both ends; return the UTF-8 bytes and the space offsets."""
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    joined = pc.binary_join(word_list, b" ")[0].as_py()
    return b" " + joined + b" ", sizes_to_offsets(
        pc.binary_length(words).to_numpy() + 1
    )


class TokenizedTexts:
    """The words of a batch of texts, flattened in order; ``offsets`` marks the text boundaries."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        self.all = tokens.values if is_word.all() else tokens.values.filter(is_word)
        self.offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]

    def __len__(self) -> int:
        return len(self.all)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.all.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def text_nos(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word sliding window that fits in one text."""
        return ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash, stable across batches, of each window in :meth:`window_starts`."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]
        hashes = np.zeros(max(len(self) - width + 1, 0), np.uint64)
        for position in range(width):
            multiplier = np.uint64(xxh3_64_intdigest(str(position).encode()) | 1)
            hashes += word_hashes[position : position + len(hashes)] * multiplier
        return hashes[self.window_starts(width)]

    def counts_per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word id and count for each distinct word in each text."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs, counts = np.unique(
            self.text_nos * vocab_size + self.ids, return_counts=True
        )
        return pairs // vocab_size, pairs % vocab_size, counts
