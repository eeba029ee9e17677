"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmart.llm.batches import to_list_array, slice_bounds
from reelmart.llm.words import TokenizedTexts, sizes_to_offsets

_BYTES_PER_CALL = 128 << 10
_REMEMBERED_BYTES = 48 << 20


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _lists(self, texts: pa.Array) -> pa.ListArray:
        chunks = [to_list_array(np.empty(0, np.uint32), [0])]
        for start, stop in slice_bounds(texts, _BYTES_PER_CALL):
            inputs = texts[start:stop].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            chunks.append(to_list_array(flat_ids, sizes_to_offsets([*map(len, ids)])))
        return pa.concat_arrays(chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        token_ids = self._lists(texts)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy().astype(
            np.int64
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and stores the results in an LRU cache.

    This is several times faster than :class:`TextEncoder`, but produces the same ids only for
    tokenizers that split on whitespace and discard it.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        empty = pa.array([], pa.string())
        self._known = pa.table({"word": empty, "ids": self._lists(empty)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        words = TokenizedTexts(texts)
        vocab_indices = pc.index_in(self._known["word"], words.vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(words.vocabulary)) == 0
        )
        new_words = words.vocabulary.take(cache_misses)
        new_entries = pa.table({"word": new_words, "ids": self._lists(new_words)})
        batch_entries = pa.concat_tables(
            [self._known.filter(vocab_indices.is_valid()), new_entries]
        )

        cache = pa.concat_tables(
            [batch_entries, self._known.filter(vocab_indices.is_null())]
        )
        max_entries = len(cache) * _REMEMBERED_BYTES // max(cache.nbytes, 1)
        self._known = cache.slice(0, max_entries).combine_chunks()

        entry_indices = np.argsort(np.concatenate([cache_hits, cache_misses]))
        token_ids = batch_entries["ids"].combine_chunks().take(entry_indices[words.ids])
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy().astype(np.int64)[words.offsets],
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str, word_by_word: bool) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per Python worker."""
    return (WordEncoder if word_by_word else TextEncoder)(definition)


def is_whitespace_invariant(tokenizer: Tokenizer) -> bool:
    """Check whether a sample text produces the same ids when encoded whole and word by word."""
    sample = " One\ttwo,  3 !\n\nIt's\r\n( é\x0b4\x0c) "
    encodings = tokenizer.encode_batch(
        [sample, *sample.split()], add_special_tokens=False
    )
    return encodings[0].ids == [
        token_id for encoding in encodings[1:] for token_id in encoding.ids
    ]
