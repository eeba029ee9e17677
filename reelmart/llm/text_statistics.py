"""Per-line and per-text character, word and repetition counts for a batch of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.words import (
    TokenizedTexts,
    interval_mask,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

# Character classes counted within each word.
_PATTERNS = {
    "symbols": r"[#*$%&|<>]",
    "marks": r"[^\pL\pM\pN]",
    "capitals": r"\p{Lu}",
    "digits": r"\pN",
}
_REPEAT_NGRAM_SIZE = 3


class TextStatistics:
    """Statistics for the non-blank lines in a batch of texts.

    ``line_offsets`` maps each text to its range of ``lines``. ``per_line`` holds a count for each
    character class, plus:

    * ``words``: number of words;
    * ``chars``: number of characters in those words;
    * ``new_words``: words appearing for the first time in the text;
    * ``echoes``: words equal to the preceding word;
    * ``repeats``: words in a trigram that occurs more than once in the text;
    * ``copies``: whether the line duplicates an earlier line of the text.
    """

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts, "\n")
        words = TokenizedTexts(line_lists.values)
        has_words = np.diff(words.offsets) > 0
        self.lines = line_lists.values.filter(has_words)
        self.line_offsets = sizes_to_offsets(has_words)[line_lists.offsets.to_numpy()]
        word_offsets = np.append(words.offsets[:-1][has_words], len(words))

        per_word = {"chars": pc.utf8_length(words.vocabulary)}
        for name, pattern in _PATTERNS.items():
            per_word[name] = pc.count_substring_regex(words.vocabulary, pattern)
        per_word = {
            name: counts.to_numpy()[words.ids] for name, counts in per_word.items()
        }
        per_word |= _repetition_masks(
            words.ids, offsets_to_segment_ids(word_offsets[self.line_offsets])
        )

        line_ids = self.lines.dictionary_encode().indices.to_numpy()
        text_line_keys = pd.Index(
            offsets_to_segment_ids(self.line_offsets) * len(line_ids) + line_ids
        )
        self.per_line = {
            name: segment_sums(counts, word_offsets)
            for name, counts in per_word.items()
        }
        self.per_line |= {
            "words": np.diff(word_offsets),
            "copies": text_line_keys.duplicated(),
        }

    def per_text(self, name: str) -> np.ndarray:
        """Sum the named statistic over each text's lines."""
        return segment_sums(self.per_line[name], self.line_offsets)

    def lines_matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the lines containing a match for the regex ``pattern``."""
        return pc.match_substring_regex(self.lines, pattern).to_numpy(
            zero_copy_only=False
        )


def _repetition_masks(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> dict[str, np.ndarray]:
    # Ids are unique to each text, so n-grams can't match across texts or repeat if they span two.
    local_ids = pd.factorize(text_indices * len(word_ids) + word_ids)[0]
    ngram_ids = local_ids
    for offset in range(1, _REPEAT_NGRAM_SIZE):
        ngram_ids = pd.factorize(ngram_ids[:-1] * len(word_ids) + local_ids[offset:])[0]
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    return {
        "new_words": np.diff(np.maximum.accumulate(local_ids), prepend=-1) > 0,
        "echoes": np.diff(local_ids, prepend=-1) == 0,
        "repeats": interval_mask(
            repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE, len(word_ids)
        ),
    }
