r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Splitting is vectorized over a batch using character classes, and is equivalent to this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from trackweave.llm.arrays import to_binary_array, code_points, flat_bytes, translate

# Bytes of text per chunk. Keep this large: indexing each chunk rehashes all cached words.
WORD_CHUNK_BYTES = 1 << 20
# Limits on the distinct words and total bytes that a task caches before resetting.
KNOWN_WORDS, _KNOWN_BYTES = 1_000_000, 1 << 25

_CHAR_CLASS_PATTERN = regex.compile(
    r"(\p{White_Space})|(\p{L})|(\p{N})|(.)", regex.DOTALL
)
_WHITESPACE_CLASS = 1
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class PretokenizedTexts:
    """Concatenated texts split into words. Offsets are in characters unless named as bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, _ = flat_bytes(texts)
        self.points, self.text_bounds = code_points(texts)
        self.byte_at = np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))
        classes = translate(
            self.points,
            lambda char: _CHAR_CLASS_PATTERN.match(char).lastindex,
            np.uint8,
        )
        self.blank = classes == _WHITESPACE_CLASS

        is_text_bound = np.zeros(len(self.points) + 1, bool)
        is_text_bound[self.text_bounds] = True
        split_mask = is_text_bound.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word; if a space, attach it to the word.
        precedes_word = self.blank[:-1] & ~self.blank[1:] & ~is_text_bound[1:-1]
        split_mask[:-2] |= precedes_word
        split_mask[1:-1] &= ~(precedes_word & (self.points[:-1] == ord(" ")))
        self.contractions = self._cut_contractions(split_mask, is_text_bound)

        self.word_bounds = np.flatnonzero(split_mask)
        self.first_words = np.searchsorted(self.word_bounds, self.text_bounds)

    def words(self) -> pa.Array:
        return to_binary_array(self.data, self.byte_at[self.word_bounds])

    def _cut_contractions(
        self, split_mask: np.ndarray, is_text_bound: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Mark contractions as words in ``split_mask`` and return their start offsets by suffix."""
        apostrophes = np.flatnonzero(split_mask[:-1] & (self.points == ord("'")))
        by_suffix = {}
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_text_bound[starts + offset]]
                starts = starts[self.points[starts + offset] == ord(letter)]
            split_mask[starts + 1], split_mask[starts + 1 + len(suffix)] = False, True
            by_suffix[suffix] = starts
        return by_suffix


class WordIndexer:
    """Assigns ids to the distinct words seen by a task, so each is processed only once."""

    def __init__(self, capacity: int = KNOWN_WORDS) -> None:
        self._capacity = capacity
        self._known = pa.array([], pa.binary())

    def assign(self, words: pa.Array) -> tuple[np.ndarray, int, pa.Array]:
        """Return each word's id, the first new id, and the new words in id order.

        When the cache is full, it is reset and ids restart from zero.
        """
        has_capacity = (
            len(self._known) < self._capacity and self._known.nbytes < _KNOWN_BYTES
        )
        next_id = len(self._known) if has_capacity else 0
        encoded = pa.concat_arrays([self._known[:next_id], words]).dictionary_encode()
        self._known = encoded.dictionary
        return (
            encoded.indices.to_numpy()[next_id:],
            next_id,
            encoded.dictionary[next_id:],
        )
