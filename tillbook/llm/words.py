"""Tokenize texts into arrays of word ids, ignoring case, punctuation and whitespace.

A word is a run of letters, marks and digits. In scripts that are written without spaces, each wide
character is a word. The high bits of a word's id depend only on its first few characters, its
stem, so that rare forms of a word can be pooled.
"""

import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import expand_group_indices, random_odd_multipliers

STEM_LENGTH = 5
STEM_MASK = -1 << 36

_GAP, _JOINING, _ALONE = range(3)
_NUM_POSITIONS = 256
_POSITION_MULTIPLIERS = random_odd_multipliers(np.random.default_rng(0), _NUM_POSITIONS)
_SLICE_PATTERN = re.compile(r".{1,65536}\S*", re.DOTALL)


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _GAP
    return _ALONE if unicodedata.east_asian_width(character) == "W" else _JOINING


# Higher code points are clipped to the last entry, which is an ideograph.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(0x20001)], np.uint8
)


class Words(NamedTuple):
    """Word ids for a batch of texts. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, id_arrays: Sequence[np.ndarray]) -> "Words":
        return cls(np.concatenate(id_arrays), np.cumsum([0, *map(len, id_arrays)]))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_idx: int) -> np.ndarray:
        return self.ids[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def split_words(texts: Sequence[str]) -> Words:
    """Tokenize texts into word ids. Long texts are hashed in slices that fit in the CPU cache."""
    casefolded = [text.casefold() + " " for text in texts]
    ids = [np.empty(0, np.int64)]
    starts = [np.empty(0, np.int64)]
    for text_slice in _SLICE_PATTERN.finditer("".join(casefolded)):
        codes = _code_points(text_slice[0])
        word_starts, word_ends = _word_boundaries(codes)
        ids.append(_hash(codes, word_starts, word_ends - word_starts))
        starts.append(word_starts + text_slice.start())
    text_starts = np.cumsum([0, *map(len, casefolded)])
    return Words(
        np.concatenate(ids), np.searchsorted(np.concatenate(starts), text_starts)
    )


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, in code points, of each word found by ``split_words``."""
    return _word_boundaries(_code_points(text))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _word_boundaries(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    char_classes = _CHAR_CLASSES.take(codes, mode="clip")
    is_joining = np.pad(char_classes == _JOINING, 1)
    is_boundary = ~(is_joining[:-1] & is_joining[1:])
    in_word = char_classes != _GAP
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def _hash(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    word_idx, pos = expand_group_indices(lengths)
    prefix_sums = np.zeros(len(word_idx) + 1, np.int64)
    np.cumsum(
        codes[starts[word_idx] + pos]
        * _POSITION_MULTIPLIERS[pos & (_NUM_POSITIONS - 1)],
        out=prefix_sums[1:],
    )
    offsets = np.cumsum(lengths) - lengths
    stem_hash = (
        prefix_sums[offsets + np.minimum(lengths, STEM_LENGTH)] - prefix_sums[offsets]
    )
    word_hash = prefix_sums[offsets + lengths] - prefix_sums[offsets]
    # The lowest bit is always set, so a word id never collides with a stem id.
    return (stem_hash & STEM_MASK) | ((word_hash >> 28) & ~STEM_MASK) | 1
