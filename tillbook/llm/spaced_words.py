"""Tokenize text on ASCII whitespace, lowercasing A-Z, and hash word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.arrays import mix64


class SpacedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SpacedWords":
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        # Arrow emits an empty string for leading or trailing whitespace.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets = offsets - np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = (xxhash.xxh3_64_intdigest(word, seed) for word in words)
        return np.fromiter(digests, np.uint64, len(words)).view(np.int64)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram after appending one word."""
    return mix64(ngram_hashes) + word_hashes
