"""Represent texts as sets of word shingles, each stored as a sorted array of 64-bit hashes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.scratch import materialize
from tillbook.llm.arrays import slice_by_size, expand_group_indices
from tillbook.llm.documents import iter_chunks
from tillbook.llm.spaced_words import SpacedWords, extend_ngram_hashes

MAX_COMMON_SHINGLES = 1 << 18

_CHUNK_BYTES = 2 << 20
_SHINGLES_PER_CHUNK = 1 << 22
_PAIRS_PER_CHUNK = 1 << 20
_MIN_REPEATS = 3
# Computing this many cells of a matrix product costs as much as visiting one posting list entry.
_CELLS_PER_ENTRY = 64

Batches = Iterator[pa.RecordBatch]
ShingleSets = Sequence[np.ndarray]


def iter_shingle_sets(
    batches: Batches, shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    """Yield chunks of rows with the shingle set of each ``text``.

    A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        words = SpacedWords.of(chunk["text"])
        ngram_hashes = [words.hashes()[words.codes]]
        for length in range(1, shingle_words):
            ngram_hashes.append(
                extend_ngram_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][length:])
            )
        sets, offsets = [], words.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            extra_words = max(min(end - start, shingle_words) - 1, 0)
            sets.append(
                _unique_hashes(ngram_hashes[extra_words][start : end - extra_words])
            )
        yield chunk, sets


def hash_shingle_sets(sets: ShingleSets) -> pa.Array:
    """Return a 128-bit digest of each shingle set."""
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def find_common_shingles(
    texts: DataFrame, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most common shingles, sorted, and the approximate number of sets containing each.

    Each task reports its locally repeated shingles. At most ``MAX_COMMON_SHINGLES`` are collected.
    """
    partial_counts = texts.select("text").mapInArrow(
        lambda batches: _count_repeated_shingles(batches, shingle_words),
        "shingle long, sets long",
    )
    totals = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("sets").alias("sets"))
    )
    frequency_bucket = F.floor(8 * F.log2("sets"))
    remaining, cutoff_bucket = MAX_COMMON_SHINGLES, 0
    for bucket, count in sorted(
        totals.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining -= count
        if remaining < 0:
            cutoff_bucket = bucket
            break
    common = (
        totals.filter(frequency_bucket > cutoff_bucket).toArrow().sort_by("shingle")
    )
    return common["shingle"].to_numpy(), common["sets"].to_numpy()


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the intersection size for every pair of left and right sets.

    Shingles shared by many pairs are counted by matrix multiplication, the rest via posting lists.
    """
    (rows, _), (columns, _) = (
        expand_group_indices(np.array([len(s) for s in side])) for side in (left, right)
    )
    shingles, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    left_codes, right_codes = np.split(codes, [len(rows)])
    left_counts, right_counts = (
        np.bincount(c, minlength=len(shingles)) for c in (left_codes, right_codes)
    )
    is_frequent = left_counts * right_counts * _CELLS_PER_ENTRY > len(left) * len(right)
    dense_index = np.cumsum(is_frequent) - 1

    def build_incidence(
        set_ids: np.ndarray, shingle_codes: np.ndarray, n_sets: int
    ) -> np.ndarray:
        matrix = np.zeros((n_sets, dense_index[-1] + 1))
        mask = is_frequent[shingle_codes]
        matrix[set_ids[mask], dense_index[shingle_codes[mask]]] = 1
        return matrix

    overlaps = (
        build_incidence(rows, left_codes, len(left))
        @ build_incidence(columns, right_codes, len(right)).T
    )
    posting_lengths = np.where(is_frequent, 0, right_counts)[left_codes]
    if posting_lengths.any():
        postings = columns[np.argsort(right_codes)]
        starts = np.cumsum(right_counts) - right_counts
        for chunk in slice_by_size(posting_lengths, _PAIRS_PER_CHUNK):
            probes, offsets = expand_group_indices(posting_lengths[chunk])
            right_ids = postings[starts[left_codes[chunk][probes]] + offsets]
            pair_counts = np.bincount(
                rows[chunk][probes] * len(right) + right_ids, minlength=overlaps.size
            )
            overlaps += pair_counts.reshape(overlaps.shape)
    return overlaps.astype(np.int64)


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]


def _count_repeated_shingles(batches: Batches, shingle_words: int) -> Batches:
    def count_shingles(sets_by_digest: dict) -> pa.RecordBatch:
        shingles, counts = np.unique_counts(
            np.concatenate(list(sets_by_digest.values()))
        )
        is_frequent = counts >= _MIN_REPEATS
        return pa.record_batch(
            {"shingle": shingles[is_frequent], "sets": counts[is_frequent]}
        )

    buffered_sets, n_shingles = {}, 0
    for _, sets in iter_shingle_sets(batches, shingle_words):
        buffered_sets.update(zip(hash_shingle_sets(sets).to_pylist(), sets))
        n_shingles += sum(map(len, sets))
        if n_shingles >= _SHINGLES_PER_CHUNK:
            yield count_shingles(buffered_sets)
            buffered_sets, n_shingles = {}, 0
    if buffered_sets:
        yield count_shingles(buffered_sets)
