"""Array helpers shared by the NumPy-based operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``limit``. An oversized element gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        offset = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, offset + limit, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(targets.shape, -1)
    index = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[index] == targets, index, -1)


def random_odd_multipliers(
    rng: np.random.Generator, count: int, dtype: type = np.int64
) -> np.ndarray:
    """Generate odd multipliers for multiply-shift hashing, which uses a product's high bits."""
    return rng.integers(-(2**63), 2**63, count).astype(dtype) | 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on every input bit."""
    mixed = values.view(np.uint64)
    # Shifts and multipliers from the SplitMix64 finalizer.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> shift)) * multiplier
    return (mixed ^ (mixed >> 31)).view(np.int64)


def compute_gram_matrix(
    df: DataFrame, to_matrix: Callable[[pa.Array], np.ndarray], width: int
) -> np.ndarray:
    """Compute ``X.T @ X``, where ``to_matrix`` converts the first column into rows of ``X``.

    Each task computes a partial sum and Spark aggregates them, so only one matrix is collected.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width)
        for batch in batches:
            matrix = to_matrix(batch[0]).astype(np.float64)
            total += (matrix.T @ matrix).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "total": total[cells]})

    sums = (
        df.mapInArrow(compute_partial_sums, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    gram = np.zeros(width * width)
    gram[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return gram.reshape(width, width)
