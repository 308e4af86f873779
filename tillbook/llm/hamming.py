"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Any two fingerprints within ``distance`` bits are then
within the threshold in at least one partition (Qin et al., "GPH", 2018). Correlated bits share a
partition, and thresholds are allocated per fingerprint by dynamic programming over estimated
candidate counts. A fingerprint therefore skips partitions where its bucket is large and uses a
wider search radius where its bucket is small.

In a large cluster of near-duplicates, a fingerprint has a hot key in every partition. These crowded
fingerprints skip probing but remain in the index for others to match. They are linked to each other
through shared midpoints, which avoids enumerating pairs. The estimates only affect performance,
not correctness.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.scratch import materialize
from tillbook.llm.arrays import find_sorted, compute_gram_matrix
from tillbook.llm.documents import nested_literal

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 8
MAX_COUNTED_BUCKETS = 200_000

BitPartition = Sequence[int]


@dataclass(frozen=True)
class BucketSizes:
    """Bucket sizes for one bit partition: exact for the largest buckets, a mean for the rest."""

    bits: BitPartition
    keys: np.ndarray
    sizes: np.ndarray
    background: float

    def candidates(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Estimate candidate counts per fingerprint within ``threshold`` bits in this partition."""
        sizes = np.append(self.sizes, self.background)
        keys = fingerprints & _bitmask(self.bits)
        total = np.zeros(len(fingerprints))
        for mask in _flip_masks(self.bits, threshold):
            total += sizes[find_sorted(self.keys, keys ^ mask)]
        return total


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return ``node, neighbour`` edges for a materialized table of distinct ``fingerprint`` values.

    Each edge joins fingerprints within ``distance`` bits, and any two within that distance are
    connected directly or through one intermediate node. The cost per fingerprint grows steeply
    beyond 4 bits.
    """
    if not 0 <= distance <= 6:
        raise ValueError("the distance must be between 0 and 6 bits")
    row_count = fingerprints.count()
    cooccurrence = compute_gram_matrix(fingerprints, _to_bit_matrix, BITS) / max(
        row_count, 1
    )
    partitions = partition_correlated_bits(
        cooccurrence, partition_count(row_count, distance)
    )
    estimates = _estimate_bucket_sizes(fingerprints, partitions, row_count)
    midpoint_cost = _hamming_ball_size(BITS, max(_ceil_half(distance), 1)) * PROBE_COST

    @F.arrow_udf("array<int>")
    def compute_thresholds(values: pa.Array) -> pa.Array:
        costs = _estimate_probe_costs(
            values.to_numpy(), estimates, distance, midpoint_cost
        )
        thresholds, total_cost = allocate_thresholds(costs)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(partitions)
        is_crowded = pa.array(total_cost > midpoint_cost)
        return pa.ListArray.from_arrays(
            offsets, thresholds.astype(np.int32).ravel(), mask=is_crowded
        )

    thresholds_df = materialize(
        fingerprints.withColumn("thresholds", compute_thresholds("fingerprint"))
    )
    crowded_df = thresholds_df.filter(F.col("thresholds").isNull())
    return _probe(thresholds_df, partitions, distance).unionByName(
        _link_via_midpoints(crowded_df, distance)
    )


def partition_count(fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions for uniformly distributed fingerprints.

    Larger inputs use fewer partitions.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        allocations = np.array_split(range(distance + 1), num_partitions)
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1) for units in allocations
        )
        return num_probes * (PROBE_COST + fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[BitPartition]:
    """Group bits into evenly sized partitions based on their co-occurrence frequencies.

    Each partition starts with the unassigned bit that has the highest total squared correlation,
    then greedily adds the bit most correlated with its current members.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    affinity = (covariance / np.outer(stddev, stddev)) ** 2
    unassigned, partitions = list(range(BITS)), []
    for slots in np.array_split(range(BITS), num_partitions):
        group = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(sorted(group))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds per fingerprint and partition, and their total cost.

    ``costs[f, p, t + 1]`` is the cost of threshold ``t``, which uses ``t + 1`` budget units. The
    partitions must use exactly ``distance + 1`` units in total, which is the last index.
    """
    num_rows, num_partitions, num_options = costs.shape
    min_costs, choices = costs[:, 0], []
    for partition in range(1, num_partitions):
        totals = [
            costs[:, partition, : n + 1] + min_costs[:, n::-1]
            for n in range(num_options)
        ]
        choices.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    remaining = np.full(num_rows, num_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1, min_costs[:, -1]


def _to_bit_matrix(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy()[:, None] >> np.arange(BITS) & 1


def _bitmask(bits: BitPartition) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: BitPartition, radius: int) -> list[int]:
    """Return all XOR masks that flip up to ``radius`` of the given bits, or none for radius -1."""
    return [
        _bitmask(subset)
        for n in range(radius + 1)
        for subset in itertools.combinations(bits, n)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n) for n in range(radius + 1))


def _ceil_half(distance: int) -> int:
    return distance - distance // 2


def _explode_bucket_keys(partitions: Sequence[BitPartition]) -> Column:
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(_bitmask(bits)) for bits in partitions)
    )
    return F.posexplode(keys).alias("part", "key")


def _estimate_bucket_sizes(
    fingerprints: DataFrame, partitions: Sequence[BitPartition], row_count: int
) -> list[BucketSizes]:
    """Count rows per bucket and collect at most ``MAX_COUNTED_BUCKETS`` of the largest counts."""
    counts_df = (
        fingerprints.select(_explode_bucket_keys(partitions))
        .groupBy("part", "key")
        .count()
    )
    largest_df = materialize(counts_df.filter(F.col("count") > PROBE_COST))
    fraction = MAX_COUNTED_BUCKETS / max(largest_df.count(), 1)
    if fraction < 1:
        (cutoff,) = largest_df.approxQuantile("count", [1 - fraction / 2], fraction / 2)
        largest_df = largest_df.filter(F.col("count") > cutoff)
    part, keys, sizes = (
        column.to_numpy() for column in largest_df.toArrow().sort_by("key").columns
    )
    estimates = []
    for index, bits in enumerate(partitions):
        in_partition = part == index
        default_size = (row_count - sizes[in_partition].sum()) / 2.0 ** len(bits)
        estimates.append(
            BucketSizes(bits, keys[in_partition], sizes[in_partition], default_size)
        )
    return estimates


def _estimate_probe_costs(
    fingerprints: np.ndarray,
    estimates: Sequence[BucketSizes],
    distance: int,
    max_cost: float,
) -> np.ndarray:
    """Estimate the probe and verification cost per fingerprint, partition and threshold.

    The cost is infinite where probing alone exceeds ``max_cost``.
    """
    costs = np.full((len(fingerprints), len(estimates), distance + 2), np.inf)
    for part, buckets in enumerate(estimates):
        for threshold in range(-1, distance + 1):
            probe_cost = _hamming_ball_size(len(buckets.bits), threshold) * PROBE_COST
            if probe_cost <= max_cost:
                candidate_counts = buckets.candidates(fingerprints, threshold)
                costs[:, part, threshold + 1] = probe_cost + candidate_counts
    return costs


def _probe(
    thresholds_df: DataFrame, partitions: Sequence[BitPartition], distance: int
) -> DataFrame:
    """Join probes to the bucket index, verifying distance in the join to emit only true matches."""
    max_threshold = thresholds_df.agg(F.max(F.array_max("thresholds"))).first()[0] or 0
    masks = [
        [_flip_masks(bits, threshold) for threshold in range(-1, max_threshold + 1)]
        for bits in partitions
    ]
    part = F.col("part")
    row_masks = nested_literal(masks, "array<array<array<long>>>")[part][
        F.col("thresholds")[part] + 1
    ]
    probes_df = (
        thresholds_df.select(
            "fingerprint", "thresholds", _explode_bucket_keys(partitions)
        )
        .withColumn("flip", F.explode(row_masks))
        .select(
            F.col("fingerprint").alias("node"), part, F.expr("key ^ flip").alias("key")
        )
    )
    index_df = thresholds_df.select(
        F.col("fingerprint").alias("neighbour"),
        F.col("thresholds").isNull().alias("is_crowded"),
        _explode_bucket_keys(partitions),
    )
    return (
        probes_df.join(index_df, ["part", "key"])
        .filter(F.bit_count(F.expr("node ^ neighbour")) <= distance)
        .filter(F.col("is_crowded") | (F.col("node") > F.col("neighbour")))
        .select("node", "neighbour")
    )


def _link_via_midpoints(crowded_df: DataFrame, distance: int) -> DataFrame:
    """Link crowded fingerprints that share a midpoint in Hamming space.

    Any two fingerprints within ``distance`` have a midpoint within half that distance of both,
    rounded up. Each fingerprint that generates a midpoint links to the smallest fingerprint within
    ``distance // 2`` bits of it. Fingerprints are distinct, so the number of rows per midpoint is
    bounded by the number of flip masks.
    """
    mask = F.explode(
        nested_literal(_flip_masks(range(BITS), _ceil_half(distance)), "array<long>")
    )
    min_node = F.min(F.when(F.bit_count("flip") <= distance // 2, F.col("node")))
    return (
        crowded_df.select(F.col("fingerprint").alias("node"), mask.alias("flip"))
        .select(
            "node",
            min_node.over(Window.partitionBy(F.expr("node ^ flip"))).alias("neighbour"),
        )
        .filter(F.col("node") != F.col("neighbour"))
    )
