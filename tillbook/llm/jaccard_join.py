"""Exact Jaccard similarity join on shingle sets, using the size-aware method (Deng, Tao and Li, 2018).

With shingles ordered by ascending frequency, two similar sets must share a few shingles within
short prefixes. A small set enumerates its prefix subsets of that size, and its candidates are the
sets with a matching subset. A large set has too many subsets, so it scans the posting list of each
prefix shingle and counts hits per candidate. A cost model picks the small/large size boundary.

Posting lists are never expanded into pairs, since a cluster of near-duplicates can make one very
long. Identical sets are deduplicated first. Sets that repeatedly match the same representative set
(their hub) are hash-partitioned into cells of bounded size and compared there, which connects most
of a cluster. The posting lists are then aggregated to one entry per cell, and a set probes only the
cells where it may link to another connected component.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.components import (
    connected_components,
    find_min_reachable_nodes,
)
from tillbook.distributed.joins import union_by_name
from tillbook.distributed.scratch import materialize, materialize_result
from tillbook.llm.arrays import find_sorted
from tillbook.llm.documents import text_hash, sanitized_text
from tillbook.llm.key_filter import apply_bloom_filter
from tillbook.llm.shingle_sets import (
    find_common_shingles,
    hash_shingle_sets,
    intersection_sizes,
    iter_shingle_sets,
)

SUBSET_SIZE = 2
MAX_BOUNDARY = 2048
CELL_SHINGLES = 1 << 18
# Shuffling one row costs about as much as scanning this many posting list entries.
ROW_COST = 16
# Cap on the estimated scan cost: sets in longer posting lists mostly share cells.
LONGEST_SCAN = 32

_CELL = ["hub", "piece"]
_ALONE = -1
_LEAST_LOAD = 256


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets are linked if their intersection is at least ``percent`` percent of their union."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("need shingles of at least one word, and 1 to 100 percent")

    @property
    def subset_size(self) -> int:
        """Lower bound on the number of shingles shared by two distinct linked sets."""
        return min(SUBSET_SIZE, math.ceil(self.percent / max(100 - self.percent, 1)))

    def prefix_length(self, size: int) -> int:
        return min(size, size * (100 - self.percent) // 100 + self.subset_size)

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.percent // 100)


def jaccard_groups(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    count_links: bool = False,
    boundary: int | None = None,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id`` for every row, where ``component_id`` is the
    smallest id in the component.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    The ``percent`` threshold is inclusive. ``count_links`` adds ``n_links``, the number of other
    rows each row links to. This also compares sets that are already connected, so its cost is
    quadratic in the size of a near-duplicate cluster.

    Sets of up to ``boundary`` shingles are treated as small; the default is the boundary with the
    lowest estimated cost. Each task compares about ``cell_shingles`` shingles per side, or one very
    long text with another. Neither parameter affects the result.

    Texts that are null or have no words link to nothing. Duplicate rows count as copies, and
    different texts with the same id are evaluated separately. Rows with a null id can connect other
    rows but never supply the ``component_id``, which is null if all ids in the component are null.
    Empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "text_hash", text_hash()
    )

    def run_join() -> DataFrame:
        doc_prefixes = materialize(_compute_prefixes(texts, similarity))
        sets = materialize(_deduplicate_sets(doc_prefixes))
        size_boundary = (
            _estimate_size_boundary(sets, similarity) if boundary is None else boundary
        )
        postings = materialize(
            _filter_shared_postings(_build_postings(sets, similarity, size_boundary))
        )
        members = materialize(_assign_cells(sets, postings, similarity, cell_shingles))

        links = _compare(
            texts,
            _plan_intra_cell_comparisons(members, with_hubs=not count_links),
            similarity,
        )
        ranked = (
            _rank_by_cell(members)
            if count_links
            else _rank_by_component(members, links)
        )
        candidates = materialize(_find_candidate_cells(postings, ranked, similarity))
        if not candidates.isEmpty():
            inter_cell_plan = _plan_inter_cell_comparisons(
                members, candidates, cell_shingles
            )
            links = union_by_name(links, _compare(texts, inter_cell_plan, similarity))
        labelled = _assign_component_ids(doc_prefixes, sets, links)
        return labelled if count_links else labelled.drop("n_links")

    return materialize_result(docs.sparkSession, run_join)


def choose_size_boundary(
    sets: np.ndarray, entries: np.ndarray, similarity: JaccardThreshold
) -> int:
    """Return the maximum small-set size that minimises the estimated cost.

    Both arrays are indexed by set size: ``sets`` counts the sets, and ``entries`` counts the
    posting list entries they would scan. A small set that could link to a large one incurs the cost
    of both its subsets and its postings.
    """
    prefix_lengths = [similarity.prefix_length(size) for size in range(len(sets))]
    subset_counts = sets * [
        math.comb(length, similarity.subset_size) for length in prefix_lengths
    ]
    posting_counts = sets * prefix_lengths

    def estimate_cost(boundary: int) -> float:
        n_postings = posting_counts[similarity.smallest_partner(boundary + 1) :].sum()
        return (
            ROW_COST * (subset_counts[: boundary + 1].sum() + n_postings)
            + entries[boundary + 1 :].sum()
        )

    return min(range(len(sets)), key=estimate_cost)


def _estimate_size_boundary(sets: DataFrame, similarity: JaccardThreshold) -> int:
    by_size = sets.filter(F.col("size") <= MAX_BOUNDARY).groupBy("size")
    histogram = np.zeros((2, MAX_BOUNDARY + 1))
    for size, *totals in by_size.agg(F.count("*"), F.sum("entries")).collect():
        histogram[:, size] = totals
    return choose_size_boundary(*histogram, similarity)


def _sort_merge_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join: all tables here grow with the corpus, and AQE can split skewed keys."""
    return left.join(right.hint("merge"), list(on), how)


def _task_load() -> Column:
    """Estimate a set's task load, with a floor because pairs of tiny sets also use memory."""
    return F.greatest("size", F.lit(_LEAST_LOAD))


def _compute_prefixes(texts: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Compute the ``prefix``, ``digest``, ``size`` and planning statistics of each row's shingle set."""
    common_shingles = find_common_shingles(texts, similarity.shingle_words)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common_shingles)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_hashes = common_broadcast.value[0]
        frequencies = np.append(common_broadcast.value[1], 0)
        for chunk, sets in iter_shingle_sets(batches, similarity.shingle_words):
            prefixes = []
            stats = np.empty((3, len(sets)), np.int64)
            for index, shingles in enumerate(sets):
                counts = frequencies[find_sorted(common_hashes, shingles)]
                prefix_indices = counts.argsort(kind="stable")[
                    : similarity.prefix_length(len(counts))
                ]
                prefixes.append(shingles[prefix_indices])
                n_entries = np.minimum(counts[prefix_indices], LONGEST_SCAN).sum()
                stats[:, index] = (
                    len(counts),
                    len(counts) - np.count_nonzero(counts),
                    n_entries,
                )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "digest": hash_shingle_sets(sets),
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                    **dict(zip(("size", "n_rare", "entries"), stats)),
                }
            )

    added_fields = (
        "digest binary, prefix array<long>, size long, n_rare long, entries long"
    )
    return texts.mapInArrow(
        extract_prefixes, f"{texts.drop('text').schema.toDDL()}, {added_fields}"
    )


def _deduplicate_sets(doc_prefixes: DataFrame) -> DataFrame:
    set_columns = [
        F.first(name).alias(name)
        for name in doc_prefixes.drop("doc_id", "digest").columns
    ]
    return (
        doc_prefixes.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *set_columns
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_postings(
    sets: DataFrame, similarity: JaccardThreshold, boundary: int
) -> DataFrame:
    """Build the inverted index: one ``key`` per prefix subset (small sets) or shingle (large sets).

    ``hits`` is the number of shared shingles that a key match implies. If those are the first
    shingles two sets share, the remaining ones give an upper bound on the overlap, and therefore on
    the size of a matching set (``largest_partner``).
    """
    size = F.col("size")
    percent = similarity.percent
    subset_size = similarity.subset_size
    prefix_shingles = sets.select("*", F.posexplode("prefix").alias("place", "key"))
    subset_keys = prefix_shingles.filter(size <= boundary)
    for _ in range(subset_size - 1):
        remaining = F.slice("prefix", F.col("place") + 2, F.size("prefix"))
        subset_keys = (
            subset_keys.select("*", F.posexplode(remaining).alias("step", "next"))
            .withColumns(
                {"place": F.expr("place + step + 1"), "key": F.xxhash64("key", "next")}
            )
            .drop("step", "next")
        )
    shingle_keys = prefix_shingles.filter(
        size >= similarity.smallest_partner(boundary + 1)
    )
    keys = union_by_name(
        subset_keys.withColumn("hits", F.lit(subset_size)),
        shingle_keys.withColumn("hits", F.lit(1)),
    )
    max_overlap = F.least(size, size - F.col("place") + subset_size - 1)
    max_match_size = (
        F.call_function("div", max_overlap * (100 + percent), F.lit(percent)) - size
    )
    return keys.select(
        "key", "hits", "node", "size", "n_rare", max_match_size.alias("largest_partner")
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose key occurs in multiple sets, adding the list's ``length`` and ``hub``.

    The hub is the set with the fewest rare shingles, i.e. the least edited member of a cluster.
    """
    rarity_score = F.col("n_rare") + F.hash("node") / 2.0**32
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"),
        F.min_by("node", rarity_score).alias("hub"),
        F.min_by("size", rarity_score).alias("hub_size"),
    )
    return _sort_merge_join(
        postings.drop("n_rare"), materialize(key_stats.filter("length > 1")), ["key"]
    )


def _assign_cells(
    sets: DataFrame,
    postings: DataFrame,
    similarity: JaccardThreshold,
    cell_shingles: int,
) -> DataFrame:
    """Assign each set to a cell and add its ``cell_load``. Sets without a hub get singleton cells.

    In a short posting list, a hub of a very different size is treated as a chance match and ignored.
    """
    size_ratio = F.least("size", "hub_size") / F.greatest("size", "hub_size")
    is_candidate_hub = (size_ratio >= (similarity.percent / 100) ** 2) | (
        F.col("length") > LONGEST_SCAN
    )
    hub_assignments = materialize(
        postings.filter(is_candidate_hub & (F.col("node") != F.col("hub")))
        .groupBy("node", "size", "hub")
        .agg(F.sum("hits").alias("hits"), F.max("length").alias("length"))
        .filter(F.col("hits") >= similarity.subset_size)
        .groupBy("node", "size")
        .agg(F.max(F.struct("length", "hits", "hub"))["hub"].alias("hub"))
    )
    hub_loads = materialize(
        hub_assignments.groupBy("hub").agg(F.sum(_task_load()).alias("load"))
    )
    cell_assignments = _sort_merge_join(hub_assignments, hub_loads, ["hub"]).select(
        "node",
        "hub",
        F.pmod(F.xxhash64("node"), F.ceil(F.col("load") / cell_shingles)).alias(
            "piece"
        ),
        F.least("load", F.lit(cell_shingles)).alias("cell_load"),
    )
    sets = sets.select("node", "digest", "text_hash", "size", "copies")
    members = _sort_merge_join(sets, cell_assignments, ["node"], "left").withColumn(
        "hub", F.coalesce("hub", "node")
    )
    return members.fillna({"piece": _ALONE, "cell_load": 1})


def _plan_intra_cell_comparisons(members: DataFrame, with_hubs: bool) -> DataFrame:
    """Build the task assignments for an all-pairs comparison within each cell."""
    assignments = members.filter(F.col("piece") != _ALONE)
    if with_hubs:
        hubs = assignments.select(*_CELL).distinct().withColumn("node", F.col("hub"))
        assignments = union_by_name(
            assignments, _sort_merge_join(hubs, members.drop(*_CELL), ["node"])
        )
    return assignments.withColumns(
        {"shift": F.lit(0), "is_guest": F.lit(True), "is_host": F.lit(True)}
    )


def _rank_by_cell(members: DataFrame) -> DataFrame:
    return members.withColumn("rank", F.struct("cell_load", *_CELL))


def _rank_by_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Rank sets by the weight of their connected component.

    Sets only probe higher ranks, so a component never probes itself and smaller components probe
    larger ones.
    """
    labelled = _with_components(members.select("node", "cell_load", *_CELL), links)
    weights = materialize(
        labelled.groupBy("component").agg(F.sum("cell_load").alias("weight"))
    )
    weighted = _sort_merge_join(labelled, weights, ["component"])
    return weighted.withColumn("rank", F.struct("weight", "component"))


def _find_candidate_cells(
    postings: DataFrame, ranked: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Find the cells each set must probe: those with enough hits in its posting lists."""
    ranks = ranked.select("node", "rank", *_CELL)
    postings = materialize(
        _sort_merge_join(postings.drop("length", "hub", "hub_size"), ranks, ["node"])
    )
    cell_postings = materialize(
        postings.groupBy("key", *_CELL).agg(
            F.min("size").alias("least_size"),
            F.max("largest_partner").alias("largest_guest"),
            F.max("rank").alias("top_rank"),
        )
    )
    max_ranks = materialize(
        cell_postings.groupBy("key").agg(F.max("top_rank").alias("top"))
    )
    probes = _sort_merge_join(postings, max_ranks, ["key"]).filter("rank < top")
    probes = materialize(
        probes.withColumn("home", F.struct(*_CELL)).drop("top", *_CELL)
    )
    return (
        _sort_merge_join(probes, cell_postings, ["key"])
        .filter(
            "rank < top_rank AND size <= largest_guest AND least_size <= largest_partner"
        )
        .filter(F.col("home") != F.struct(*_CELL))
        .groupBy("node", "size", *_CELL)
        .agg(F.sum("hits").alias("hits"))
        .filter(F.col("hits") >= similarity.subset_size)
    )


def _plan_inter_cell_comparisons(
    members: DataFrame, candidates: DataFrame, cell_shingles: int
) -> DataFrame:
    """Build the task assignments that compare probes (``is_guest``) with cell members (``is_host``).

    Heavily probed cells are salted by ``shift``, and their members are replicated for each salt.
    """
    n_salts = F.ceil(F.sum(_task_load()) / cell_shingles).alias("shifts")
    salt_counts = materialize(candidates.groupBy(*_CELL).agg(n_salts))
    probes = _sort_merge_join(
        _sort_merge_join(candidates, salt_counts, _CELL),
        members.drop("size", *_CELL),
        ["node"],
    )
    probes = probes.withColumn("shift", F.pmod(F.xxhash64("node"), "shifts"))
    targets = _sort_merge_join(members, salt_counts, _CELL)
    targets = targets.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    )
    assignments = union_by_name(
        probes.withColumn("is_guest", F.lit(True)), targets
    ).fillna({"is_guest": False})
    return assignments.withColumn("is_host", ~F.col("is_guest"))


def _compare(
    texts: DataFrame, seats: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Compare the sets that ``seats`` assigns to the same cell and salt (``shift``).

    Returns ``node, neighbour, n_links`` for each set with links in its group. Sets connected within
    a group share one ``neighbour``. Only the assigned sets are recomputed from their texts, so full
    shingle sets are never persisted.
    """

    def serialize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in iter_shingle_sets(batches, similarity.shingle_words):
            serialized = pa.array(
                [shingles.tobytes() for shingles in sets], pa.binary()
            )
            yield pa.record_batch(
                {"digest": hash_shingle_sets(sets), "shingles": serialized}
            )

    sets = (
        apply_bloom_filter(texts, F.col("text_hash"), seats)
        .select("text")
        .mapInArrow(serialize_sets, "digest binary, shingles binary")
        .dropDuplicates(["digest"])
    )
    return materialize(
        _sort_merge_join(seats, sets, ["digest"])
        .select(*_CELL, "shift", "node", "copies", "is_guest", "is_host", "shingles")
        .groupBy(*_CELL, "shift")
        .applyInArrow(
            lambda group: _find_local_links(group, similarity.percent),
            "node long, neighbour long, n_links long",
        )
    )


def _find_local_links(group: pa.Table, percent: int) -> pa.Table:
    sets = [
        np.frombuffer(serialized, np.int64)
        for serialized in group["shingles"].to_pylist()
    ]
    nodes = group["node"].to_numpy()
    copies = group["copies"].to_numpy()
    probes, targets = (
        np.flatnonzero(group[role].to_numpy()) for role in ("is_guest", "is_host")
    )
    roots = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    if len(probes):
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = intersection_sizes(
            [sets[i] for i in probes], [sets[i] for i in targets]
        )
        is_linked = (100 + percent) * overlaps >= percent * (
            sizes[probes, None] + sizes[targets]
        )
        is_linked &= probes[:, None] != targets
        n_links[targets], n_links[probes] = (
            copies[probes] @ is_linked,
            is_linked @ copies[targets],
        )
        probe_indices, target_indices = np.nonzero(is_linked)
        roots = find_min_reachable_nodes(
            probes[probe_indices], targets[target_indices], len(sets)
        )
    columns = {"node": nodes, "neighbour": nodes[roots], "n_links": n_links}
    return pa.table({name: values[n_links > 0] for name, values in columns.items()})


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("node", "neighbour"))
    labelled = _sort_merge_join(sets, components, ["node"], "left")
    return materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )


def _assign_component_ids(
    doc_prefixes: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    nodes = _with_components(sets.select("node", "digest", "doc_id", "copies"), links)
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = _sort_merge_join(
        _sort_merge_join(nodes.drop("doc_id"), min_ids, ["component"]),
        degrees,
        ["node"],
        "left",
    )
    labelled = _sort_merge_join(
        doc_prefixes.select("doc_id", "size", "digest"), labels, ["digest"], "left"
    )
    return labelled.fillna({"copies": 1, "n_links": 0}).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.expr("n_links + copies - 1").alias("n_links"),
    )
