"""Assign documents to shards by descending a weighted tree of regions, racks and shards.

At each level, every child draws an exponential variable from a hash of the row's key and its own
path, scaled by its subtree weight, and the lowest draw is selected (Weil et al., "CRUSH", 2006).
Sibling draws are independent, so when weights change, a row can only leave a subtree that lost
weight or enter one that gained. Adding a region never moves rows between existing shards.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import unique_column_name
from tillbook.llm.documents import nested_literal

MIN_SLOT_BLOCKS = 1 << 14
MAX_SLOT_BLOCKS = 1 << 20
BLOCKS_PER_TASK = 8

_CHILD_SCHEMA = "struct<node:int,path:string,weight:double>"


class Shard(NamedTuple):
    """A leaf of the tree. It receives rows in proportion to its weight; zero weight drains it."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    racks = (shard // shards_per_rack for shard in range(n_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard)
        for shard, rack in enumerate(racks)
    ]


def place(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the placement of ``key`` as a ``region, rack, shard`` struct. Null is a valid key."""
    leaves = _active_shards(tree)
    key_hash = F.xxhash64(F.lit(seed), key)
    node, parents = F.lit(0), [()]
    for depth in (1, 2, 3):
        weights = defaultdict(float)
        for leaf in leaves:
            weights[leaf[:depth]] += leaf.weight
        children = {parent: [] for parent in parents}
        for index, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"node": index, "path": json.dumps(path), "weight": weight}
            )
        level = nested_literal([*children.values()], f"array<array<{_CHILD_SCHEMA}>>")
        node, parents = _select_child(level[node], key_hash), list(weights)
    placements = [leaf._asdict() for leaf in leaves]
    return nested_literal(
        placements, "array<struct<region:string,rack:string,shard:int>>"
    )[node]


def assign_shards(
    docs: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    seed: int = 0,
    spread_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` to every row.

    Rows with equal keys share a shard, so ``key="text"`` co-locates duplicates. Slots are
    contiguous from 0, ordered by a seeded hash of the ``spread_by`` columns. Rows with equal values
    in those columns, including nulls, get consecutive slots from a single task, so add ``text`` to
    avoid skew if many ids are null.

    Existing columns with those four names are replaced, and all others are preserved. Empty input
    returns no rows.
    """
    placement_col = unique_column_name(docs, "home")
    sharded = docs.withColumn(placement_col, place(F.col(key), tree, seed))
    sharded = sharded.withColumns(
        {name: F.col(placement_col)[name] for name in Shard._fields[:3]}
    ).drop(placement_col)
    return _assign_slots(
        sharded, _block_bits(docs.sparkSession, len(tree)), seed, spread_by
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with consecutive slots in each file."""
    partition_cols = Shard._fields[:3]
    ordered = sharded.repartitionByRange(*partition_cols, "slot").sortWithinPartitions(
        *partition_cols, "slot"
    )
    ordered.write.partitionBy(*partition_cols).parquet(output_dir)


def _active_shards(tree: Sequence[Shard]) -> list[Shard]:
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("shard numbers must be unique")
    if not all(0 <= leaf.weight < math.inf for leaf in tree):
        raise ValueError("weights must be finite and not negative")
    if not any(leaf.weight for leaf in tree):
        raise ValueError("at least one shard must have weight")
    return sorted(leaf for leaf in tree if leaf.weight)


def _select_child(children: Column, key_hash: Column) -> Column:
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(child["path"], key_hash), 12)
        exponential = -F.log((bits + 0.5) / 2.0**52) / child["weight"]
        return F.struct(exponential.alias("draw"), child["node"].alias("node"))

    return F.array_min(F.transform(children, draw))["node"]


def _block_bits(spark: SparkSession, n_shards: int) -> int:
    """Choose enough block id bits to balance shuffle tasks. This does not affect slot numbers."""
    target_blocks = BLOCKS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_blocks = min(max(target_blocks, MIN_SLOT_BLOCKS), MAX_SLOT_BLOCKS)
    return max((n_blocks // n_shards).bit_length() - 1, 1)


def _assign_slots(
    sharded: DataFrame, block_bits: int, seed: int, spread_by: Sequence[str]
) -> DataFrame:
    """Number each shard's rows in hash blocks, so that no task sorts a whole shard.

    The block table has at most ``2 ** block_bits`` rows per shard regardless of corpus size, and
    computing it reads only the key and the ``spread_by`` columns.
    """
    block_col = unique_column_name(sharded, "block")
    offset_col = unique_column_name(sharded, "first_slot")
    sort_key = F.xxhash64(F.lit(seed), F.lit("slot"), *spread_by)
    with_blocks = sharded.drop("slot").withColumn(
        block_col, F.shiftright(sort_key, 64 - block_bits)
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col))
    blocks = with_blocks.groupBy("shard", block_col).count()
    blocks = blocks.select(
        "shard", block_col, (running_count - F.col("count")).alias(offset_col)
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("shard", block_col).orderBy(sort_key, *spread_by)
    )
    numbered = with_blocks.withColumn("slot", rank_in_block)
    return (
        numbered.join(F.broadcast(blocks), ["shard", block_col])
        .select(numbered["*"], offset_col)
        .withColumn("slot", F.col(offset_col) + F.col("slot") - 1)
        .drop(block_col, offset_col)
    )
