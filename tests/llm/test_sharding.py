from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support.frames import get_executed_plan, rows, settings
from tillbook.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    place,
    write_shards,
)

NUM_KEYS = 40_000
TREE = build_uniform_tree(8)


def count_shard_moves(spark, old_tree, new_tree) -> Counter:
    """Count the keys for each (old shard, new shard) pair."""
    shards = [place(F.col("id"), tree)["shard"] for tree in (old_tree, new_tree)]
    return Counter(
        {
            row[:2]: row[2]
            for row in rows(spark.range(NUM_KEYS).groupBy(*shards).count())
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard("east", "a", 0, 1),
        Shard("east", "a", 1, 3),
        Shard("east", "b", 2, 2),
    ]
    tree += [Shard("west", "a", 3, 4), Shard("west", "a", 4, 0)]
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, tree, tree[::-1]).items()
    }
    assert shares == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 3: 0.4}, abs=0.01)


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    moved = {
        pair: n
        for pair, n in count_shard_moves(spark, TREE, build_uniform_tree(9)).items()
        if len(set(pair)) > 1
    }
    assert {new for _, new in moved} == {8}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    reweighted_tree = [
        leaf._replace(weight=3) if leaf.shard == 5 else leaf for leaf in TREE
    ]
    moved = [
        pair
        for pair in count_shard_moves(spark, TREE, reweighted_tree)
        if len(set(pair)) > 1
    ]
    assert moved
    for old, new in moved:
        depth = next(
            depth for depth in (1, 2, 3) if TREE[old][:depth] != TREE[new][:depth]
        )
        assert TREE[new][:depth] == TREE[5][:depth]


@pytest.mark.usefixtures("as_if_large")
def test_slots_are_contiguous_regardless_of_ids_and_partitioning(spark):
    docs = documents(
        spark, [(doc_id, "text") for doc_id in [*range(300), None, None, 7, 7]]
    )
    assigned = rows(
        assign_shards(docs, TREE), "shard", "slot", "doc_id", "block", "home"
    )
    sizes = Counter(row[0] for row in assigned)
    assert [row[:2] for row in assigned] == [
        (shard, slot) for shard in range(8) for slot in range(sizes[shard])
    ]
    assert len(assigned) == 304 and assigned[0][3:] == ("my block", "my home")
    reassigned_df = assign_shards(docs.repartition(7), TREE)
    assert rows(reassigned_df, "shard", "slot", "doc_id", "block", "home") == assigned
    assert not any(
        op in get_executed_plan(reassigned_df) for op in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.usefixtures("as_if_large")
def test_slot_assignment_for_null_ids_is_distributed_across_tasks(spark):
    docs = documents(spark, [(None, f"text {i}") for i in range(300)])
    assigned_df = assign_shards(docs, TREE, spread_by=["doc_id", "text"])
    slots, partition_ids = zip(
        *rows(assigned_df.select("slot", F.spark_partition_id()))
    )
    assert slots == tuple(range(300)) and max(Counter(partition_ids).values()) < 150


def test_duplicates_share_a_shard_when_keyed_by_text(spark):
    docs = documents(spark, enumerate(["long " * 100_000, "", None] * 5))
    assert (
        assign_shards(docs, TREE, key="text").select("text", "shard").distinct().count()
        == 3
    )


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    assigned_df = assign_shards(spark.range(100).toDF("doc_id"), TREE)
    write_shards(assigned_df, str(tmp_path / "out"))
    shard_df = spark.read.parquet(
        str(tmp_path / "out/region=region-0/rack=rack-0/shard=0")
    )
    assert [tuple(row[::-1]) for row in shard_df.collect()] == rows(
        assigned_df.where("shard = 0"), "slot", "doc_id"
    )


def test_empty_input_assigns_no_slots(spark):
    assert rows(assign_shards(documents(spark, []), TREE)) == []


@pytest.mark.parametrize(
    "tree", [[], TREE * 2, [Shard("a", "b", 0, -1)], [Shard("a", "b", 0, 0)]]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        place(F.col("id"), tree)


def test_slots_are_independent_of_shuffle_partition_count(spark):
    docs = spark.range(0, 3000, 1, 2).toDF("doc_id")
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        many_partitions_result = rows(assign_shards(docs, build_uniform_tree(8)))
    assert many_partitions_result == rows(assign_shards(docs, build_uniform_tree(8)))
