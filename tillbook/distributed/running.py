"""Running totals and row numbers over groups that are too large for one task.

A standard window sends each group to a single task. This module splits each group into consecutive
chunks of bounded size, aggregates each chunk and accumulates the chunk totals. Each chunk then runs
its own window, starting from a seed row that holds the total of all preceding chunks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize

LINE_BLOCK_BITS = 14
LARGE_GROUP_ROWS = 250_000

SortOrder = Sequence[str | Column]
Aggregate = Callable[[str], Column]


def with_running_aggregate(
    df: DataFrame,
    output: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortOrder,
    agg_func: Aggregate = F.sum,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Set ``output`` to the running sum, minimum or maximum of ``value`` within each group.

    Chunks are range partitions, which stay balanced regardless of group skew. Their boundaries are
    sampled, so they are materialized before being read twice. Rows that tie on ``order_by`` stay in
    the same chunk unless they differ in ``spread_by``.
    """
    partitioned_df = materialize(
        df.withColumn(output, value)
        .repartitionByRange(*group_by, *order_by, *spread_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    chunk_key = [*group_by, "_slice"]
    num_partitions = max(len(partitioned_df.inputFiles()), 1)
    seeds_df = partitioned_df.limit(0)
    if num_partitions > 1:
        preceding_window = (
            Window.partitionBy(*group_by)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Rows with a null value, possibly nearly all of them, are only needed to identify chunks.
        seeds_df = (
            union_by_name(
                partitioned_df.dropna(subset=output),
                partitioned_df.select(*chunk_key).distinct(),
            )
            .groupBy(*chunk_key)
            .agg(agg_func(output).alias(output))
            .withColumn(output, agg_func(output).over(preceding_window))
            .dropna(subset=output)
        )
    seeded_df = _union_seed_rows(partitioned_df, seeds_df).repartitionById(
        num_partitions, "_slice"
    )
    return _accumulate(seeded_df, output, chunk_key, order_by, agg_func).drop("_slice")


def with_row_number(
    df: DataFrame, output: str, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``output`` as a 1-based row number per group, or globally if ``group_by`` is empty."""
    return with_running_aggregate(df, output, F.lit(1), group_by, order_by)


def split_large_groups(
    df: DataFrame, group_by: Sequence[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit a standard window and larger groups (None if absent).

    Chunking a group requires extra shuffles, which only the few large groups need.
    """
    group_counts = df.groupBy(*group_by).count()
    large_groups = materialize(
        group_counts.filter(F.col("count") > LARGE_GROUP_ROWS).select(*group_by)
    )
    if large_groups.isEmpty():
        return df, None
    options = {"spread_by": spread_by, "match_nulls": True}
    return tuple(
        lookup_join(df, large_groups, group_by, how, **options)
        for how in ("anti", "semi")
    )


def line_block_id() -> Column:
    """Return a line's block ID within its file. Unique line numbers keep block sizes bounded."""
    return F.shiftright("line_no", LINE_BLOCK_BITS)


def with_running_line_total(
    lines_df: DataFrame,
    output: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output`` as the running sum of ``value``, sorted by ``order_by``, file and line number.

    File blocks serve as the chunks, so the lines are shuffled once and never materialized.
    """
    block_order = [*order_by, "source_file", "_block"]
    block_key = [*group_by, *block_order]
    chunked_df = lines_df.withColumns({output: value, "_block": line_block_id()})
    totals_df = chunked_df.groupBy(*block_key).agg(F.sum(output).alias("_total"))
    block_total = F.col("_total")
    total_type = totals_df.schema["_total"].dataType
    # A sum of sums has the maximum decimal precision, so subtracting without a cast loses scale.
    offset = (F.col(output).cast(total_type) - block_total).cast(total_type)
    seeds_df = with_running_aggregate(
        totals_df, output, block_total, group_by, block_order
    ).select(*block_key, offset.alias(output))
    seeded_df = _union_seed_rows(chunked_df, seeds_df)
    return _accumulate(seeded_df, output, block_key, ["line_no"], F.sum).drop("_block")


def _union_seed_rows(df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    return union_by_name(df, seeds_df.withColumn("_is_seed", F.lit(True)))


def _accumulate(
    seeded_df: DataFrame,
    output: str,
    piece: Sequence[str],
    order_by: SortOrder,
    agg_func: Aggregate,
) -> DataFrame:
    running_window = (
        Window.partitionBy(*piece)
        .orderBy(F.desc_nulls_last("_is_seed"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    accumulated_df = seeded_df.withColumn(output, agg_func(output).over(running_window))
    return accumulated_df.filter(F.col("_is_seed").isNull()).drop("_is_seed")
