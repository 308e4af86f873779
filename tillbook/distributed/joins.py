"""Many-to-one joins that handle skewed keys and lookup tables of any size."""

import functools
import math
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.scratch import materialize
from tillbook.schemas import LINE_KEY
from tillbook.session import get_conf_bytes

MAX_SALTS = 32
MAX_HOT_KEYS = 1000
MAX_BROADCAST_ROWS = 1_000_000

# Data can be this many times larger in memory than in compressed files.
_IN_MEMORY_SIZE_FACTOR = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = LINE_KEY,
    match_nulls: bool = False,
) -> DataFrame:
    """Left, inner, semi or anti join ``df`` to ``lookup_df``, which must have one row per key.

    The lookup table is broadcast only if it is small enough. Otherwise, rows with hot keys (see
    ``find_hot_keys``) are salted by their ``spread_by`` columns, and only the lookup rows for those
    keys are replicated. Salting also gives the join its own shuffle on both sides, which adaptive
    query execution needs to split skewed partitions further.
    """
    lookup_df, can_broadcast = check_broadcastable(lookup_df)
    lookup_keys = {key: unique_column_name(df, f"_their_{key}") for key in on}
    salt_col = unique_column_name(df, "_salt")
    lookup_df = lookup_df.withColumnsRenamed(lookup_keys)
    conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if match_nulls
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in lookup_keys.items()
    ]
    if can_broadcast:
        lookup_df = F.broadcast(lookup_df)
    else:
        if hot_keys := find_hot_keys(df, on):
            max_salt = _salt_count(lookup_keys.values(), hot_keys) - 1
            lookup_df = lookup_df.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), max_salt))
            )
            conditions.append(
                F.pmod(F.hash(*spread_by), _salt_count(on, hot_keys)) == F.col(salt_col)
            )
        # Without the hint, the planner might still broadcast based on the compressed size.
        lookup_df = lookup_df.hint("merge")
    joined_df = df.join(lookup_df, functools.reduce(operator.and_, conditions), how)
    return joined_df.drop(salt_col, *lookup_keys.values())


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> dict[int, float]:
    """Find keys that have more rows than an average shuffle partition.

    Maps each key's hash to its row count divided by that average, estimated in one pass over the
    key columns with a fixed-size frequent-items sketch. The scan is skipped for inputs that fit in
    a single task, and for streams, whose rows are not yet available.
    """
    spark = df.sparkSession
    if df.isStreaming or fits_single_task(df):
        return {}
    sketch_sizes = F.lit(MAX_HOT_KEYS), F.lit(10 * MAX_HOT_KEYS)
    top_k_expr = F.call_function("approx_top_k", _key_hash(key_cols), *sketch_sizes)
    row_count, top_keys = df.agg(F.count("*"), top_k_expr).first()
    rows_per_partition = max(
        row_count / int(spark.conf.get("spark.sql.shuffle.partitions")), 1
    )
    return {
        key_hash: count / rows_per_partition
        for key_hash, count in top_keys
        if count > rows_per_partition
    }


def fits_single_task(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` fit in one task, making shuffle tuning unnecessary."""
    task_bytes = get_conf_bytes(
        df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return _estimate_source_bytes(df) * _IN_MEMORY_SIZE_FACTOR <= task_bytes


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it is within the broadcast threshold and row limit.

    Spark estimates the size of a filter or aggregate from its source files. Unless those are very
    small, the DataFrame is materialized to get its actual size. Keys can compress very well, so the
    row count is also checked near the threshold.
    """
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    safe_threshold = threshold // 10
    if (
        _estimate_plan_bytes(df) > safe_threshold
        and _get_optimized_plan(df).nodeName() != "LogicalRelation"
    ):
        df = materialize(df)
    size = _estimate_plan_bytes(df)
    return df, size <= safe_threshold or (
        size <= threshold and df.count() <= MAX_BROADCAST_ROWS
    )


def _key_hash(key_cols: Iterable[str]) -> Column:
    """Hash the key columns as strings so the result does not depend on numeric type width."""
    return F.xxhash64(*(F.col(name).cast("string") for name in key_cols))


def _salt_count(key_cols: Iterable[str], hot_keys: dict[int, float]) -> Column:
    num_salts = min(math.ceil(2 * max(hot_keys.values())), MAX_SALTS)
    return F.when(_key_hash(key_cols).isin(*hot_keys), num_salts).otherwise(1)


def _estimate_source_bytes(df: DataFrame) -> int:
    sources = _get_optimized_plan(df).collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def _estimate_plan_bytes(df: DataFrame) -> int:
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
