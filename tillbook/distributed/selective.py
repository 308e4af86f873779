"""Joins that avoid shuffling most rows, even when the lookup table is too large to broadcast.

A site-day table exceeds the broadcast threshold long before the lines exceed cluster capacity, and
``lookup_join`` would then shuffle and sort every line. These joins return the same result, but may
evaluate ``df`` more than once, so it must be deterministic.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    check_broadcastable,
    unique_column_name,
    union_by_name,
    fits_single_task,
)
from tillbook.distributed.scratch import materialize
from tillbook.schemas import LINE_KEY
from tillbook.session import get_conf_bytes

_WORD_BYTES = 16
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized ``lookup_df`` and rows that cannot.

    Rows with the same key stay together. The Bloom filter is capped at the session's broadcast
    threshold, so additional keys only increase the false positive rate.
    """
    num_words = min(_max_bloom_words(df), lookup_df.count() // 2 + 1)
    if num_words < 1:
        return df, df.limit(0)
    hash_col, word_col, bits_col = (
        unique_column_name(df, name) for name in ("_hash", "_word", "_bits")
    )
    word_index = F.pmod(F.col(hash_col), F.lit(num_words))
    bitmask = _bits(F.col(hash_col))
    # Hashes depend on numeric type width, so columns with mismatched types are hashed as strings.
    types_match = {
        name: df.schema[name].dataType == lookup_df.schema[name].dataType for name in on
    }
    key_hash = F.xxhash64(
        *(
            F.col(name) if types_match[name] else F.col(name).cast("string")
            for name in on
        )
    )
    bloom_df = (
        lookup_df.select(key_hash.alias(hash_col))
        .groupBy(word_index.alias(word_col))
        .agg(F.bit_or(bitmask).alias(bits_col))
    )
    probe_df = df.withColumn(hash_col, key_hash)
    probe_df = probe_df.join(
        F.broadcast(bloom_df), word_index == F.col(word_col), "left"
    )
    may_match = F.col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        probe_df.filter(condition).drop(hash_col, word_col, bits_col)
        for condition in (may_match, ~may_match)
    )


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = LINE_KEY,
    match_nulls: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` optimized for a low match rate, shuffling only candidate matches."""
    lookup_df, can_broadcast = check_broadcastable(lookup_df)
    options = {"spread_by": spread_by, "match_nulls": match_nulls}
    if can_broadcast or not _should_avoid_shuffle(df):
        return lookup_join(df, lookup_df, on, how, **options)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, on)
    joined_df = lookup_join(materialize(candidates_df), lookup_df, on, how, **options)
    return (
        union_by_name(joined_df, unmatched_df) if how in ("left", "anti") else joined_df
    )


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    how: str = "semi",
    *,
    per: Sequence[str] = ("business_date",),
    spread_by: Sequence[str] = LINE_KEY,
    match_nulls: bool = False,
) -> DataFrame:
    """Semi or anti join ``df`` on all columns of ``keys``, optimized for many rows per key.

    ``per`` lists low-cardinality key columns to group by. Typically, almost all or almost none of a
    group's keys match. The distinct keys are therefore compared first, and ``df`` is joined only to
    each group's majority result and the keys that are exceptions to it.
    """
    on = keys.columns
    keys, can_broadcast = check_broadcastable(keys)
    if can_broadcast or not _should_avoid_shuffle(df):
        return lookup_join(
            df, keys, on, how, spread_by=spread_by, match_nulls=match_nulls
        )
    match_col = unique_column_name(df, "_is_listed")
    majority_col = unique_column_name(df, "_is_usually_listed")
    filter_keys_df = (keys if match_nulls else keys.dropna()).withColumn(
        match_col, F.lit(True)
    )
    key_status_df = materialize(
        union_by_name(df.select(*on, F.lit(False).alias(match_col)), filter_keys_df)
        .groupBy(*on)
        .agg(F.when(~F.min(match_col), F.max(match_col)).alias(match_col))
        .dropna(subset=match_col)
    )
    is_majority = F.count_if(match_col) * 2 > F.count("*")
    majority_df = materialize(
        key_status_df.groupBy(*per).agg(is_majority.alias(majority_col))
    )

    def with_majority_flag(input_df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        return lookup_join(
            input_df, majority_df, per, spread_by=spread_by, match_nulls=True
        )

    exceptions_df = materialize(
        with_majority_flag(key_status_df, on)
        .filter(F.col(match_col) != F.col(majority_col))
        .drop(majority_col)
    )
    flagged_df = with_majority_flag(df, spread_by)
    is_match = F.col(majority_col)
    if not exceptions_df.isEmpty():
        flagged_df = sparse_lookup_join(
            flagged_df, exceptions_df, on, spread_by=spread_by, match_nulls=True
        )
        is_match = F.coalesce(match_col, majority_col)
    return flagged_df.filter({"semi": is_match, "anti": ~is_match}[how]).drop(
        match_col, majority_col
    )


def _should_avoid_shuffle(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``df`` is a batch input too large for one task."""
    return _max_bloom_words(df) > 0 and not (df.isStreaming or fits_single_task(df))


def _max_bloom_words(df: DataFrame) -> int:
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return min(threshold // _WORD_BYTES, MAX_BROADCAST_ROWS)


def _bits(key_hash: Column) -> Column:
    """Return a key's Bloom filter bitmask. Shifts use only the low six bits of the shift count."""
    positions = (
        F.shiftright(key_hash, 58 - 6 * i).cast("int") for i in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return functools.reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
