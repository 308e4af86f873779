"""Tests for joins against tables that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.support.frames import assert_same_rows, settings
from tests.support.scale import LOW_BROADCAST_THRESHOLD_CONF, get_shuffle_row_counts
from tillbook.distributed.scratch import materialize
from tillbook.distributed.selective import filter_by_keys, sparse_lookup_join
from tillbook.schemas import SITE_DAY


@pytest.fixture(scope="module")
def lines(spark):
    """Create two lines per site-day for 2,000 sites and four dates, with one null site and date."""
    return materialize(
        spark.range(16_000, numPartitions=2).select(
            F.md5(F.nullifzero(F.col("id") % 2000).cast("string")).alias("site"),
            F.date_from_unix_date(F.nullifzero(F.expr("int(id div 4000)"))).alias(
                "business_date"
            ),
            F.lit("file").alias("source_file"),
            F.col("id").alias("line_no"),
        )
    )


@pytest.mark.parametrize(("how", "match_nulls"), [("semi", False), ("anti", True)])
def test_filter_by_large_key_set_matches_plain_join_without_shuffling_lines(
    spark, lines, how, match_nulls
):
    in_key_set = (F.col("line_no") < 12_000) != (F.col("line_no") % 500 == 7)
    keys_df = materialize(lines.filter(in_key_set).select(*SITE_DAY).distinct())
    join_on = (
        [lines[key].eqNullSafe(keys_df[key]) for key in SITE_DAY]
        if match_nulls
        else list(SITE_DAY)
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        filtered_df = filter_by_keys(lines, keys_df, how, match_nulls=match_nulls)
        assert_same_rows(filtered_df, lines.join(keys_df, join_on, how))
        assert get_shuffle_row_counts(filtered_df, "line_no") == []


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_sparse_lookup_matches_plain_join_and_shuffles_few_lines(spark, lines, how):
    lookup_df = lines.filter(F.col("line_no") % 8 == 0).groupBy(*SITE_DAY).count()
    lookup_df = materialize(
        lookup_df.withColumn("note", F.sha2(F.concat_ws("/", *SITE_DAY), 512))
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        joined_df = sparse_lookup_join(lines, lookup_df, SITE_DAY, how)
        assert_same_rows(joined_df, lines.join(lookup_df, list(SITE_DAY), how))
        assert 0 < sum(get_shuffle_row_counts(joined_df, "line_no")) < 2500
