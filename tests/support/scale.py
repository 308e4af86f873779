"""Helpers to generate data above a low broadcast threshold and count shuffled rows."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support.frames import settings
from tillbook.distributed.scratch import materialize
from tillbook.schemas import JOURNAL

LOW_BROADCAST_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.shuffle.partitions": "2",
}


def create_multi_site_journal(spark, sites: int = 2000) -> DataFrame:
    """Create a one-day journal with two sales lines per site and poorly compressible site names."""
    site = F.md5((F.col("id") % sites).cast("string"))
    values = [
        site,
        "2017-03",
        "2017-03-05",
        0,
        site,
        F.col("id"),
        "1",
        "4000",
        "Wash",
        None,
        1,
    ]
    columns = [
        F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(values, JOURNAL)
    ]
    return materialize(spark.range(2 * sites, numPartitions=2).select(*columns))


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Execute ``df`` and return the records-written metric of each shuffle containing ``column``."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    nodes = itertools.takewhile(bool, map(plan.p, itertools.count()))
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    ]


@contextmanager
def noting_shuffles(spark, column: str) -> Iterator[list[int]]:
    """Record ``get_shuffle_row_counts`` for each Parquet write, excluding rebalance shuffles."""
    counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        counts.extend(get_shuffle_row_counts(writer._df, column))
        original_write(writer, *args, **options)

    conf = LOW_BROADCAST_THRESHOLD_CONF | {"spark.sql.adaptive.enabled": "false"}
    with settings(spark, conf), mock.patch.object(
        DataFrameWriter, "parquet", record_and_write
    ):
        yield counts
