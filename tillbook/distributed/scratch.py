"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, supports column pruning and gives
the planner accurate size statistics.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook import filesystem

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only on a single machine."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch scope, or in the shared folder outside a scope."""
    return (
        f"{_scope_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given."""
    spark = reader or rows.sparkSession
    return _read_materialized(rows, spark, new_scratch_path(spark, "table"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _read_materialized(compute(), spark, path)


def _read_materialized(rows: DataFrame, reader: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(filesystem.literal_glob(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created in this context in a new folder that is deleted on exit.

    Use this for jobs that end in a write. DataFrames built in the scope must not be used outside it.
    """
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, jvm_path = filesystem.hadoop_path(spark, folder)
        file_system.delete(jvm_path, True)
