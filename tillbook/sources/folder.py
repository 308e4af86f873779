"""List and read the files in a folder as DataFrames.

Spark's file sources traverse every subfolder, silently skip empty files and names starting with
``_`` or ``.``, and cannot open names containing ``:``. A drop folder may contain years of archives,
and no sales file may be missed. This module therefore lists the top level once in a single task
and, when subfolders are included, lists each in a separate task. Files are then bin-packed by size
into read tasks.
"""

import codecs
import io
import itertools
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillbook import filesystem
from tillbook.distributed.scratch import materialize
from tillbook.functions.labels import PERIOD_TITLE_PREFIX
from tillbook.schemas import BYTES, LONG, TIMESTAMP, TEXT, build_schema
from tillbook.session import get_conf_bytes

LOCK_FILE_PREFIX = "~$"
PARTIAL_FILE_SUFFIX = ".tillbook-part"

_LISTING_SCHEMA = build_schema(file_path=TEXT, size_bytes=LONG, modified_at=TIMESTAMP)
_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_READ = 1 << 20
_LINES_PER_BATCH = 10_000
_OPEN_COST_BYTES = 32 << 10
_FILES_PER_GROUP = 1_000_000
_MAX_LISTING_TASKS = 10_000


@dataclass(frozen=True)
class Folder:
    """A folder path and its file filters. All matching is literal and case-sensitive."""

    path: str
    suffix: str = ""
    excluded_text: str | None = None
    skip_lock_files: bool = False
    recursive: bool = False
    may_be_absent: bool = False

    def accepts(self, file_path: Column) -> Column:
        """Return whether a path relative to the folder passes the file filters."""
        accepted = file_path.endswith(self.suffix) & ~file_path.endswith(
            PARTIAL_FILE_SUFFIX
        )
        if self.excluded_text:
            accepted &= ~file_path.contains(self.excluded_text)
        if self.skip_lock_files:
            accepted &= ~F.substring_index(file_path, "/", -1).startswith(
                LOCK_FILE_PREFIX
            )
        return accepted


def sales_drop_folder(
    path: str, suffix: str = ".xlsx", excluded_text: str = PERIOD_TITLE_PREFIX
) -> Folder:
    """Select top-level sales workbooks, excluding lock files and generated monthly workbooks."""
    return Folder(path, suffix, excluded_text, skip_lock_files=True)


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List ``file_path, size_bytes, modified_at`` for matching files without opening them."""
    entries_df = _list_entries(
        spark.range(1, numPartitions=1).select(F.lit("")), folder, recursive=False
    )
    if folder.recursive:
        entries_df = materialize(entries_df)
        subfolders_df = entries_df.where(F.isnull("size_bytes")).select("file_path")
        if num_tasks := min(subfolders_df.count(), _MAX_LISTING_TASKS):
            entries_df = entries_df.union(
                _list_entries(
                    subfolders_df.repartition(num_tasks), folder, recursive=True
                )
            )
    return _filter_accepted_files(entries_df, folder)


def list_subfolders(
    spark: SparkSession, folder: Folder, names: Collection[str]
) -> DataFrame:
    """List matching files in the named subfolders, with the same schema as ``list_files``."""
    indices_df = spark.range(len(names), numPartitions=max(len(names), 1))
    subfolders_df = indices_df.select(
        F.lit(sorted(names)).cast("array<string>")[F.col("id")]
    )
    return _filter_accepted_files(
        _list_entries(subfolders_df, folder, folder.recursive), folder
    )


def read_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Snapshot the result of ``list_files`` and add each file's ``content``."""
    return with_content(materialize(list_files(spark, folder)), folder)


def stream_new_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Stream the file listing, emitting each file once in the micro-batch that discovers it.

    Each trigger lists the folder once. Previously seen paths are kept in distributed streaming
    state for deduplication.
    """
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    entries_df = _list_entries(
        rate_reader.load().select(F.lit("")), folder, folder.recursive
    )
    return _filter_accepted_files(entries_df, folder).dropDuplicates(["file_path"])


def with_content(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Add ``content`` to a materialized listing, balancing reads with ``repartition_by_size``."""
    root = filesystem.qualify_path(files_df.sparkSession, folder.path)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = filesystem.arrow_path(root)
        for batch in batches:
            chunk_ids = np.cumsum(batch["size_bytes"]) // _BYTES_PER_BATCH
            for chunk_id in np.unique(chunk_ids):
                chunk = batch.filter(chunk_ids == chunk_id)
                contents = []
                for file_path in chunk["file_path"].to_pylist():
                    with file_system.open_input_file(f"{base}/{file_path}") as stream:
                        contents.append(stream.read())
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    return repartition_by_size(files_df).mapInArrow(
        read_contents, build_schema(files_df.schema, content=BYTES)
    )


def repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing so that each task reads roughly the same number of bytes.

    The target size is the bytes per core, capped at ``spark.sql.files.maxPartitionBytes``. A file
    that reaches the target gets its own partition; other partitions stay below twice the target.
    The largest files are scheduled first. Each group of about a million files is packed separately.
    """
    spark = files_df.sparkSession
    read_cost = F.col("size_bytes") + _OPEN_COST_BYTES
    num_files, total_bytes = files_df.agg(
        F.count("*"), F.coalesce(F.sum(read_cost), F.lit(1))
    ).first()
    bytes_per_core = -(-total_bytes // spark.sparkContext.defaultParallelism)
    target_bytes = min(
        bytes_per_core, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    num_groups = num_files // _FILES_PER_GROUP + 1
    group_id = F.pmod(F.hash("file_path"), F.lit(num_groups))
    capped_cost = F.least(read_cost, F.lit(target_bytes))
    cumulative_cost = F.sum(capped_cost).over(
        Window.partitionBy(group_id).orderBy(F.desc("size_bytes"), "file_path")
    )
    partition_id = (
        F.floor((cumulative_cost - capped_cost) / target_bytes) * num_groups + group_id
    ).cast("int")
    num_partitions = max(
        min(-(-total_bytes // target_bytes) + num_groups - 1, num_files), 1
    )
    return (
        files_df.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )


def read_text_lines(
    files_df: DataFrame,
    folder: Folder,
    split_bytes: int,
    transform_batches: Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ] = iter,
    **extra_columns: DataType,
) -> DataFrame:
    """Read each LF-delimited ``line`` as bytes from the large files in a materialized listing.

    Files are divided into splits of ``split_bytes``, with as many tasks as splits. Each split
    yields the lines that start in it, in order, with its ``file_path`` and ``split_start``. A
    leading byte order mark is removed.

    ``transform_batches`` appends ``extra_columns`` to each task's batches. Running it as a separate
    step would require a second Python worker per core.
    """
    root = filesystem.qualify_path(files_df.sparkSession, folder.path)
    split_offsets = F.sequence(F.lit(0), F.col("size_bytes"), F.lit(split_bytes))
    splits_df = files_df.select(
        "file_path", F.explode(split_offsets).alias("split_start")
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = filesystem.arrow_path(root)
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_path, start = split.values()
            with io.BufferedReader(
                file_system.open_input_file(f"{base}/{file_path}")
            ) as stream:
                for lines in _read_split_lines(stream, start, start + split_bytes):
                    split_columns = {
                        name: pa.repeat(value, len(lines))
                        for name, value in split.items()
                    }
                    yield pa.record_batch(split_columns | {"line": lines})

    repartitioned_df = splits_df.repartition(max(splits_df.count(), 1))
    schema = build_schema(splits_df.schema, line=BYTES, **extra_columns)
    return repartitioned_df.mapInArrow(
        lambda batches: transform_batches(read_splits(batches)), schema
    )


def _read_split_lines(
    stream: io.BufferedReader, start: int, end: int
) -> Iterator[pa.Array]:
    if start:
        stream.seek(start - 1)
        stream.readline()
    while (offset := stream.tell()) < end and (
        chunk := stream.read(min(end - offset, _BYTES_PER_READ))
    ):
        chunk += b"" if chunk.endswith(b"\n") else stream.readline()
        chunk = chunk if offset else chunk.removeprefix(codecs.BOM_UTF8)
        lines = compute.split_pattern(
            pa.array([chunk.removesuffix(b"\n")]), b"\n"
        ).flatten()
        for batch_start in range(0, len(lines), _LINES_PER_BATCH):
            yield lines.slice(batch_start, _LINES_PER_BATCH)


def _filter_accepted_files(entries_df: DataFrame, folder: Folder) -> DataFrame:
    return entries_df.where(
        F.isnotnull("size_bytes") & folder.accepts(F.col("file_path"))
    )


def _list_entries(
    subfolders_df: DataFrame, folder: Folder, recursive: bool
) -> DataFrame:
    """List each subfolder's entries. An empty name means the root. Folders have a null size."""
    root = filesystem.qualify_path(subfolders_df.sparkSession, folder.path)
    options = {"recursive": recursive, "allow_not_found": folder.may_be_absent}
    row_type = pa.struct(to_arrow_schema(_LISTING_SCHEMA))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = filesystem.arrow_path(root)
        paths = (
            f"{base}/{name}".rstrip("/")
            for batch in batches
            for name in batch[0].to_pylist()
        )
        entries = (
            (entry.path.removeprefix(base).lstrip("/"), entry.size, entry.mtime)
            for path in paths
            for entry in file_system.get_file_info(FileSelector(path, **options))
            if entry.type in (FileType.File, FileType.Directory)
        )
        while chunk := list(itertools.islice(entries, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return subfolders_df.toDF("name").mapInArrow(list_folders, _LISTING_SCHEMA)
