"""Write files with custom names directly from the executor tasks that hold their content.

Spark's built-in writers cannot set file names, and they commit folders sequentially in a single
thread, which is too slow for one file per site-month.
"""

import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import filesystem
from tillbook.distributed.scratch import materialize, new_scratch_path, scratch_scope
from tillbook.sources.folder import PARTIAL_FILE_SUFFIX

_COPY_BUFFER_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def write_files(
    chunks: DataFrame,
    folder: str,
    group_cols: Sequence[str] = ("file_path",),
    sort_cols: Sequence[str] = (),
) -> None:
    """Write one file per group, concatenating its chunks' ``content`` in ``sort_cols`` order.

    Each file is sorted by a single task, so use this only for files of bounded size. Only the
    first chunk of a file needs a ``file_path``.
    """
    # Keys often share a prefix, so sort by hash first to avoid costly string comparisons.
    partitioned_df = chunks.withColumn(
        "_file_hash", F.xxhash64(*group_cols)
    ).repartition(*group_cols)
    _write_sorted_chunks(
        _sort_chunks(partitioned_df, ["_file_hash", *group_cols, *sort_cols]), folder
    )


def write_large_files(
    chunks: DataFrame, folder: str, group_cols: Sequence[str], sort_cols: Sequence[str]
) -> None:
    """Write files like ``write_files``, but of any size. Every chunk needs a ``file_path``.

    Chunks are range-partitioned, sorted in parallel and written as part files to the shared
    scratch folder. A single task then concatenates each file's parts with a stream copy.
    """
    spark = chunks.sparkSession
    root = _ensure_folder(chunks, folder)
    with scratch_scope(spark):
        parts_root = _ensure_folder(chunks, new_scratch_path(spark, "parts"))

        def concat_parts(batches: Batches) -> None:
            file_system, base = filesystem.arrow_path(root)
            rows = (row for batch in batches for row in batch.to_pylist())
            for file_path, part_rows in itertools.groupby(
                rows, key=lambda row: row["file_path"]
            ):
                contents = _read_parts(parts_root, (row["part"] for row in part_rows))
                _write_atomically(file_system, _resolve_path(base, file_path), contents)

        parts = materialize(write_parts(chunks, parts_root, [*group_cols, *sort_cols]))
        partitioned_df = parts.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        _for_each_partition(
            partitioned_df.sortWithinPartitions("file_path", "position"), concat_parts
        )


def write_parts(chunks: DataFrame, root: str, sort_cols: Sequence[str]) -> DataFrame:
    """Lazily write the chunks as part files, returning ``file_path, part, position`` for each.

    A retried task writes under new names, and only the names from its last attempt are returned.
    """

    def write_partition(batches: Batches) -> Batches:
        file_system, base = filesystem.arrow_path(root)
        for file_path, contents in _group_contents_by_file(batches):
            part = uuid.uuid4().hex
            _write_bytes(file_system, f"{base}/{part}", contents)
            yield pa.record_batch({"file_path": [file_path], "part": [part]})

    sorted_chunks = _sort_chunks(chunks.repartitionByRange(*sort_cols), sort_cols)
    parts = sorted_chunks.mapInArrow(write_partition, "file_path string, part string")
    return parts.withColumn("position", F.spark_partition_id())


def move_files(files: DataFrame, source_folder: str, target_folder: str) -> None:
    """Move each ``file_path`` found in ``source_folder`` to the same path in ``target_folder``."""
    roots = [
        filesystem.qualify_path(files.sparkSession, path)
        for path in (source_folder, target_folder)
    ]

    def move_partition_files(batches: Batches) -> None:
        (file_system, source_base), (_, target_base) = map(filesystem.arrow_path, roots)
        for batch in batches:
            for file_path in batch["file_path"].to_pylist():
                source = _resolve_path(source_base, file_path)
                target = _resolve_path(target_base, file_path)
                if file_system.get_file_info(source).is_file:
                    file_system.create_dir(posixpath.dirname(target))
                    file_system.move(source, target)

    _for_each_partition(files.select("file_path"), move_partition_files)


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Restore a folder from a table with one row of ``file_path`` and ``file_bytes`` per file.

    Large files are streamed to the Python worker in chunks rather than sent whole.
    """
    files = archive.select("file_path", F.col("file_bytes").alias("content"))
    offsets = F.sequence(
        F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(_COPY_BUFFER_BYTES)
    )
    chunk = F.substr("content", F.col("start"), F.lit(_COPY_BUFFER_BYTES))
    chunks = (
        _sort_chunks(files.repartition("file_path"), ["file_path"])
        .withColumn("start", F.explode(offsets))
        .select("file_path", chunk.alias("content"))
    )
    _write_sorted_chunks(chunks, folder)


def _write_sorted_chunks(chunks: DataFrame, folder: str) -> None:
    """Write files whose chunks are already contiguous and ordered within a partition."""
    root = _ensure_folder(chunks, folder)

    def write_partition(batches: Batches) -> None:
        file_system, base = filesystem.arrow_path(root)
        for file_path, contents in _group_contents_by_file(batches):
            _write_atomically(file_system, _resolve_path(base, file_path), contents)

    _for_each_partition(chunks, write_partition)


def _ensure_folder(df: DataFrame, folder: str) -> str:
    filesystem.make_folder(df.sparkSession, folder)
    return filesystem.qualify_path(df.sparkSession, folder)


def _sort_chunks(chunks: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    return chunks.sortWithinPartitions(*sort_cols).select(
        "file_path", F.col("content").cast("binary")
    )


def _for_each_partition(df: DataFrame, action: Callable[[Batches], None]) -> None:
    def process_partition(batches: Batches) -> Batches:
        action(batches)
        yield from ()

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _resolve_path(base: str, file_path: str) -> str:
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(f"{file_path!r} is not a plain path within the folder")
    return f"{base}/{file_path}"


def _write_atomically(
    file_system: FileSystem, target: str, contents: Iterable[pa.Buffer]
) -> None:
    """Write to a hidden temporary file, then rename it to ``target``.

    Readers never see a partial file, and task retries are idempotent.
    """
    temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}{PARTIAL_FILE_SUFFIX}"
    file_system.create_dir(posixpath.dirname(target))
    _write_bytes(file_system, temp_path, contents)
    file_system.move(temp_path, target)


def _write_bytes(
    file_system: FileSystem, path: str, contents: Iterable[pa.Buffer]
) -> None:
    with file_system.open_output_stream(path, compression=None) as stream:
        for content in contents:
            stream.write(content)


def _read_parts(root: str, names: Iterable[str]) -> Iterator[pa.Buffer]:
    file_system, base = filesystem.arrow_path(root)
    for name in names:
        with file_system.open_input_stream(f"{base}/{name}") as stream:
            while content := stream.read_buffer(_COPY_BUFFER_BYTES):
                yield content


def _group_contents_by_file(
    batches: Batches,
) -> Iterator[tuple[str, Iterator[pa.Buffer]]]:
    for file_path, group in itertools.groupby(
        _iter_file_buffers(batches), key=lambda pair: pair[0]
    ):
        yield file_path, (content for _, content in group)


def _iter_file_buffers(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield a path and a buffer slice for each file in each Arrow batch.

    A file's chunks are contiguous in the batch's data buffer, so one slice covers them all.
    """
    file_path = None
    for batch in batches:
        paths = compute.run_end_encode(batch["file_path"])
        contents = batch["content"]
        if contents.null_count:
            raise ValueError("the content of a file is null")
        contents = contents.cast(pa.large_binary())
        _, offsets, data = contents.buffers()
        offsets = np.frombuffer(offsets, np.int64)[contents.offset :]
        bounds = offsets[[0, *paths.run_ends.to_pylist()]].tolist()
        for run_path, (start, end) in zip(
            paths.values.to_pylist(), itertools.pairwise(bounds)
        ):
            file_path = file_path if run_path is None else run_path
            yield file_path, data[start:end]
