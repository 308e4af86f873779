"""Checkpoint the result of an expensive step so that a restarted job can reuse it."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import filesystem
from tillbook.distributed.joins import union_by_name
from tillbook.distributed.scratch import scratch_scope

_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


def load_or_compute(
    checkpoint_dir: str, inputs: Sequence[DataFrame], compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the checkpoint, calling ``compute`` only if it is missing or the input files changed.

    Each attempt writes to a new subdirectory, which is recorded in a manifest once complete. An
    interrupted attempt is therefore never read, and nothing in ``checkpoint_dir`` needs deleting.
    """
    spark = inputs[0].sparkSession
    manifest_path = f"{checkpoint_dir}/finished.json"
    digest = _fingerprint_input_files(inputs)
    manifest = json.loads(filesystem.read_text_file(spark, manifest_path) or "{}")
    if manifest.get("inputs") != digest:
        manifest = {"inputs": digest, "attempt": uuid.uuid4().hex}
        with scratch_scope(spark):
            compute().write.parquet(f"{checkpoint_dir}/{manifest['attempt']}")
        filesystem.write_text_file(spark, manifest_path, json.dumps(manifest))
    return spark.read.parquet(
        filesystem.literal_glob(f"{checkpoint_dir}/{manifest['attempt']}")
    )


def _fingerprint_input_files(tables: Sequence[DataFrame]) -> str:
    """Hash the input files' metadata without reading any data columns.

    The fingerprint changes when a file containing rows is added, removed or rewritten.
    """
    files = union_by_name(
        *(df.select(df.metadataColumn("_metadata").alias("file")) for df in tables)
    )
    files = files.select(
        *(f"file.{name}" for name in _FILE_METADATA_COLUMNS)
    ).distinct()
    return str(files.agg(F.bit_xor(F.xxhash64(*_FILE_METADATA_COLUMNS))).first()[0])
