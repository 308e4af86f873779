"""Compare queries against all vectors without reshuffling the vectors for each query block.

The vectors are sorted and written to shared storage once, in partitions of bounded size (stripes).
Each task takes one query block and streams through one stripe, keeping its top results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import filesystem
from tillbook.distributed.scratch import new_scratch_path

# Tasks clamp scores that overflow int64 to these bounds, so they still sort first or last.
LOWEST, HIGHEST = -(2**63), 2**63 - 1

_FEWEST_QUERIES = 128

Bands = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Tiling:
    """Sizes, in vector components, of a task's query block, read batch (band) and stripe.

    At eight bytes per component, the defaults are 16 MB, 2 MB and 4 GB. They do not affect results.
    """

    block_numbers: int = 1 << 21
    band_numbers: int = 1 << 18
    stripe_numbers: int = 1 << 29


@dataclass(frozen=True)
class Stripes:
    """Vectors of at most ``width`` components, stored as Parquet partitioned by stripe."""

    folder: str
    count: int
    width: int
    tiling: Tiling

    @classmethod
    def write(
        cls,
        vectors: DataFrame,
        queries: DataFrame,
        order_by: Sequence[Column | str],
        tiling: Tiling,
    ) -> "Stripes":
        """Hash-partition vectors with distinct ids into stripes, each sorted by ``order_by``."""
        (n_vectors, width), (_, query_width) = (
            df.agg(F.count("*"), F.max(F.size("embedding"))).first()
            for df in (vectors, queries)
        )
        width = max(width or 1, query_width or 1)
        spark = vectors.sparkSession
        n_stripes = n_vectors * width // tiling.stripe_numbers + 1
        folder = new_scratch_path(spark, "stripes")
        (
            vectors.withColumn("stripe", F.pmod(F.xxhash64("vec_id"), F.lit(n_stripes)))
            .orderBy("stripe", *order_by)
            .write.partitionBy("stripe")
            .parquet(folder)
        )
        return cls(filesystem.qualify_path(spark, folder), n_stripes, width, tiling)

    def search(
        self,
        queries: DataFrame,
        scan: Callable[[pa.Table, Bands], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``scan`` to every (query block, stripe) pair. Expects materialized ``queries``."""
        n_queries = queries.count()
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        min_blocks = min(n_cores // self.count, n_queries // _FEWEST_QUERIES)
        n_blocks = max(
            n_queries * self.width // self.tiling.block_numbers + 1, min_blocks
        )
        first_task = F.pmod(F.hash("vec_id"), F.lit(n_blocks)) * self.count
        folder = self.folder
        n_stripes = self.count
        band_rows = self.tiling.band_numbers // self.width

        def search_stripe(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
            return scan(
                block,
                read_bands(f"{folder}/stripe={key[0].as_py() % n_stripes}", band_rows),
            )

        return (
            queries.withColumn(
                "task", F.explode(F.sequence(first_task, first_task + n_stripes - 1))
            )
            .repartitionById(n_blocks * n_stripes, "task")
            .groupBy("task")
            .applyInArrow(search_stripe, schema)
        )


def read_bands(stripe_folder: str, band_rows: int) -> Bands:
    """Yield the rows of a stripe in order, as record batches."""
    file_system, base = filesystem.arrow_path(stripe_folder)
    entries = file_system.get_file_info(FileSelector(base, allow_not_found=True))
    part_files = [
        entry.base_name for entry in entries if entry.base_name.startswith("part-")
    ]
    # Spark numbers part files in row order.
    for name in sorted(
        part_files, key=lambda file: (int(file.split("-")[1]), len(file), file)
    ):
        with parquet.ParquetFile(f"{base}/{name}", filesystem=file_system) as reader:
            yield from reader.iter_batches(max(band_rows, 1), use_threads=False)


def quantize_embedding(steps: int) -> Column:
    """Return ``floor(steps * x)`` for each component, as doubles to avoid integer overflow."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * steps
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform("embedding", quantize)


def select_valid_vectors(
    df: DataFrame, embedding: Column, *extra_cols: str
) -> DataFrame:
    """Return one row of ``vec_id, length, embedding`` and ``extra_cols`` per id.

    Rows with nulls or non-finite components are dropped. For duplicate ids, the vector with the
    largest L2 norm (``length``) is kept, with ties broken by the greatest values.
    """
    length = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), _hypot)
    return (
        df.select(
            F.col("vec_id").cast("long"), embedding.alias("embedding"), *extra_cols
        )
        .dropna()
        .filter(F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf))
        .groupBy("vec_id")
        .agg(
            F.max(F.struct(length.alias("length"), "embedding", *extra_cols)).alias(
                "longest"
            )
        )
        .select("vec_id", "longest.*")
    )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def check_score_overflow(score: str) -> Column:
    """Return an integer score column for output, raising an error if a value overflowed int64."""
    error = F.raise_error(f"a {score} to be returned does not fit in 64 bits")
    return (
        F.when(F.col(score).isin(LOWEST, HIGHEST), error)
        .otherwise(F.col(score))
        .alias(score)
    )


def _hypot(length: Column, component: Column) -> Column:
    """Accumulate an L2 norm without the intermediate overflow or underflow of a sum of squares."""
    return F.hypot(length, component)
