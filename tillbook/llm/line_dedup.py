"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licences.

Only line hashes are sorted. To avoid skew, they are range-partitioned by hash, document and
position, so a line that makes up a third of the corpus is spread over a third of the tasks. Each
task scans its partition and emits the occurrences after a line's first document. The result is one
small bitmap per document, which can be stored and applied to the texts at read time.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import unique_column_name, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.llm.documents import text_hash, sanitized_text

_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SORT_COLUMNS = [*_HASH_COLUMNS, *_DOCUMENT_KEY, "position"]


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc_id, text_hash, n_lines, n_dropped, keep_runs`` for each document.

    Text is split on line feeds, and lines are compared by 128-bit hash after trimming ASCII
    whitespace and lowercasing A-Z. A line of at least ``min_length`` code points is kept only in
    the document with the smallest id that contains it. Repeats within that document are all kept.

    ``keep_runs`` is the run-length encoded bitmap: alternating counts of kept and dropped lines,
    starting with kept.

    A null or empty text counts as one empty line. Rows that share an id count as one document, with
    one bitmap per distinct text. Rows with a null id are skipped. Other columns are ignored, and
    empty input returns no rows.
    """
    # Materialize because range partitioning reads its input twice, and hashes are cheaper to read.
    lines = materialize(_explode_line_hashes(docs, min_length))
    line_counts = lines.filter(F.col("position") == 0).select(*_DOCUMENT_KEY, "n_lines")
    return (
        union_by_name(
            line_counts,
            _find_duplicate_lines(lines.dropna(subset="high").select(*_SORT_COLUMNS)),
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.collect_set("position").alias("dropped"),
        )
        .select(
            *_DOCUMENT_KEY,
            F.col("n_lines").cast("long"),
            F.size("dropped").cast("long").alias("n_dropped"),
            _run_lengths(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the lines marked as dropped from ``text``, and add ``n_lines`` and ``n_dropped``.

    A row keeps all its lines if it has no bitmap, or if its text has changed since the bitmap was
    built. A null text becomes an empty string.
    """
    bitmap_col = unique_column_name(docs, "bitmap")
    hash_col = unique_column_name(docs, "text_hash")
    bitmaps_with_drops = bitmaps.filter(F.col("n_dropped") > 0).select(
        "doc_id",
        F.col("text_hash").alias(hash_col),
        F.struct("n_dropped", "keep_runs").alias(bitmap_col),
    )
    runs = F.col(bitmap_col)["keep_runs"]
    lines = F.split(sanitized_text(), "\n")
    keep_mask = F.flatten(
        F.transform(runs, lambda run, index: F.array_repeat(index % 2 == 0, run))
    )
    kept_lines = F.zip_with(
        lines, keep_mask, lambda line, is_kept: F.when(~is_kept, None).otherwise(line)
    )
    # Bitmaps grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    return (
        docs.withColumn(hash_col, text_hash())
        .join(bitmaps_with_drops.hint("shuffle_hash"), ["doc_id", hash_col], "left")
        .withColumns(
            {
                "text": F.coalesce(F.array_join(kept_lines, "\n"), sanitized_text()),
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": F.coalesce(F.col(bitmap_col)["n_dropped"], F.lit(0)),
            }
        )
        .drop(bitmap_col, hash_col)
    )


def _explode_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row with a hash for each line of at least ``min_length`` code points.

    Each document's first line is always included to carry ``n_lines``, with a null hash if too short.
    """
    stripped = F.btrim(F.col("line"), F.lit(string.whitespace))
    normalized = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    meets_min_length = F.length(stripped) >= min_length
    return (
        docs.dropna(subset="doc_id")
        .select(
            F.col("doc_id").cast("long"),
            text_hash().alias("text_hash"),
            F.split(sanitized_text(), "\n").alias("lines"),
        )
        .withColumn("n_lines", F.size("lines"))
        .select(
            *_DOCUMENT_KEY,
            "n_lines",
            F.posexplode_outer("lines").alias("position", "line"),
        )
        .filter(meets_min_length | (F.col("position") == 0))
        .withColumn("key", F.when(meets_min_length, normalized))
        .select(
            *_DOCUMENT_KEY,
            "n_lines",
            "position",
            *(
                F.when(
                    F.col("key").isNotNull(), F.xxhash64(F.lit(hash_col), "key")
                ).alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
        )
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the document key and position of each line whose hash also occurs under a smaller id."""
    scanned = materialize(
        lines.repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(_scan_sorted_partition, f"{lines.schema.toDDL()}, edge boolean")
    )
    boundary_duplicates = (
        scanned.filter("edge")
        .withColumn("owner", F.min("doc_id").over(Window.partitionBy(*_HASH_COLUMNS)))
        .filter((F.col("doc_id") > F.col("owner")) & F.col("position").isNotNull())
    )
    return union_by_name(scanned.filter(~F.col("edge")), boundary_duplicates).select(
        *_DOCUMENT_KEY, "position"
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate lines in a sorted partition, plus its boundary rows flagged as ``edge``.

    The first hash may continue from an earlier partition, so its lines in the first document cannot
    be resolved locally. To resolve them later, each partition also emits a sentinel row with the
    smallest ``doc_id`` for its last hash.
    """
    first_key = last_key = None
    for batch in batches:
        high, low, doc_ids = (
            batch[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        if first_key is None:
            first_key = last_key = (high[0], low[0], doc_ids[0])
        is_new_hash = (high != np.r_[last_key[0], high[:-1]]) | (
            low != np.r_[last_key[1], low[:-1]]
        )
        min_doc_ids = np.r_[last_key[2], doc_ids[is_new_hash]][np.cumsum(is_new_hash)]
        is_unresolved = (
            (high == first_key[0]) & (low == first_key[1]) & (doc_ids == first_key[2])
        )
        flagged = batch.append_column("edge", pa.array(is_unresolved))
        yield flagged.filter(is_unresolved | (doc_ids != min_doc_ids))
        last_key = (high[-1], low[-1], min_doc_ids[-1])
    if last_key is not None:
        sentinel = [[value] for value in (*last_key, 0, None, True)]
        yield pa.record_batch(sentinel, schema=flagged.schema)


def _run_lengths(dropped_positions: Column, n_lines: Column) -> Column:
    next_positions = F.transform(dropped_positions, lambda position: position + 1)
    boundaries = F.sort_array(
        F.concat(
            F.array_except(dropped_positions, next_positions),
            F.array_except(next_positions, dropped_positions),
        )
    )
    return F.zip_with(
        F.array_prepend(boundaries, 0),
        F.array_append(boundaries, n_lines),
        lambda start, end: end - start,
    )
