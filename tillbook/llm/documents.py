"""Document-reading helpers shared by all operators."""

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slice_by_size

CHUNK_BYTES = 1 << 19


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_hash() -> Column:
    """Hash ``text`` to distinguish texts that share an id and spread them across shuffle partitions."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, regardless of their size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def stratified_sample(
    df: DataFrame, sample_size: int, group_size: Column, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows by ``doc_id`` hash, roughly balanced across groups.

    ``group_size`` is the row count of each row's group. Scaling the hash by it gives all groups the
    same density of low sort keys, and provides a cutoff for filtering out rows before the sort.
    """
    sort_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
        / 2.0**63
        * group_size
    )
    return (
        df.filter(sort_key < 2 * sample_size + 100)
        .orderBy(sort_key, "doc_id")
        .limit(sample_size)
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``chunk_bytes`` of text. An oversized text gets its own."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by ``text`` size to bound a task's working memory."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
