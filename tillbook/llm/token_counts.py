"""Count tokens, using a persistent cache to avoid re-encoding texts.

Counts are cached in Parquet, keyed by two digests: one of the normalized text, and one of the
tokenizer file and library version. Each run joins its digests against the cache, encodes one copy
of each uncached text, and appends the new counts.
"""

import hashlib
import importlib.metadata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import filesystem
from tillbook.distributed.joins import check_broadcastable
from tillbook.distributed.scratch import materialize
from tillbook.llm.documents import iter_chunks, sanitized_text

_LIBRARY_BY_EXTENSION = {".model": "sentencepiece", ".json": "tokenizers"}
_CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


@dataclass(frozen=True)
class Tokenizer:
    """A serialized vocabulary and the library that loads it. Executors don't need the file."""

    library: str
    vocabulary: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARY_BY_EXTENSION)}: {path}"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """Cache key covering everything that can affect counts: library, version and vocabulary."""
        library_version = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.vocabulary).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function that applies no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary
            )
            return lambda text: len(processor.encode(text))

        import tokenizers

        encoder = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda text: len(encoder.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_folder: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, cached`` for every row and update the cache.

    By default, normalization only replaces null with an empty string and repairs invalid UTF-8, so
    counts match the library's exactly. If ``normalize`` is given, its output is counted instead.
    ``cached`` is true if the count was stored before this run. Rows with duplicate or null ids are
    counted as usual. Each text is encoded whole, so a task holds all its token ids in memory. Other
    columns are ignored, and empty input returns no rows. Only one run may write to a cache at a time.
    """
    texts = docs.select(
        "doc_id", F.coalesce(normalize(sanitized_text()), F.lit("")).alias("text")
    )
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    doc_digests = materialize(
        texts.select(
            "doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")
        )
    )
    cache_lookup = materialize(
        doc_digests.groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(
            _read_cached_counts(docs.sparkSession, cache_folder, tokenizer),
            "content",
            "left",
        )
    )
    counts = cache_lookup.dropna(subset="n_tokens").select("content", "n_tokens")
    counts = counts.withColumn("cached", F.lit(True))
    cache_misses = cache_lookup.filter(F.col("n_tokens").isNull())
    if not cache_misses.isEmpty():
        new_counts = materialize(
            _encode(_select_texts_to_encode(texts, cache_misses), tokenizer)
        )
        cache_entries = new_counts.withColumn("tokenizer", F.lit(tokenizer.digest))
        cache_entries.write.partitionBy("tokenizer").parquet(
            cache_folder, mode="append"
        )
        counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
    # Both sides are materialized, so AQE can split partitions skewed by a heavily duplicated text.
    return doc_digests.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _read_cached_counts(
    spark: SparkSession, cache_folder: str, tokenizer: Tokenizer
) -> DataFrame:
    """Read one count per content digest, deduplicating entries left by interrupted runs."""
    filesystem.make_folder(spark, cache_folder)
    return (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(filesystem.literal_glob(cache_folder))
        .filter(F.col("tokenizer") == tokenizer.digest)
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _select_texts_to_encode(texts: DataFrame, cache_misses: DataFrame) -> DataFrame:
    """Select the uncached texts, joining on id as well as digest to skip duplicates.

    A warm cache has few misses. They are broadcast if small enough, to avoid shuffling the texts.
    """
    miss_keys = cache_misses.select(
        F.col("doc_id").alias("id"), F.col("content").alias("miss")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("content") == F.col("miss")
    )
    miss_keys, can_broadcast = check_broadcastable(miss_keys)
    miss_keys = miss_keys.hint("broadcast" if can_broadcast else "shuffle_hash")
    return texts.join(miss_keys, join_condition, "semi").select("content", "text")


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(
        tokenizer.vocabulary
    )
    library = tokenizer.library

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for chunk in iter_chunks(batches):
            counter = (
                counter or Tokenizer(library, broadcast_vocabulary.value).counter()
            )
            text_by_digest = dict(
                zip(chunk["content"].to_pylist(), chunk["text"].to_pylist())
            )
            counts = [counter(text) for text in text_by_digest.values()]
            yield pa.record_batch({"content": list(text_by_digest), "n_tokens": counts})

    return texts.mapInArrow(encode, "content binary, n_tokens long").distinct()
