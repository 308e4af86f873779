"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.components import connected_components
from tillbook.distributed.joins import unique_column_name, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.llm.documents import text_hash, sanitized_text
from tillbook.llm.hamming import find_hamming_edges

HASH_SEED = 42

_TEXT_KEY = ["doc_id", "text_hash"]
_SLICE_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)
_SHINGLES_PER_CHUNK = 2**16 - 1


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the ``text`` column as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle, and a null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.large_binary())
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in text_bytes], pa.int64()
        )

    return simhash(sanitized_text())


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, where edges join
    fingerprints that differ in at most ``max_distance`` bits. Blank texts form an ordinary cluster.
    Rows with a null id can connect other rows but never supply the ``component_id``, which is null
    if all ids in the cluster are null. Repeated rows count as duplicates. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    clustered = _with_components(fingerprints, max_distance)
    component_ids = materialize(
        clustered.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    # Both sides are materialized, so AQE can split partitions skewed by a very large cluster.
    return clustered.join(component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged.

    Different texts with the same id are evaluated separately. If several rows share a cluster's
    smallest id, a content hash breaks the tie. Rows with a null id are always kept.
    """
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    fingerprints = docs.select(
        "doc_id", text_hash().alias("text_hash"), fingerprint_col
    )
    clustered = _with_components(fingerprints, max_distance).dropna(subset="doc_id")
    representatives = clustered.groupBy("component").agg(
        F.min(F.struct(*_TEXT_KEY)).alias("leader")
    )
    duplicate_keys = materialize(
        union_by_name(
            clustered, representatives.select("leader.*", F.lit(True).alias("leads"))
        )
        .groupBy(*_TEXT_KEY)
        .agg((F.count("leads") > 0).alias("leads"), F.count("component").alias("rows"))
        .filter(~F.col("leads") | (F.col("rows") > 1))
    )
    retained_docs = _join_on_text_key(docs, duplicate_keys, "anti")
    tied_keys = duplicate_keys.filter("leads")
    if tied_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        _deduplicate_docs(_join_on_text_key(docs, tied_keys, "semi"))
    )


def _with_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Materialize ``df`` with a ``component`` column that holds one fingerprint per cluster."""
    df = materialize(df)
    edges = find_hamming_edges(
        materialize(df.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    # Both sides are materialized, so AQE can split partitions skewed by a heavily duplicated text.
    clustered = df.join(materialize(components), "fingerprint", "left")
    return materialize(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _join_on_text_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``keys`` on document id and text hash.

    ``keys`` grows with the corpus and is never broadcast. A shuffle hash join avoids sorting texts.
    """
    id_col, hash_col = (
        unique_column_name(docs, f"listed_{name}") for name in _TEXT_KEY
    )
    join_keys = keys.select(*_TEXT_KEY).toDF(id_col, hash_col).hint("shuffle_hash")
    return docs.join(
        join_keys,
        [F.col("doc_id") == F.col(id_col), text_hash() == F.col(hash_col)],
        how,
    )


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    """Keep one row per id and text, deterministically across row orders and task retries."""
    selected_row = F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*"))))
    return (
        docs.groupBy("doc_id", text_hash())
        .agg(selected_row.alias("chosen"))
        .select("chosen.*")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    shingles = _iter_shingles(text, shingle_words)
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        chunk := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    """Yield shingles lazily to avoid holding all the words of a very long text in one list."""
    words = itertools.chain.from_iterable(
        match[0].lower().split() for match in _SLICE_PATTERN.finditer(text)
    )
    first_words = list(itertools.islice(words, shingle_words))
    iterators = itertools.tee(itertools.chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(*(itertools.islice(it, n, None) for n, it in enumerate(iterators))),
    )
