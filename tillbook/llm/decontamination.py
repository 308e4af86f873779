"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

Item-sized windows are keyed by sampled random walks (see ``edit_keys``), and every key match is
verified by exact edit distance.

Item keys are computed on the executors, and only two Bloom filters of bounded size are broadcast,
so documents are read once and never shuffled. The first filter skips passages that share too few
word n-grams with the items to contain a leak. The second drops keys that belong to no item. The
remaining keys are joined with the item keys, so the filters affect cost but never the result.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, unique_column_name
from tillbook.distributed.scratch import materialize, materialize_result
from tillbook.llm.documents import iter_chunks, text_hash, sanitized_text
from tillbook.llm.edit_keys import SizeClass, Tolerance, size_class, size_of
from tillbook.llm.key_filter import may_hold, broadcast_bloom_filter
from tillbook.llm.words import split_words, word_spans

_FIGURES = ("item_words", "edits", "start", "end")

Batches = Iterator[pa.RecordBatch]
SizeClasses = dict[int, SizeClass]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return ``doc_id, item_id, item_words, edits, start, end`` for each item found in each row.

    ``benchmark`` has columns ``item_id, text``. Every item with at least one word is searched for,
    independently of the other items. The span locates the closest passage (the first on a tie) as
    zero-based code point offsets with an exclusive end. Texts are searched in full, regardless of
    length.

    Null and empty texts match nothing. Items are deduplicated; duplicate documents and those with
    a null id are reported like any other. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    return _search_leaks(docs, benchmark, tolerance).select(
        "doc_id", "item_id", *_FIGURES
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    min_words: int = 1,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds an item of at least ``min_words`` words."""
    hash_column = unique_column_name(docs, "text_hash")
    hashed_docs = docs.withColumn(hash_column, text_hash())
    join_keys = ["doc_id", hash_column]
    leaks = _search_leaks(docs, benchmark, tolerance).filter(
        F.col("item_words") >= min_words
    )
    contaminated = leaks.select("doc_id", "text_hash").distinct().toDF(*join_keys)
    return lookup_join(
        hashed_docs,
        contaminated,
        join_keys,
        "anti",
        spread_by=join_keys,
        match_nulls=True,
    ).drop(hash_column)


def find_closest_passage(
    item: Sequence[int], words: Sequence[int]
) -> tuple[int, int, int]:
    """Return ``edits, start, end`` of the passage in ``words`` closest to ``item`` by edit distance."""
    edits, end = _find_best_match_end(item, words)
    _, length = _find_best_match_end(item[::-1], words[:end][::-1])
    return edits, end - length, end


def _find_best_match_end(item: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return ``edits, end`` of the best match, using bit-parallel edit distance (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    all_rows_mask = (1 << len(item)) - 1
    last_row_mask = 1 << (len(item) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    edits = len(item)
    best = (edits, 0)
    for end, word in enumerate(words, 1):
        match_or_neg = match_masks.get(word, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        edits += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        if edits < best[0]:
            best = (edits, end)
    return best


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance
) -> DataFrame:
    row_id = F.monotonically_increasing_id()
    texts = docs.select(
        "doc_id", text_hash().alias("text_hash"), sanitized_text().alias("text")
    )

    def search() -> DataFrame:
        items = materialize(_with_size_class(benchmark).withColumn("item_no", row_id))
        sizes = [
            row.size for row in items.select("size").distinct().collect() if row.size
        ]
        size_classes = {size: size_class(size, tolerance) for size in sizes}
        item_index = materialize(_build_item_index(items, size_classes))
        ngrams = item_index.filter("item_no IS NULL")
        item_keys = item_index.dropna()
        passages = _with_candidate_keys(
            _extract_candidate_passages(
                texts.withColumn("row", row_id), size_classes, ngrams
            ),
            size_classes,
            item_keys,
        )
        passages = materialize(passages.withColumn("passage_no", row_id))
        candidates = (
            passages.select("passage_no", F.explode("keys").alias("key"))
            .join(item_keys, "key")
            .select("passage_no", "item_no")
            .distinct()
            .join(passages.drop("keys").hint("merge"), "passage_no")
            .join(
                items.select("item_no", "item_id", F.col("text").alias("item")),
                "item_no",
            )
        )
        return (
            _verified(candidates, tolerance)
            .groupBy("row", "doc_id", "text_hash", "item_no", "item_id")
            .agg(F.min(F.struct(*_FIGURES)).alias("closest"))
            .select("doc_id", "text_hash", "item_id", "closest.*")
        )

    return materialize_result(docs.sparkSession, search)


def _with_size_class(benchmark: DataFrame) -> DataFrame:
    def add_size(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            word_counts = split_words(chunk["text"].to_pylist()).counts
            yield chunk.append_column(
                "size", pa.array(map(size_of, word_counts), pa.int64())
            )

    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    # Key generation is expensive relative to the data size, so repartition across all cores.
    items = items.repartition(benchmark.sparkSession.sparkContext.defaultParallelism)
    return items.mapInArrow(add_size, f"{items.schema.toDDL()}, size long")


def _chunk_by_size_class(
    batches: Batches, size_classes: SizeClasses
) -> Iterator[tuple]:
    """Yield chunks of rows sharing a ``size``, each with its size class and tokenized ``text``."""
    for batch in batches:
        for size, size_cls in size_classes.items():
            for chunk in iter_chunks([batch.filter(pc.equal(batch["size"], size))]):
                yield chunk, size_cls, split_words(chunk["text"].to_pylist())


def _build_item_index(items: DataFrame, size_classes: SizeClasses) -> DataFrame:
    """Return ``key, item_no`` for item keys and word n-grams. ``item_no`` is null for n-grams."""

    def generate_keys(batches: Batches) -> Batches:
        for chunk, size_cls, words in _chunk_by_size_class(batches, size_classes):
            ngrams = np.hstack(
                [size_cls.grams(words.ids, length) for length in size_cls.densities]
            )
            ngrams = np.unique_counts(ngrams).values
            yield pa.record_batch(
                {"key": ngrams, "item_no": pa.nulls(len(ngrams), pa.int64())}
            )
            for item_indices, keys in size_cls.item_keys(words):
                yield pa.record_batch(
                    {"key": keys, "item_no": chunk["item_no"].take(item_indices)}
                )

    return items.mapInArrow(generate_keys, "key long, item_no long")


def _extract_candidate_passages(
    texts: DataFrame, size_classes: SizeClasses, ngrams: DataFrame
) -> DataFrame:
    """Explode ``text`` into the passages where a leak of some ``size`` may start in the first half."""
    ngram_filter = broadcast_bloom_filter(ngrams, F.col("key"))

    def extract_passages(batches: Batches) -> Batches:
        might_contain = functools.partial(may_hold, ngram_filter.value)
        for chunk in iter_chunks(batches):
            doc_texts = chunk["text"].to_pylist()
            words = split_words(doc_texts)
            span_cache = {}
            doc_indices = []
            passages = []
            for size, size_cls in size_classes.items():
                for doc_index, first_word in size_cls.possible_starts(
                    words, might_contain
                ):
                    starts, ends = span_cache[doc_index] = span_cache.get(
                        doc_index
                    ) or word_spans(doc_texts[doc_index])
                    start = starts[first_word]
                    end = ends[first_word : first_word + 2 * size_cls.reach][-1]
                    doc_indices.append(doc_index)
                    passages.append(
                        (doc_texts[doc_index][start:end], size, size_cls.reach, start)
                    )
            if passages:
                batch = chunk.drop_columns("text").take(doc_indices)
                for name, values in zip(
                    ("text", "size", "reach", "offset"), zip(*passages)
                ):
                    batch = batch.append_column(name, pa.array(values))
                yield batch

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        extract_passages,
        f"{passthrough_ddl}, text string, size long, reach long, offset long",
    )


def _with_candidate_keys(
    passages: DataFrame, size_classes: SizeClasses, item_keys: DataFrame
) -> DataFrame:
    """Add the ``keys`` that each passage may share with an item, dropping passages with none."""
    bloom_filter = broadcast_bloom_filter(item_keys, F.col("key"))

    def add_keys(batches: Batches) -> Batches:
        for chunk, size_cls, words in _chunk_by_size_class(batches, size_classes):
            matches = []
            for passage_indices, keys in size_cls.passage_keys(words):
                hits = np.flatnonzero(may_hold(bloom_filter.value, keys))
                matches.append([passage_indices[hits], keys[hits]])
            passage_indices, keys = np.hstack(matches)
            offsets = np.append(
                0, np.bincount(passage_indices, minlength=len(chunk)).cumsum()
            )
            keys_by_passage = pa.ListArray.from_arrays(
                offsets, keys[np.argsort(passage_indices)]
            )
            yield chunk.append_column("keys", keys_by_passage)

    keyed_passages = passages.mapInArrow(
        add_keys, f"{passages.schema.toDDL()}, keys array<long>"
    )
    return keyed_passages.withColumn("keys", F.array_distinct("keys")).filter(
        F.size("keys") > 0
    )


def _verified(candidates: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Keep candidates with an ``item`` match within tolerance starting in the passage's first half."""
    passthrough = candidates.drop("text", "item", "size", "reach", "offset")
    passthrough_columns = passthrough.columns

    def verify(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            rows = chunk.select(["text", "reach", "offset"]).to_pylist()
            leaks = []
            passages, items = (
                split_words(chunk[name].to_pylist()) for name in ("text", "item")
            )
            for index, row in enumerate(rows):
                item = items.of(index).tolist()
                edits, start, end = find_closest_passage(
                    item, passages.of(index).tolist()
                )
                if edits <= tolerance.max_edits(len(item)) and start < row["reach"]:
                    starts, ends = (
                        row["offset"] + offsets for offsets in word_spans(row["text"])
                    )
                    leaks.append(
                        (index, len(item), edits, starts[start], ends[end - 1])
                    )
            index, *metrics = np.array(leaks, np.int64).reshape(-1, 5).T
            matches = chunk.select(passthrough_columns).take(index)
            yield pa.record_batch(
                [*matches.columns, *metrics], names=[*passthrough_columns, *_FIGURES]
            )

    metrics_ddl = ", ".join(f"{name} long" for name in _FIGURES)
    return candidates.mapInArrow(verify, f"{passthrough.schema.toDDL()}, {metrics_ddl}")
