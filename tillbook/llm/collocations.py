"""Mine collocations by dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is tokenized once and stored in shards, which are scanned cyclically. The end of each
shard scan is called a stop. Words are counted from the start. A longer phrase becomes active at the
first stop where both its prefix and its suffix (one word shorter) have reached the threshold, and
is then counted for one full cycle. All lengths are counted concurrently and most phrases are pruned.

Active phrases are not enumerated, since even the pairs of frequent words would be too many. Tasks
receive a fixed-size hash table of the stop at which each phrase became frequent. A collision only
starts a phrase's cycle early. Counts are keyed by phrase text, so they are always exact.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import filesystem
from tillbook.distributed.joins import union_by_name
from tillbook.distributed.running import with_row_number
from tillbook.distributed.scratch import (
    materialize,
    materialize_result,
    new_scratch_path,
)
from tillbook.llm.documents import iter_chunks, sanitized_text
from tillbook.llm.key_filter import apply_bloom_filter, single_bit_mask
from tillbook.llm.spaced_words import SpacedWords, extend_ngram_hashes

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1000
TABLE_BITS = 25

# Punctuation and line breaks that a phrase cannot span.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_DELIMITER_TRANSLATION = bytes.maketrans(
    _SEGMENT_DELIMITERS, b"." * len(_SEGMENT_DELIMITERS)
)
_PHRASE_KEY = ["lang", "phrase"]
_NEVER = 255
_BLOCK_BYTES = 6 << 20

Batches = Iterator[pa.RecordBatch]


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    n_shards: int = 3,
    table_bits: int = TABLE_BITS,
) -> DataFrame:
    """Find the words and phrases that occur at least ``min_count`` times in a language.

    Returns ``lang, phrase, count``. Texts are split into segments on ``.,;:!?`` and line breaks,
    then into words on spaces and tabs, with ASCII letters lowercased. Occurrences may overlap but
    never span segments. The empty phrase holds the total word count of its language.

    Neither ``n_shards`` nor the hash table size (``2 ** table_bits`` bytes) affects the result.
    Once frequent phrases outnumber the table's cells, more and more rare ones are counted too.

    A null language is treated as ``und`` and a null text as empty. Duplicate rows are all counted,
    and no other column is read. A task holds a few megabytes of text at a time, or one oversized
    text. Empty input produces no rows.
    """
    if (
        min(min_count, max_words, n_shards) < 1
        or max_words * n_shards >= _NEVER
        or table_bits < 6
    ):
        raise ValueError(
            f"need positive numbers, under {_NEVER} stops, and a table of 6 bits"
        )

    def count_phrases() -> DataFrame:
        shard_cycle = itertools.cycle(_write_shards(docs, n_shards))
        stop_table = np.full(1 << table_bits, _NEVER, np.uint8)
        counts, last_start = [], 0
        while len(counts) < last_start + n_shards:
            active_starts = range(max(len(counts) + 1 - n_shards, 0), len(counts) + 1)
            counts.append(
                _count_active_phrases(
                    next(shard_cycle), stop_table, active_starts, max_words
                )
            )
            # Phrases that are still active only have counts from the most recent cycle.
            cells = _collect_extendable_cells(
                _filter_frequent(counts[-n_shards:], min_count, n_shards),
                max_words,
                len(stop_table),
            )
            if len(new_cells := cells[stop_table[cells] == _NEVER]):
                stop_table[new_cells] = last_start = len(counts)
        word_totals = _sum_counts(
            union_by_name(*counts[:n_shards]).filter(F.col("phrase") == "")
        )
        return union_by_name(_filter_frequent(counts, min_count, n_shards), word_totals)

    return materialize_result(docs.sparkSession, count_phrases)


def rank_collocations(
    phrases: DataFrame, top_n: int = 2000, subsumption_percent: int = 100
) -> DataFrame:
    """Rank the output of ``frequent_phrases`` and keep the ``top_n`` collocations per language.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A multi-word phrase occurs ``a`` times among
    ``n`` words. For each two-way split, the left and right parts occur ``l`` and ``r`` times, and
    the score is ``1000 * a * n / (l * r)``, rounded down in exact arithmetic. The lowest-scoring
    split is used, and the earliest on a tie. A phrase is dropped if a longer phrase containing it
    accounts for at least ``subsumption_percent`` of its occurrences. Rank ties are broken by
    descending frequency, then by byte order. A language with no such phrases produces no rows.
    """
    words, length = F.col("words"), F.size("words")
    candidates = phrases.select(*_PHRASE_KEY, F.col("count").alias("a"))
    candidates = candidates.withColumn("words", F.split("phrase", " ")).filter(
        length > 1
    )

    def slice_phrase(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    def with_count(df: DataFrame, name: str, phrase: Column) -> DataFrame:
        """Add the count of ``phrase``. A sort-merge join lets AQE handle skew from common words."""
        counts = (
            phrases.select(*_PHRASE_KEY, "count")
            .toDF("lang", "part", name)
            .hint("merge")
        )
        return df.withColumn("part", phrase).join(counts, ["lang", "part"]).drop("part")

    # A phrase is never more frequent than its subphrases, so checking one-word extensions is enough.
    subphrase = F.explode(
        F.array(slice_phrase(1, length - 1), slice_phrase(2, length - 1))
    ).alias("phrase")
    extension_counts = candidates.select("lang", subphrase, F.col("a").alias("longer"))
    split_point = F.col("cut")
    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    splits = with_count(
        with_count(splits, "l", slice_phrase(1, split_point)),
        "r",
        slice_phrase(split_point + 1, length),
    )
    splits = with_count(splits, "n", F.lit(""))
    a, n, left, right = (F.col(name).cast("decimal(19,0)") for name in "anlr")
    splits = splits.withColumn(
        "score", F.call_function("div", a * n * SCORE_SCALE, left * right)
    )
    scored = (
        union_by_name(splits, extension_counts)
        .groupBy(*_PHRASE_KEY)
        .agg(
            F.min(
                F.when(split_point.isNotNull(), F.struct("score", "cut", *"alrn"))
            ).alias("weakest"),
            F.coalesce(F.max("longer"), F.lit(0)).alias("longer"),
        )
        .filter(100 * F.col("longer") < subsumption_percent * F.col("weakest.a"))
        .select(*_PHRASE_KEY, "weakest.*")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = with_row_number(materialize(scored), "rank", ["lang"], order).filter(
        F.col("rank") <= top_n
    )
    return ranked.select("lang", "rank", "phrase", *"alrn", "score")


class _Block(NamedTuple):
    """Dictionary-encoded words of texts in one language, with a period token between segments."""

    vocabulary: pa.Array
    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lang: str) -> "_Block":
        joined = b".".join(texts.cast(pa.large_binary()).to_pylist()).translate(
            _DELIMITER_TRANSLATION
        )
        spaced = pa.array([joined.replace(b".", b" . ")], pa.large_binary())
        words = SpacedWords.of(spaced.view(pa.large_string()))
        return cls(words.vocabulary, words.hashes(_language_seed(lang)), words.codes)

    @classmethod
    def unpacked(cls, buffer: pa.Buffer) -> "_Block":
        (batch,) = pa.ipc.open_stream(buffer)
        vocabulary, *numeric_arrays = (column.values for column in batch.columns)
        return cls(vocabulary, *(array.to_numpy() for array in numeric_arrays))

    def packed(self) -> bytes:
        """Serialize the block to a single binary value to avoid per-word processing in the JVM."""
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in self
        ]
        batch = pa.record_batch(columns, names=self._fields)
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), batch.schema, options=options
        ) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()


def _iter_active_phrases(
    block: _Block, stop_table: np.ndarray, active_starts: range, max_words: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """For each length, yield the phrases whose cycle began in ``active_starts`` and their counts."""
    (vocabulary, word_hashes, codes), mask = block, len(stop_table) - 1
    is_word = pc.not_equal(vocabulary, ".").to_numpy(zero_copy_only=False)
    if 0 in active_starts:
        counts = np.bincount(codes, minlength=len(vocabulary)) * is_word
        yield vocabulary.filter(counts > 0), pa.array(counts[counts > 0])
        yield pa.array([""]), pa.array([counts.sum()])

    frequent_since = np.where(is_word, stop_table[word_hashes & mask], _NEVER)[codes]
    positions = np.flatnonzero(frequent_since != _NEVER)
    frequent_since = frequent_since[positions]
    hashes = word_hashes[codes[positions]]
    for length in range(2, max_words + 1):
        cycle_starts = np.maximum(frequent_since[:-1], frequent_since[1:])
        started_indices = np.flatnonzero(
            (cycle_starts != _NEVER) & (positions[1:] == positions[:-1] + 1)
        )
        positions = positions[started_indices]
        cycle_starts = cycle_starts[started_indices]
        active_positions = positions[cycle_starts >= active_starts[0]]
        word_arrays = (
            vocabulary.take(codes[active_positions + offset])
            for offset in range(length)
        )
        phrases = pc.binary_join_element_wise(
            *word_arrays, pa.scalar(" ", vocabulary.type)
        )
        yield tuple(phrases.value_counts().flatten())
        hashes = extend_ngram_hashes(
            hashes[started_indices], word_hashes[codes[positions + length - 1]]
        )
        frequent_since = np.maximum(cycle_starts, stop_table[hashes & mask])


def _language_seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode())


def _chunk_by_language(
    batches: Batches, chunk_bytes: int = _BLOCK_BYTES
) -> Iterator[tuple[str, pa.Array]]:
    for chunk in iter_chunks(batches, chunk_bytes):
        for lang in chunk["lang"].unique():
            yield lang.as_py(), chunk["text"].filter(pc.equal(chunk["lang"], lang))


def _write_shards(docs: DataFrame, n_shards: int) -> list[DataFrame]:
    """Write texts to shards round-robin, so that each shard is representative of the corpus."""

    def assign_shards(batches: Batches) -> Batches:
        shard_ids = itertools.cycle(range(n_shards))
        for lang, texts in _chunk_by_language(batches, n_shards * _BLOCK_BYTES):
            for offset in range(min(n_shards, len(texts))):
                block = _Block.of(texts[offset::n_shards], lang).packed()
                yield pa.record_batch(
                    {"lang": [lang], "block": [block], "shard": [next(shard_ids)]}
                )

    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNDETERMINED_LANGUAGE)).alias(
        "lang"
    )
    df = docs.select(lang, sanitized_text().alias("text"))
    df = df.mapInArrow(assign_shards, "lang string, block binary, shard long")
    path = new_scratch_path(docs.sparkSession, "shards")
    df.write.partitionBy("shard").parquet(path, compression="none")
    blocks = docs.sparkSession.read.schema(df.schema).parquet(
        filesystem.literal_glob(path)
    )
    return [
        blocks.filter(F.col("shard") == shard_id).drop("shard")
        for shard_id in range(n_shards)
    ]


def _count_active_phrases(
    shard: DataFrame, stop_table: np.ndarray, active_starts: range, max_words: int
) -> DataFrame:
    """Count the active phrases in one shard and materialize the result."""
    table_broadcast = shard.sparkSession.sparkContext.broadcast(
        pa.compress(stop_table, asbytes=True)
    )
    table_size = len(stop_table)

    def count_partition(batches: Batches) -> Batches:
        table = np.frombuffer(
            pa.decompress(table_broadcast.value, table_size), np.uint8
        )
        for lang, serialized in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            block = _Block.unpacked(serialized.as_buffer())
            for phrases, counts in _iter_active_phrases(
                block, table, active_starts, max_words
            ):
                columns = [
                    pa.repeat(lang, len(phrases)),
                    phrases.cast(pa.string()),
                    counts,
                ]
                yield pa.record_batch(columns, names=[*_PHRASE_KEY, "count"])

    counts = materialize(
        _sum_counts(
            shard.mapInArrow(count_partition, "lang string, phrase string, count long")
        )
    )
    table_broadcast.destroy()
    return counts


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PHRASE_KEY).agg(F.sum("count").alias("count"))


def _filter_frequent(
    counts: Sequence[DataFrame], min_count: int, n_shards: int
) -> DataFrame:
    """Return the phrases whose total count is at least ``min_count``.

    A frequent phrase must reach its share of the threshold in at least one shard. Very few phrases
    do, so a Bloom filter prunes the rest before the shuffle.
    """
    partial_counts = union_by_name(*counts).filter(F.col("phrase") != "")
    candidates = partial_counts.filter(
        F.col("count") >= -(-min_count // min(n_shards, len(counts)))
    )
    totals = _sum_counts(
        apply_bloom_filter(partial_counts, F.xxhash64(*_PHRASE_KEY), candidates)
    )
    return totals.filter(F.col("count") >= min_count)


def _collect_extendable_cells(
    frequent: DataFrame, max_words: int, table_size: int
) -> np.ndarray:
    """Return the hash table cells of phrases under ``max_words``, collecting at most a bit per cell."""

    def hash_to_cells(batches: Batches) -> Batches:
        for lang, phrases in _chunk_by_language(batches):
            words = SpacedWords.of(phrases)
            word_hashes = words.hashes(_language_seed(lang))[words.codes]
            starts = words.offsets[:-1]
            hashes = word_hashes[starts]
            lengths = np.diff(words.offsets)
            for offset in range(1, max_words):
                has_word = lengths > offset
                hashes[has_word] = extend_ngram_hashes(
                    hashes[has_word], word_hashes[starts[has_word] + offset]
                )
            yield pa.record_batch(
                {"cell": hashes[lengths < max_words] & (table_size - 1)}
            )

    bitmap = (
        frequent.select("lang", F.col("phrase").alias("text"))
        .mapInArrow(hash_to_cells, "cell long")
        .groupBy(F.shiftright("cell", 6).alias("word"))
        .agg(F.bit_or(single_bit_mask(F.col("cell"))).alias("bits"))
        .toArrow()
    )
    bits = np.unpackbits(
        bitmap["bits"].to_numpy().astype("<i8").view(np.uint8), bitorder="little"
    )
    row, bit = np.divmod(np.flatnonzero(bits), 64)
    return bitmap["word"].to_numpy()[row] * 64 + bit
