"""Queries that run each corpus operator on a directory of tables with production parameters.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``conversations``
(conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.scratch import new_scratch_path
from tillbook.llm import (
    chat,
    collocations,
    decontamination,
    hard_negatives,
    inner_product_search,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from tillbook.llm.chat_digests import digest_conversations

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 8
QUANTIZATION_STEPS = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
# The tagged template renders turns independently, so long conversations can be split into chunks.
TURNS_PER_CHUNK = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its remaining text.

    Lines are deduplicated against earlier documents.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_folder: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``, and ``cache_folder`` to a new scratch path.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        token_counts.Tokenizer.from_file(tokenizer_path),
        cache_folder or new_scratch_path(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Training excludes the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and confidence. Training excludes the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~_is_held_out()))
    return docs.select(
        "doc_id", language_id.identify_language(model).alias("prediction")
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding one more.

    The initial shards fill two regions of two racks each, so the new shard goes in a third region.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    expanded_placement = sharding.place(
        F.col("doc_id"), sharding.build_uniform_tree(NUM_SHARDS + 1)
    )
    return sharding.assign_shards(docs, sharding.build_uniform_tree(NUM_SHARDS)).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        expanded_placement["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit distance and location of each benchmark item leaked in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by quantized inner product for every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return inner_product_search.top_inner_products(
        queries, vectors, NUM_NEIGHBOURS, steps=QUANTIZATION_STEPS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, source size, source target and mix contribution, in words."""
    word_counts = mixing.compute_word_counts(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(word_counts, mixing.assign_cyclic_weights(word_counts))
    sampled_words = (F.col("size") * F.col("mix.repeats")).alias("taken")
    return mixing.count_repeats(word_counts, plan).select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        sampled_words,
        "mix.repeats",
        "source",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and the smallest id in its connected component.

    Documents are connected if their Jaccard similarity is at least 90%.
    """
    threshold = jaccard_join.JaccardThreshold(shingle_words=3, percent=90)
    return jaccard_join.jaccard_groups(
        read_table(spark, data_dir, "documents"), threshold
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words seen at least 100 times."""
    phrases = collocations.frequent_phrases(read_table(spark, data_dir, "documents"))
    return collocations.rank_collocations(phrases)


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives for every 50th vector and its top 5 positives.

    Each positive is paired with the top 3 negatives that score 50% to 95% of its score.
    """
    anchors = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return hard_negatives.mine_hard_negatives(
        anchors, embeddings, steps=QUANTIZATION_STEPS
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation with tags, parse it back, and return digests of the result."""
    return digest_conversations(
        chat.format_conversations(turns, turns_per_piece=TURNS_PER_CHUNK)
    )


def _is_held_out() -> Column:
    """Flag a third of the ids as held out. Null ids are neither trained on nor held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
