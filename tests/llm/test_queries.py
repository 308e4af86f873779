"""Tests for the corpus queries against the sample tables."""

import json
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.corpus import min_edit_distance
from tests.support.frames import assert_matches_sql, assert_same_rows, rows, run_sql
from tillbook.llm import queries, queries_sql
from tillbook.llm.sharding import build_uniform_tree


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def spark_hash(*values: bytes | int) -> int:
    """Compute Spark's ``xxhash64`` of bytes and 64-bit integers. Each hash seeds the next."""
    digest = 42
    for value in values:
        raw = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(raw, digest)
    return digest - (digest >> 63 << 64)


def test_deduplicated_lines_match_sql(spark, sample):
    result = queries.deduplicated_lines(spark, sample)
    assert_matches_sql(result, sample, queries_sql.DEDUPLICATED_LINES)


def test_nearest_embeddings_match_sql(spark, sample):
    result = queries.nearest_embeddings(spark, sample)
    assert_matches_sql(result, sample, queries_sql.NEAREST_EMBEDDINGS)


def test_similar_documents_match_sql(spark, sample):
    result = queries.similar_documents(spark, sample)
    assert_matches_sql(result, sample, queries_sql.SIMILAR_DOCUMENTS)


def test_top_collocations_match_sql(spark, sample):
    result = queries.top_collocations(spark, sample)
    assert_matches_sql(result, sample, queries_sql.TOP_COLLOCATIONS)


def test_training_triples_match_sql(spark, sample):
    result = queries.training_triples(queries.read_table(spark, sample, "embeddings"))
    assert_matches_sql(result, sample, queries_sql.TRAINING_TRIPLES)


def test_conversation_digests_match_sql(spark, sample):
    result = queries.conversation_digests(
        queries.read_table(spark, sample, "conversations")
    )
    assert_matches_sql(result, sample, queries_sql.CONVERSATION_DIGESTS)


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample):
    _, labels = run_sql(sample, "SELECT doc_id, lang FROM documents")
    predictions_df = queries.document_languages(spark, sample)
    held_out = rows(predictions_df.filter("held_out"), "doc_id", "lang_pred")
    assert len(set(held_out) & set(labels)) >= 0.98 * len(held_out) > len(labels) / 4


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, sample):
    labels = dict(run_sql(sample, "SELECT doc_id, toxic FROM labels")[1])
    held_out = rows(
        queries.toxicity_scores(spark, sample).filter("held_out"), "doc_id", "predicted"
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.8 * (true_pos + false_neg) and false_pos <= 0.05 * true_pos


def test_detects_every_verbatim_benchmark_item(spark, sample):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    _, verbatim = run_sql(sample, sql)
    leaks = rows(queries.benchmark_leaks(spark, sample), "doc_id", "item_id")
    assert (
        verbatim and set(verbatim) <= set(leaks) and len(leaks) <= 1.1 * len(verbatim)
    )


def test_benchmark_leaks_match_brute_force_edit_distance(spark, sample):
    def tokenize_table(table: str) -> list[tuple]:
        _, texts = run_sql(sample, f"SELECT #1, text FROM {table}")
        return [
            (row_id, re.findall(r"[^\W_]+", text.casefold())) for row_id, text in texts
        ]

    expected, items = [], tokenize_table("benchmark")
    for doc_id, doc_words in tokenize_table("documents"):
        vocabulary = set(doc_words)
        for item_id, item in items:
            # Each word missing from the document costs an edit. This lower bound prunes most pairs.
            if sum(word not in vocabulary for word in item) <= len(item) // 5:
                edits = min_edit_distance(item, doc_words)
                expected += (
                    [(doc_id, item_id, len(item), edits)]
                    if edits <= len(item) // 5
                    else []
                )
    assert_same_rows(
        queries.benchmark_leaks(spark, sample).drop("start", "end"), expected
    )


def test_shards_and_slots_match_reference_rendezvous_hashing(spark, sample):
    def select_shard(doc_id: int, leaves: list) -> int:
        def rendezvous_score(path: tuple) -> float:
            bits = (
                spark_hash(json.dumps(path).encode(), spark_hash(bytes(4), doc_id))
                % 2**64
                >> 12
            )
            weight = sum(leaf.weight for leaf in leaves if leaf[: len(path)] == path)
            return -math.log((bits + 0.5) / 2**52) / weight

        for depth in (1, 2, 3):
            best_path = min({leaf[:depth] for leaf in leaves}, key=rendezvous_score)
            leaves = [leaf for leaf in leaves if leaf[:depth] == best_path]
        return leaves[0].shard

    _, docs = run_sql(sample, "SELECT doc_id, encode(text) FROM documents")
    expected, shard_sizes = [], Counter()
    for doc_id, text in sorted(
        docs, key=lambda doc: spark_hash(bytes(4), b"slot", doc[0])
    ):
        shard, grown_shard = (
            select_shard(doc_id, build_uniform_tree(n)) for n in (8, 9)
        )
        placement = "key", shard, shard_sizes[shard], grown_shard
        expected.append((doc_id, len(text) + 1, zlib.crc32(text), *placement))
        shard_sizes[shard] += 1
    assert_same_rows(
        queries.document_shards(spark, sample).drop("region", "rack"), expected
    )


def test_source_mix_matches_reference_water_filling_and_sampling(spark, sample):
    docs = defaultdict(dict)
    for source, doc_id, text in run_sql(
        sample, "SELECT source, doc_id, text FROM documents"
    )[1]:
        docs[source][doc_id] = len(text.encode().split())
    sizes = {source: sum(docs[source].values()) for source in sorted(docs)}
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sizes)}, {}
    while True:
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        level = (sum(sizes.values()) - sum(capped.values())) / uncapped_weight
        targets = {
            source: weight * level for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                src: 3 * size for src, size in sizes.items() if targets[src] > 3 * size
            }
        ):
            break
        capped |= newly_capped

    expected = []
    for source, doc_sizes in docs.items():
        epochs, remainder = divmod(targets[source], sizes[source])
        for doc_id in sorted(
            doc_sizes, key=lambda key: spark_hash(bytes(4), b"mix", key)
        ):
            taken = doc_sizes[doc_id] * (epochs + (doc_sizes[doc_id] / 2 < remainder))
            expected.append(
                (doc_id, doc_sizes[doc_id], sizes[source], targets[source], taken)
            )
            remainder -= doc_sizes[doc_id]
    assert_same_rows(
        queries.source_mix(spark, sample).drop("repeats", "source"), expected
    )


@pytest.mark.parametrize(
    ("query", "law"),
    [
        (
            queries.document_tokens,
            "over_limit = (n_tokens > 4096) AND n_tokens <= n_bytes + 1",
        ),
        (
            queries.document_shards,
            "shard BETWEEN 0 AND 7 AND grown_shard IN (shard, 8)",
        ),
        (queries.source_mix, "taken = size * repeats AND target <= 3 * source_size"),
        (
            queries.near_copies,
            "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id",
        ),
    ],
)
def test_returns_one_valid_row_per_document(spark, sample, query, law):
    _, ids = run_sql(sample, "SELECT doc_id FROM documents ORDER BY 1")
    assert rows(query(spark, sample).filter(law), "doc_id") == ids
