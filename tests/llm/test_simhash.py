import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import documents, random_text, words
from tests.support.frames import rows
from tillbook.distributed.scratch import materialize
from tillbook.llm import hamming
from tillbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
)


def by_hand(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_simhash(spark):
    texts = [None, "", " \t", "One", "a B", "a b c", "a b c d", "a b c a b c a b c"]
    texts += [
        "É é\N{NO-BREAK SPACE}x\x1cy\x0bz w",
        random_text(random.Random(1), 250_000),
    ]
    actual = rows(documents(spark, enumerate(texts)).select("doc_id", fingerprint()))
    assert [value % 2**64 for _, value in actual] == [by_hand(text) for text in texts]


@pytest.mark.parametrize(
    ("distance", "partitions", "counted_buckets"),
    [(0, 1, 999), (1, 2, 999), (2, 2, 999), (2, 3, 999), (2, 3, 8), (3, 4, 999)],
)
def test_hamming_edges_yield_same_components_as_all_pairs_comparison(
    spark, monkeypatch, distance, partitions, counted_buckets
):
    rng = random.Random(2)

    def flip_bits(centre: int, num_flips: int, bits=range(63)) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    centres = [rng.getrandbits(64) - 2**63 for _ in range(200)]
    values = {
        flip_bits(centre, rng.randint(0, 3)) for centre in centres for _ in range(3)
    }
    # Add two dense clusters: one with hot keys in every bit partition, one varying in few bits.
    values |= {flip_bits(centres[0], rng.randint(2, 5)) for _ in range(3500)}
    values |= {flip_bits(centres[1], rng.randint(1, 9), range(20)) for _ in range(900)}
    values = np.array(sorted(values | {0, -(2**63)}))
    monkeypatch.setattr(hamming, "partition_count", lambda *_: partitions)
    monkeypatch.setattr(hamming, "MAX_COUNTED_BUCKETS", counted_buckets)

    fingerprints_df = materialize(
        spark.createDataFrame(pa.table({"fingerprint": values}))
    )
    edges = rows(hamming.find_hamming_edges(fingerprints_df, distance))
    assert all(((src ^ dst) % 2**64).bit_count() <= distance for src, dst in edges)
    is_close = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= distance
    pairs = values[np.argwhere(is_close)].tolist()
    assert reference_components(values.tolist(), edges) == reference_components(
        values.tolist(), pairs
    )


def test_threshold_allocation_has_minimum_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(3).exponential(size=(200, 3, 5)).cumsum(axis=2)
    thresholds, totals = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=1) == 3 - 3 + 1).all() and thresholds.min() == -1
    feasible = [
        units for units in itertools.product(range(5), repeat=3) if sum(units) == 4
    ]
    for row_costs, row_thresholds, total in zip(costs, thresholds, totals):
        min_cost = min(row_costs[range(3), units].sum() for units in feasible)
        assert (
            row_costs[range(3), row_thresholds + 1].sum()
            == pytest.approx(min_cost)
            == total
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(4)
    latent_bits = rng.integers(0, 2, (5000, 4))
    bits = latent_bits[:, np.arange(64) % 4] ^ (rng.random((5000, 64)) < 0.2)
    partitions = hamming.partition_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(partitions) == [list(range(first, 64, 4)) for first in range(4)]


def test_larger_corpus_uses_wider_bit_partitions():
    assert [hamming.partition_count(count, 2) for count in (10**5, 10**10)] == [3, 2]


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicates_are_clustered_transitively(spark):
    rng = random.Random(5)
    tokens = words(rng, 1500)
    texts = [None, "", random_text(rng, 50)]
    for _ in range(50):
        tokens[rng.randrange(len(tokens))] = "edit"
        texts += [" ".join(tokens)] * rng.randint(1, 2)
    rng.shuffle(texts)
    fingerprints = list(map(by_hand, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = reference_components(range(len(texts)), edges)
    assert (
        max(
            (fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in expected.items()
        )
        > 2
    )

    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert dict(rows(clusters_df, "doc_id", "component_id")) == expected


def test_keeps_one_row_per_cluster_despite_exact_duplicates(spark):
    expected = [(None, "a b c"), (1, "a b c"), (3, None), (5, "other words")]
    docs = documents(
        spark, [*expected, (1, "a b c"), (2, "A  B\nC"), (2, "A  B\nC"), (4, "")]
    )
    assert rows(drop_near_duplicates(docs)) == rows(documents(spark, expected))


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    expected = [(1, "a b c"), (1, "d e f"), (2, "g h i")]
    docs = documents(spark, [(2, "A B C"), *expected, (1, "d e f"), (3, "d e f")])
    assert rows(drop_near_duplicates(docs)) == rows(documents(spark, expected))


def test_deduplication_is_independent_of_row_order(spark):
    duplicates = [
        (1, text, "aa", source)
        for text in ("a b c", "A B C")
        for source in ("x", "y", None)
    ]
    forward, backward = (
        rows(drop_near_duplicates(documents(spark, data)))
        for data in (duplicates, duplicates[::-1])
    )
    assert forward == backward and len(forward) == 1


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
