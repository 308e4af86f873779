"""The texts and their edited copies are made up for the tests."""

import itertools
import math
import random

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text, words
from tests.support.frames import assert_same_rows, rows
from tillbook.llm import jaccard_join
from tillbook.llm.jaccard_join import (
    JaccardThreshold,
    choose_size_boundary,
    jaccard_groups,
)
from tillbook.llm.shingle_sets import intersection_sizes


def brute_force(docs: list[tuple], threshold: JaccardThreshold) -> list[tuple]:
    """Compute ``doc_id, n_shingles, component_id, n_links`` by comparing all pairs of texts."""
    shingle_sets = []
    shingle_size = threshold.shingle_words
    for _, text in docs:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    components = [{row} for row in range(len(docs))]
    degrees = [0] * len(docs)
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold.percent * len(a | b):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for row in (merged := components[i] | components[j]):
                components[row] = merged
    component_ids = [
        min({docs[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc[0], len(shingles), *graph_fields)
        for doc, shingles, *graph_fields in zip(
            docs, shingle_sets, component_ids, degrees
        )
    ]


def apply_random_edits(
    rng: random.Random, text: list[str], num_edits: int
) -> list[str]:
    edited = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1), "bb")
    return edited


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Generate star- and chain-shaped clusters of near-duplicates around the similarity threshold.

    Text lengths vary widely, and many texts share a common footer.
    """
    rng, texts = random.Random(1), []
    footer = words(rng, 25)
    for length in [1, 2, 4, 7, 11, 12, 19, 23, 30, 38, 45, 60, 90, 150, 400]:
        base = chain_tail = words(rng, length) + footer * (
            length % 2 == 0 and length > 4
        )
        for _ in range(14):
            chain_tail = apply_random_edits(
                rng, chain_tail, rng.randint(0, 1 + length // 60)
            )
            texts += [
                chain_tail,
                apply_random_edits(rng, base, rng.randint(0, 2 + length // 40)),
            ]
        texts += [base[:-1], base[1:] + ["more"]]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("similarity", "options"),
    [
        (JaccardThreshold(3, 90), {}),
        (JaccardThreshold(), {"boundary": 40, "cell_shingles": 600}),
        (JaccardThreshold(2, 45), {"boundary": 0}),
    ],
)
def test_connected_components_match_brute_force(spark, families, similarity, options):
    groups_df = jaccard_groups(documents(spark, families), similarity, **options)
    assert_same_rows(groups_df, [row[:3] for row in brute_force(families, similarity)])


@pytest.mark.parametrize("boundary", [25, 1000])
def test_counts_each_edge_once_regardless_of_size_boundary(spark, families, boundary):
    threshold = JaccardThreshold(3, 85)
    groups_df = jaccard_groups(
        documents(spark, families), threshold, True, boundary, 900
    )
    assert_same_rows(groups_df, brute_force(families, threshold))


def test_connects_large_cluster_with_about_one_cell_assignment_per_set(
    spark, monkeypatch
):
    base = words(random.Random(2), 120)
    cell_counts = []
    original_compare = jaccard_join._compare

    def count_and_compare(texts, assignments, threshold):
        cell_counts.append(
            rows(assignments.groupBy("hub", "piece", "shift").count(), "count")
        )
        return original_compare(texts, assignments, threshold)

    monkeypatch.setattr(jaccard_join, "_compare", count_and_compare)
    texts = [[*base[: n % 120], f"edit{n}", *base[n % 120 + 1 :]] for n in range(3000)]
    docs = documents(spark, enumerate(map(" ".join, [base, *texts])))
    groups_df = jaccard_groups(docs, JaccardThreshold(3, 92), cell_shingles=100 * 256)
    assert rows(groups_df.select("component_id").distinct()) == [(0,)]
    sizes = [size for cells in cell_counts for (size,) in cells]
    assert sum(sizes) < 1.1 * len(texts) and max(sizes) < 150


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    long_text = random_text(random.Random(3), 400_000)
    nine_shingle_text = "a b c d e f g h i j k"
    docs = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Hi\vTHERE"),
        (5, " hi there "),
        (6, "É"),
    ]
    docs += [
        (8, nine_shingle_text),
        (8, nine_shingle_text),
        (9, f"{nine_shingle_text} l"),
        (9, "other"),
        (None, "other"),
        (None, "alone"),
    ]
    docs += [
        (10, long_text),
        (11, f"{long_text} end"),
        (12, "hi\N{NO-BREAK SPACE}there"),
        (7, "é"),
    ]
    groups_df = jaccard_groups(
        documents(spark, docs), JaccardThreshold(3, 90), count_links=True
    )
    assert_same_rows(groups_df, brute_force(docs, JaccardThreshold(3, 90)))
    assert {(9, 10, 8, 2), (2, 0, 2, 0), (None, 1, None, 0)} <= set(rows(groups_df))


def test_empty_input_returns_no_groups(spark):
    assert rows(jaccard_groups(documents(spark, []))) == []


def test_intersection_sizes_are_exact_for_frequent_and_rare_shingles():
    rng = random.Random(4)
    shingle_sets = [
        {*rng.sample(range(30), 20), *rng.sample(range(3000), 40)} for _ in range(150)
    ]
    arrays = [np.array(sorted(shingles)) for shingles in shingle_sets]
    expected = [
        [len(left & right) for right in shingle_sets[50:]] for left in shingle_sets[:70]
    ]
    assert intersection_sizes(arrays[:70], arrays[50:]).tolist() == expected


def test_size_boundary_increases_with_posting_list_scan_cost():
    threshold = JaccardThreshold()
    set_counts = np.ones(500)
    prefix_lengths = np.array([threshold.prefix_length(size) for size in range(500)])
    low_cost_boundary, high_cost_boundary = (
        choose_size_boundary(set_counts, prefix_lengths * cost, threshold)
        for cost in (0, 64)
    )
    assert (
        0 < low_cost_boundary < high_cost_boundary < 499
        and math.comb(prefix_lengths[low_cost_boundary], 2)
        <= prefix_lengths[low_cost_boundary]
    )
