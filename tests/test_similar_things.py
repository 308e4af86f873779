"""Test fuzzy name matching and duplicate file detection against brute-force pairwise comparison.

The misspelled names are synthetic test data.
"""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.frames import (
    assert_matches_sql,
    make_sales_lines,
    create_df,
    rows,
    create_sales_df,
)
from tillbook.queries.deliveries_sql import FIND_DUPLICATE_FILES
from tillbook.reports.duplicates import duplicate_files
from tillbook.reports.spelling import cluster_item_spellings, suggest_item_matches
from tillbook.schemas import ITEM_MAP
from tillbook.sources.dataset import Dataset


def distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def random_names(count: int) -> list[str]:
    rng = random.Random(11)
    alphabet = "abé\N{AUTOMOBILE}"
    names = ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(count)]
    return list(dict.fromkeys(names))


def create_sales_from_names(spark, names):
    return create_sales_df(
        spark, make_sales_lines("f", None, None, *[(name, 1) for name in names])
    )


def create_item_map(spark, names):
    return create_df(
        spark, ITEM_MAP, [(row_no, name, "4000") for row_no, name in enumerate(names)]
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_suggests_every_nearest_match_within_max_distance(spark, max_distance):
    names = random_names(500)
    mapped, unmapped = names[:25], names[25:]
    nearest_pairs = [
        (name, min(mapped, key=lambda candidate: distance(name, candidate)))
        for name in unmapped
    ]
    expected = [(a, b, "4000", distance(a, b)) for a, b in nearest_pairs]
    matches_df = suggest_item_matches(
        create_sales_from_names(spark, names),
        create_item_map(spark, mapped),
        max_distance,
    )
    assert rows(matches_df) == sorted(
        row for row in expected if row[-1] <= max_distance
    )


def test_spelling_clusters_are_connected_components_of_single_edits(spark):
    names = random_names(300)
    clusters: list[set[str]] = []
    for name in names:
        adjacent = [
            cluster
            for cluster in clusters
            if any(distance(name, member) <= 1 for member in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in adjacent] + [
            {name}.union(*adjacent)
        ]
    expected = [
        (name, 1, min(cluster), len(cluster))
        for cluster in clusters
        for name in cluster
    ]
    clusters_df = cluster_item_spellings(
        create_sales_from_names(spark, names), create_item_map(spark, [])
    )
    assert rows(clusters_df) == sorted(expected)


def test_long_names_are_compared_without_truncation(spark):
    prefix = "wash " * 300
    sales_df = create_sales_from_names(spark, [prefix + "abx", prefix + "xyz"])
    item_map = create_item_map(spark, [prefix + "abc"])
    assert rows(suggest_item_matches(sales_df, item_map), "item_name") == [
        (prefix + "abx",)
    ]
    assert [row[-1] for row in rows(cluster_item_spellings(sales_df, item_map))] == [
        2,
        2,
        1,
    ]


def test_duplicate_file_detection_is_exact_when_all_hashes_collide(spark, awkward_dir):
    duplicates_df = duplicate_files(
        Dataset(spark, awkward_dir).sales, lambda *columns: F.lit(0)
    )
    assert_matches_sql(duplicates_df, awkward_dir, FIND_DUPLICATE_FILES)
