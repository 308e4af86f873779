import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support.frames import assert_same_rows, rows
from tillbook.llm import vector_stripes
from tillbook.llm.inner_product_search import Rotation, top_inner_products
from tillbook.llm.vector_stripes import Tiling

MIN_TILING = Tiling(2, 2, 2)


def create_vectors_df(spark, vectors, element_type=pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return with_conflicting_columns(
        table(spark, schema, vectors), "stripe", "task", "length", "query_id"
    )


def brute_force(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        ranked_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)
        ]
    return results


def skewed(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate anisotropic random vectors with widely varying norms."""
    mixing_matrix = rng.normal(size=(12, 12)) * 0.6 ** np.arange(12)[:, None]
    return (
        rng.normal(size=(count, 12)) @ mixing_matrix * rng.lognormal(0, 1, (count, 1))
    )


@pytest.mark.parametrize("tiling", [Tiling(16 * 12, 1200, 4000), Tiling()])
@pytest.mark.parametrize("kind", ["skewed", "tied", "double"])
def test_top_k_matches_brute_force(spark, kind, tiling):
    rng = np.random.default_rng(1)
    matrix = skewed(rng, 900) * 50 if kind != "tied" else rng.choice([-1, 1], (900, 12))
    if kind != "double":
        matrix = matrix.astype(np.int64)
        matrix[::3], matrix[20] = matrix[0], 0
    vectors = create_vectors_df(
        spark, enumerate(matrix.tolist()), pa.from_numpy_dtype(matrix.dtype)
    )
    queries = vectors.filter("vec_id % 20 = 0")
    top_k_df = top_inner_products(queries, vectors, 5, tiling=tiling)
    assert_same_rows(top_k_df, brute_force(matrix, range(0, 900, 20), 5))


def test_inner_product_upper_bound_holds_and_prunes_most_pairs():
    matrix = skewed(np.random.default_rng(2), 500)
    rotation = Rotation.of(matrix.T @ matrix)
    bound_vectors = rotation.bounding(matrix, np.linalg.norm(matrix, axis=1))
    products = matrix @ matrix.T
    bounds = bound_vectors @ bound_vectors.T
    assert rotation.head.shape[1] <= 4 and (bounds >= products).all()
    assert (bounds >= np.sort(products)[:, [-5]]).mean() < 0.2


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [math.inf]),
        (None, [9.0]),
    ]
    vectors = create_vectors_df(spark, valid_rows + invalid_rows, pa.float64())
    assert rows(top_inner_products(vectors, vectors, 5, tiling=MIN_TILING)) == [
        (1, 1, 3, 0),
        (1, 2, 2, -3),
        (2, 1, 3, 0),
        (2, 2, 1, -3),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


@pytest.mark.parametrize("tiling", [MIN_TILING, Tiling()])
def test_deduplicates_ids_by_largest_norm(spark, tiling):
    vectors = create_vectors_df(
        spark, [(1, [1, 0]), (1, [0, 2]), (2, [1, 1]), (2, [3, 4]), (2, [4, 3])]
    )
    top_k_df = top_inner_products(vectors, vectors, 5, tiling=tiling)
    assert rows(top_k_df) == [(1, 1, 2, 6), (2, 1, 1, 6)]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = create_vectors_df(
        spark, [(n, [2**30, n]) for n in (1, 2, 3)] + [(4, [-(2**40)])]
    )
    top_k_df = top_inner_products(
        vectors.filter("vec_id = 1"), vectors, 3, exclude_own_id=False
    )
    assert rows(top_k_df) == [
        (1, 1, 3, 2**60 + 3),
        (1, 2, 2, 2**60 + 2),
        (1, 3, 1, 2**60 + 1),
    ]


def test_large_norm_vectors_raise_only_if_returned_score_overflows(spark):
    input_rows = [
        (1, [1.0, 1.0]),
        (2, [0.5]),
        (3, [2e7, 0.0]),
        (4, [1e30, -1e30]),
        (5, [-1e30]),
    ]
    vectors = create_vectors_df(spark, input_rows, pa.float64())
    top_k_df = top_inner_products(
        vectors.filter("vec_id = 1"), vectors, 3, steps=256, tiling=MIN_TILING
    )
    assert rows(top_k_df) == [
        (1, 1, 3, 1_310_720_000_000),
        (1, 2, 2, 32768),
        (1, 3, 4, 0),
    ]
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        top_inner_products(vectors.filter("vec_id = 1"), vectors, 4, steps=256)


def test_scan_stops_early_when_remaining_norms_cannot_reach_top_k(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_bands = vector_stripes.read_bands

    def read_and_count(*args):
        for band in original_read_bands(*args):
            rows_read.add(len(band))
            yield band

    monkeypatch.setattr(vector_stripes, "read_bands", read_and_count)
    matrix = skewed(np.random.default_rng(3), 3000)
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()), pa.float64())
    top_k_df = top_inner_products(
        vectors.filter("vec_id < 9"), vectors, 5, tiling=Tiling(999, 1200)
    )
    assert_same_rows(top_k_df, brute_force(matrix, range(9), 5))
    assert 0 < rows_read.value < 600


def test_empty_queries_or_vectors_return_no_results(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        rows(top_inner_products(non_empty_df, empty_df, 5))
        == rows(top_inner_products(empty_df, non_empty_df, 5))
        == []
    )
