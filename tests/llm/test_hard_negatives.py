import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support.frames import assert_same_rows, rows
from tillbook.llm import hard_negatives
from tillbook.llm.hard_negatives import mine_hard_negatives
from tillbook.llm.residue_products import Residues, select_primes
from tillbook.llm.vector_stripes import HIGHEST, LOWEST, Tiling

LABELLED_VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)


def create_labelled_df(spark, input_rows):
    return with_conflicting_columns(
        table(spark, LABELLED_VECTORS_SCHEMA, input_rows),
        "length",
        "windows",
        "task",
        "stripe",
    )


def brute_force(input_rows: list[tuple], anchor_stride: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector, _ in input_rows
    }
    labels = {vec_id: label for vec_id, _, label in input_rows}
    triplets = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        scores = {
            i: sum(a * b for a, b in zip(quantized[anchor], quantized[i]))
            for i in quantized
        }
        ranked_ids = sorted(quantized.keys() - {anchor}, key=lambda i: (-scores[i], i))
        negative_ids = [i for i in ranked_ids if labels[i] != labels[anchor]]
        for positive in [i for i in ranked_ids if labels[i] == labels[anchor]][:5]:
            positive_score = scores[positive]
            hard_negative_ids = [
                i
                for i in negative_ids
                if 50 * positive_score <= 100 * scores[i] <= 95 * positive_score
            ][:3]
            triplets += [
                (anchor, positive, rank, i, positive_score, scores[i])
                for rank, i in enumerate(hard_negative_ids, 1)
            ]
    return triplets


@pytest.mark.parametrize("width", [1, 64, 2500])
@pytest.mark.parametrize("largest", [0, 3, 256, 10**6, 2**28, 2**62])
def test_products_match_arbitrary_precision_arithmetic(width, largest):
    rng = random.Random(width + largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(width)] for _ in range(6)]
    vectors += [[largest] * width, [-largest] * width]
    expected = np.array(vectors, object) @ np.array(vectors, object).T
    residues = Residues(np.array(vectors))
    assert (
        residues.products(residues).tolist() == expected.clip(LOWEST, HIGHEST).tolist()
    )


@pytest.mark.parametrize("width", [1, 64, 1024])
def test_largest_residues_sum_exactly_in_float32(width):
    (prime,) = select_primes(1, width)
    worst_case = Residues(np.full((1, width), prime // 2))
    assert worst_case.modulo(prime).dtype == np.float32
    assert worst_case.products(worst_case).item() == width * (prime // 2) ** 2 <= 2**24


@pytest.mark.parametrize("tiling", [Tiling(), Tiling(80, 400, 5000)])
def test_hard_negatives_match_brute_force(spark, tiling):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(2500, 8)) * rng.choice([0.01, 1, 500], (2500, 1))
    matrix[::3], matrix[100] = matrix[0], 0
    labels = rng.choice(["a", "b", "c", "rare"], 2500, p=[0.6, 0.3, 0.098, 0.002])
    labels[50] = "rare"
    input_rows = list(zip(range(-500, 2000), matrix.tolist(), labels.tolist()))
    vectors = create_labelled_df(spark, input_rows)
    triplets = mine_hard_negatives(
        vectors.filter("vec_id % 50 = 0"), vectors, tiling=tiling
    )
    assert_same_rows(triplets, brute_force(input_rows, 50))


def test_positive_search_is_exact_while_pruning_other_labels(monkeypatch):
    def count_and_multiply(*args):
        pair_counts.append((scores := original_products(*args)).size)
        return scores

    pair_counts = []
    original_products = Residues.products
    monkeypatch.setattr(Residues, "products", count_and_multiply)
    ids = np.arange(2000)
    matrix = np.random.default_rng(2).integers(-9, 10, (2000, 4))
    vectors = pa.table({"vec_id": ids, "embedding": matrix.tolist(), "label": ids % 20})
    windows_type = pa.list_(
        pa.struct(dict.fromkeys(["name", "low", "high"], pa.int64()))
    )
    anchors = vectors.append_column(
        "windows", pa.array([[(0, LOWEST, HIGHEST)]] * len(ids), windows_type)
    )
    actual = hard_negatives._select_top_k(
        anchors, iter(vectors.to_batches()), 4, 1, is_positive=True
    )

    positive_mask = (ids[:, None] % 20 == ids % 20) & (ids[:, None] != ids)
    expected_ids = np.where(positive_mask, matrix @ matrix.T, LOWEST).argmax(axis=1)
    assert actual.sort_by("anchor_id")["vec_id"].to_pylist() == expected_ids.tolist()
    assert sum(pair_counts) < 0.15 * len(ids) ** 2


def test_ignores_invalid_rows_and_includes_score_window_bounds(spark):
    valid_rows = [
        (0, [1.0, 1.0], "a"),
        (1, [100.0], "a"),
        (2, [-1.0], "a"),
        (3, [], "a"),
    ]
    valid_rows += [(10 + x, [float(x)], "b") for x in (0, 49, 50, 95, 96)]
    valid_rows += [(4, [1e30, -1e30], "b"), (5, [1e30], "b"), (6, [-1e30], "a")]
    invalid_rows = [(7, None, "b"), (8, [70.0, None], "b"), (9, [70.0, math.nan], "b")]
    invalid_rows += [
        (11, [70.0], None),
        (None, [70.0], "b"),
        (12, [math.inf], "a"),
        (1, [70.0], "b"),
    ]
    vectors = create_labelled_df(spark, [*valid_rows, valid_rows[1], *invalid_rows])
    triplets = mine_hard_negatives(vectors.filter("vec_id = 0"), vectors)
    assert_same_rows(triplets, brute_force(valid_rows, 1000))
    assert rows(triplets, "positive_id", "negative_id") == [
        (1, 60),
        (1, 105),
        (3, 4),
        (3, 10),
    ]


def test_raises_when_positive_score_overflows_int64(spark):
    vectors = create_labelled_df(spark, [(0, [1e30], "a"), (1, [1.0], "a")])
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        mine_hard_negatives(vectors, vectors)


def test_empty_anchors_or_vectors_return_no_triplets(spark):
    non_empty_df = create_labelled_df(spark, [(1, [1.0], "a")])
    empty_df = create_labelled_df(spark, [])
    assert (
        rows(mine_hard_negatives(non_empty_df, empty_df))
        == rows(mine_hard_negatives(empty_df, non_empty_df))
        == []
    )
