"""The benchmark items and their corrupted copies are made up for the tests."""

import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    min_edit_distance,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.frames import rows, run_sql
from tillbook.llm import decontamination, key_filter
from tillbook.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_leaks,
)
from tillbook.llm.edit_keys import Tolerance, size_class, size_of
from tillbook.llm.words import split_words

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
ITEM = "Wie groß ist die Summe von 17 und 25, wenn man sie verdoppelt?"


def apply_random_edits(
    rng: random.Random, item: list[str], num_edits: int
) -> list[str]:
    edited = list(item)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[], ["other"], ["other", edited[pos]]])
    return edited


def test_closest_passage_matches_reference_edit_distance():
    rng = random.Random(1)
    for _ in range(500):
        item, text = (
            rng.choices(range(4), k=rng.randint(1, max_length))
            for max_length in (70, 90)
        )
        edits, start, end = find_closest_passage(item, text)
        assert (
            edits
            == min_edit_distance(item, text)
            == min_edit_distance(item, text[start:end], False)
        )


@pytest.mark.parametrize("tolerance", [Tolerance(), Tolerance(recall=1)])
def test_meets_target_recall_without_false_positives(spark, tolerance):
    rng = random.Random(2)
    items = [words(rng, length) for length in [5, 7, 10, 14, 20, 25, 33, 45, 59, 100]]
    texts, expected = [], {}
    for doc_id in range(900):
        item_id = doc_id % len(items)
        max_edits = len(items[item_id]) // 5
        edited = apply_random_edits(
            rng, items[item_id], [0, max_edits, max_edits + 2][doc_id % 3]
        )
        prefix, suffix = (words(rng, rng.randint(0, 15)) for _ in range(2))
        texts.append(prefix + edited + suffix)
        if (edits := min_edit_distance(items[item_id], texts[-1])) <= max_edits:
            expected[doc_id, item_id] = edits

    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs, table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))), tolerance
    )
    actual = {row[:2]: row[2] for row in rows(leaks, "doc_id", "item_id", "edits")}
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair in expected if pair[0] % 3 == 0)
    max_edit_pairs = [pair for pair in expected if pair[0] % 3 == 1]
    assert sum(pair in actual for pair in max_edit_pairs) >= tolerance.recall * len(
        max_edit_pairs
    )


@pytest.mark.parametrize("edit_rate", [0, 0.1, 0.2, 0.25])
def test_ngram_filter_never_misses_leak_start(edit_rate):
    rng = random.Random(8)
    tolerance = Tolerance(edit_rate, recall=1)
    for length in rng.choices(range(1, 150), k=1500):
        item = [f"w{n}" for n in range(length)]
        offset = rng.randrange(200)
        text = ["before"] * offset + apply_random_edits(
            rng, item, tolerance.max_edits(length)
        )
        key_scheme = size_class(size_of(length), tolerance)
        word_ids, texts = split_words([" ".join(item)]).ids, split_words(
            ["a b", " ".join(text)]
        )
        item_ngrams = np.hstack(
            [
                key_scheme.grams(word_ids, size)[: length - size + 1]
                for size in key_scheme.densities
            ]
        )
        starts = key_scheme.possible_starts(
            texts, functools.partial(np.isin, test_elements=item_ngrams)
        )
        assert (1, offset - offset % key_scheme.reach) in starts


def test_each_edit_type_meets_target_recall_on_sample_benchmark(spark, data_root):
    _, items = run_sql(
        data_root / "sf0.1", "SELECT item_id, text FROM benchmark ORDER BY 1"
    )
    edit_fns = [lambda word: [], lambda word: [word, "other"], lambda word: ["other"]]
    rng, copies = random.Random(6), []
    for item_id, text in items * 4:
        for edit_type, edit_fn in enumerate(edit_fns):
            copy = text.split()
            for pos in sorted(
                rng.sample(range(len(copy)), len(copy) // 5), reverse=True
            ):
                copy[pos : pos + 1] = edit_fn(copy[pos])
            copies.append(
                (edit_type, item_id, " ".join(words(rng, 30) + copy + words(rng, 9)))
            )

    docs = documents(spark, [(doc_id, copy[2]) for doc_id, copy in enumerate(copies)])
    leaks = set(
        rows(
            find_leaks(docs, table(spark, BENCHMARK_SCHEMA, items)), "doc_id", "item_id"
        )
    )
    detected_types = [
        edit_type
        for doc_id, (edit_type, item_id, _) in enumerate(copies)
        if (doc_id, item_id) in leaks
    ]
    assert min(
        map(detected_types.count, range(len(edit_fns)))
    ) >= Tolerance().recall * 4 * len(items)


def test_short_items_match_unless_below_min_words(spark):
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, "Who painted Guernica?"), (2, "Picasso"), (3, "a b")],
    )
    docs = documents(
        spark, enumerate(["Who painted Guernica?", "It was PICASSO.", "b a b", "who"])
    )
    assert rows(find_leaks(docs, benchmark)) == [
        (0, 1, 3, 0, 0, 20),
        (1, 2, 1, 0, 7, 14),
        (2, 3, 2, 0, 2, 5),
    ]
    assert rows(drop_contaminated(docs, benchmark, min_words=2), "doc_id") == [
        (1,),
        (3,),
    ]


def test_locates_leak_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    edited = ITEM.upper().replace(" ", "!!\n").rstrip("?")
    text = f"{random_text(random.Random(3), 200_000, 'bb')} {edited}"
    benchmark = table(spark, BENCHMARK_SCHEMA, [(5, ITEM)])
    (leak,) = find_leaks(documents(spark, [(1, text)]), benchmark).collect()
    assert leak[:4] == (1, 5, 13, 0) and text[leak.start : leak.end] == edited


def test_item_exceeding_largest_size_class_is_fully_verified(spark):
    rng = random.Random(4)
    item = words(rng, 1000)
    docs = documents(
        spark,
        [(1, " ".join(apply_random_edits(rng, item, 50))), (2, " ".join(item[:700]))],
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(0, " ".join(item))])
    assert rows(find_leaks(docs, benchmark), "doc_id") == [(1,)]


def test_common_prefix_produces_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_verify = decontamination._verified

    def count_and_verify(pairs, tolerance):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, tolerance)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    prefix = random_text(rng, 18)
    texts = [
        " ".join([prefix, *map(str, rng.sample(range(10**6), 24))]) for _ in range(2000)
    ]
    docs = documents(spark, enumerate(texts[999:]))
    leaks = find_leaks(docs, table(spark, BENCHMARK_SCHEMA, enumerate(texts[:1000])))
    assert rows(leaks, "item_id") == [(999,)] and candidate_counts[0] <= 1000


def test_fuzzy_matches_are_independent_of_other_items_and_key_filters(
    spark, monkeypatch
):
    rng = random.Random(7)
    tolerance = Tolerance(recall=0.5)
    items = [words(rng, rng.randint(10, 40)) for _ in range(30)]
    copies = [
        words(rng, 20) + apply_random_edits(rng, item, len(item) // 5)
        for item in items * 10
    ]
    docs = documents(spark, enumerate(map(" ".join, copies)))
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    baseline = rows(find_leaks(docs, benchmark, tolerance).filter("item_id % 3 = 0"))
    monkeypatch.setattr(key_filter, "MAX_ADDRESS_BITS", 1)
    assert (
        rows(find_leaks(docs, benchmark.filter("item_id % 3 = 0"), tolerance))
        == baseline
    )
    assert 50 <= len(baseline) < 100


def test_scans_documents_once_regardless_of_benchmark_size(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    numbers = F.sequence(F.col("id") * 50, F.col("id") * 50 + 9 + F.col("id") % 30)
    benchmark = spark.range(20_000).select(
        "id", F.array_join(numbers.cast("array<string>"), " ")
    )
    docs = benchmark.filter("id % 100 = 7").toDF("doc_id", "text")
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark.toDF("item_id", "text")
    )
    assert (
        leaks.filter("doc_id = item_id").count()
        == leaks.count()
        == rows_read.value
        == 200
    )


def test_drops_contaminated_rows_and_keeps_clean_rows_with_same_id(spark):
    items = [random_text(random.Random(seed), 12) for seed in range(6)]
    clean_rows = [(None, ITEM), (None, None), (1, ITEM), (1, ITEM)]
    docs = documents(
        spark,
        [*clean_rows, *((doc_id, item) for item in items for doc_id in (None, 1))],
    )
    benchmark = with_conflicting_columns(
        table(spark, BENCHMARK_SCHEMA, enumerate(items * 2)), "item_no", "item"
    )
    result_df = drop_contaminated(docs, benchmark)
    assert result_df.columns == docs.columns and rows(result_df) == rows(
        documents(spark, clean_rows)
    )


@pytest.mark.usefixtures("as_if_large")
def test_drops_edge_case_rows_only_if_contaminated(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes it is"),
        (3, "yes it is"),
        (4, ITEM[:30]),
    ]
    docs = documents(
        spark, [*clean_rows, (5, ITEM), (5, ITEM), (None, f"{ITEM} {ITEM}")]
    )
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, ITEM), (1, ITEM), (2, None), (3, ""), (None, "no")],
    )
    assert rows(find_leaks(docs, benchmark), "doc_id", "start") == [
        (None, 0),
        (5, 0),
        (5, 0),
    ]
    assert rows(drop_contaminated(docs, benchmark)) == rows(
        documents(spark, clean_rows)
    )


def test_empty_inputs_return_no_leaks(spark):
    assert (
        rows(
            find_leaks(
                documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, ITEM)])
            )
        )
        == []
    )
    assert (
        rows(
            find_leaks(
                documents(spark, [(1, ITEM)]), table(spark, BENCHMARK_SCHEMA, [])
            )
        )
        == []
    )
