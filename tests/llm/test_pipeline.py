import random
from collections import Counter

import pyarrow as pa
import pytest
from pyarrow import parquet

import corpus_pipeline
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support.frames import rows
from tillbook.distributed.scratch import materialize


def write_tables(data_dir, docs, *items: str) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    write_benchmark(data_dir, *items)
    return str(data_dir)


def write_benchmark(data_dir, *items: str) -> None:
    ids = pa.array(range(len(items)), pa.int64())
    texts = pa.array(items, pa.string())
    parquet.write_table(
        pa.table({"item_id": ids, "text": texts}), data_dir / "benchmark.parquet"
    )


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = random_text(rng, 20)
    clean = [
        (doc_id, random_text(rng, 60, lang), lang, source)
        for doc_id, (lang, source) in enumerate(
            [("aa", "large")] * 40 + [("bb", None)] * 4
        )
    ]
    unreadable = [(50, None), (51, ""), (52, "1 2 3", "aa", "large")]
    duplicates = [(60, clean[0][1].upper(), "aa", "large"), clean[1]]
    contaminated = (70, f"{random_text(rng, 30_000)} {benchmark_item}", None, "large")
    docs = documents(spark, [*clean, *unreadable, *duplicates, contaminated])
    data_dir = write_tables(tmp_path, docs, benchmark_item)

    id_counts = [Counter(row[0] for row in rows(docs))]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts.append(Counter(doc_id for (doc_id,) in rows(docs, "doc_id")))

    removed = [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed[:3] == [[50, 51, 52], [1, 60], [70]]
    assert [id_counts[4][doc_id] for doc_id in range(40, 44)] == [3] * 4 and len(
        removed[3]
    ) == 8
    assert (
        id_counts[5] == id_counts[4]
        and docs.select("shard", "slot").distinct().count() == 44
    )


def test_null_id_rows_are_filtered_by_text_and_distributed_across_shards(
    spark, tmp_path
):
    rng = random.Random(2)
    benchmark_item = random_text(rng, 20)
    texts = [random_text(rng, 60) for _ in range(60)] + [
        benchmark_item,
        random_text(rng, 60, "cc"),
        "z" * 400,
    ]
    input_rows = [
        (i, text, "aa") if i < 30 else (None, text) for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(documents(spark, input_rows), "region", "rack")
    result = corpus_pipeline.run(spark, write_tables(tmp_path, docs, benchmark_item))
    assert rows(result, "text") == sorted((text,) for text in texts[:60])
    assert result.filter("doc_id IS NULL").select("shard").distinct().count() > 4
    assert set(rows(result, "key", "region")) == {
        ("my key", "region-0"),
        ("my key", "region-1"),
    }


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, documents(spark, [])))
    assert rows(result, "doc_id", "text", "region", "rack", "shard", "slot") == []


def test_rerun_with_work_folder_skips_completed_stages_with_unchanged_input(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, documents(spark, [(1, "ka"), (2, "ri")]), "to")
    calls = []

    def make_stub_stage(name: str):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return (
                docs.filter("raise_error('made up') IS NULL")
                if len(calls) == 2
                else docs
            )

        return name, stage

    def run_pipeline(output: str):
        work_folder = str(tmp_path / "work")
        corpus_pipeline.main(
            [data_dir, str(tmp_path / output), "--work-folder", work_folder]
        )
        return rows(spark.read.parquet(str(tmp_path / output)), "doc_id")

    stages = [
        make_stub_stage("near_dedup"),
        make_stub_stage("decontamination"),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="made up"):
        run_pipeline("shards")
    assert run_pipeline("shards") == run_pipeline("again") == [(1,), (2,)]
    assert calls == ["near_dedup", "decontamination", "decontamination"]

    write_benchmark(tmp_path, "to", "mu")
    run_pipeline("with a new benchmark")
    assert calls[3:] == ["decontamination"]
