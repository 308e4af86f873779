"""From raw documents to a sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the columns of
``docs``, regardless of their names. Texts are never truncated, and empty input gives empty output.
"""

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import unique_column_name
from tillbook.distributed.scratch import materialize, scratch_scope
from tillbook.llm import decontamination, language_id, mixing, sharding, simhash
from tillbook.llm.documents import text_hash
from tillbook.llm.queries import NUM_SHARDS, read_table
from tillbook.llm.stored_results import load_or_compute
from tillbook.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one of the languages labeled in ``lang``.

    Other scripts and languages, encoded data, null texts and texts without letters are dropped. If
    no row has a language label, only null texts and texts without letters are dropped. Rows are
    classified by text alone, so duplicates get the same result and null ids have no effect.
    """
    return language_id.keep_identified(docs, language_id.fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest id. Null-id rows are kept."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Duplicate rows are kept or dropped together, and rows with a null id are checked as usual.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so every source, including null, meets its target word share.

    Within a source, rows with the same id (including null) are sampled the same number of times.
    """
    word_counts = mixing.compute_word_counts(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(word_counts, mixing.assign_cyclic_weights(word_counts))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``region, rack, shard, slot``, replacing any existing columns with those names.

    Copies of a document get separate slots in the same shard. Rows with a null id are keyed by
    text hash to avoid skewing a single shard and task.
    """
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, F.coalesce("doc_id", text_hash()))
    return sharding.assign_shards(
        keyed_df, sharding.build_uniform_tree(NUM_SHARDS), key_col, spread_by=[key_col]
    ).drop(key_col)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]
# Tables that each stage reads in addition to its input documents.
OTHER_INPUTS = {"decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_folder: str
) -> DataFrame:
    """Like ``run``, but checkpoint to ``work_folder``, which must be accessible to all executors.

    A stage is recomputed only if its input has changed, so a failed run resumes where it stopped
    and a new benchmark does not rerun language ID or near-dedup. Code changes require a new folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        other_inputs = [
            read_table(spark, sf_dir, table) for table in OTHER_INPUTS.get(name, ())
        ]
        compute = functools.partial(stage, spark, docs, sf_dir)
        docs = load_or_compute(f"{work_folder}/{name}", [docs, *other_inputs], compute)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, write the shards and clean up the scratch tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    parser.add_argument(
        "--work-folder", help="keep each stage's result here, to resume from"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        if args.work_folder:
            sharded_df = run_with_checkpoints(spark, args.tables, args.work_folder)
        else:
            sharded_df = run(spark, args.tables)
        sharding.write_shards(sharded_df, args.output)


if __name__ == "__main__":
    main()
