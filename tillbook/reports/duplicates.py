"""Detect duplicate files by content, regardless of line order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize
from tillbook.operators.cleaning import drop_empty_amounts

CONTENT_COLUMNS = ("site", "end_date", "item_name", "amount")


def duplicate_files(
    sales: DataFrame, line_hash: Callable[..., Column] = F.xxhash64
) -> DataFrame:
    """Return files that have a duplicate, with the earliest in each group as ``original_file``.

    Summing line hashes finds candidates without shuffling a whole file into one partition.
    Candidates are then compared line by line, so hash collisions do not affect the result.
    """
    lines = drop_empty_amounts(sales)
    fingerprint = F.sum(line_hash(*CONTENT_COLUMNS).cast("decimal(20,0)"))
    files = materialize(
        lines.groupBy("source_file").agg(
            fingerprint.alias("fingerprint"),
            F.count("*").alias("line_count"),
            F.min("received_at").alias("received_at"),
        )
    )
    shared_fingerprints = (
        files.groupBy("fingerprint")
        .agg(F.count("*").alias("suspects"))
        .filter("suspects > 1")
    )
    candidates = lookup_join(
        files, shared_fingerprints, ["fingerprint"], "inner", spread_by=["source_file"]
    )
    candidates = materialize(candidates)

    candidate_diffs = materialize(
        candidates.join(_find_differing_lines(lines, candidates), "source_file", "left")
    )
    content_key = ["fingerprint", "disputed"]
    duplicate_groups = (
        candidate_diffs.groupBy(*content_key)
        .agg(
            F.min(F.struct("received_at", "source_file"))["source_file"].alias(
                "original_file"
            ),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    duplicates = lookup_join(
        candidate_diffs,
        duplicate_groups,
        content_key,
        "inner",
        spread_by=["source_file"],
        match_nulls=True,
    )
    return duplicates.select("source_file", "original_file", "group_size", "line_count")


def _find_differing_lines(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """List each candidate's lines whose counts differ among files with the same fingerprint.

    Two such files are equal if and only if their lists match. Lines differ only on hash collisions.
    """
    candidate_keys = candidates.select("source_file", "fingerprint", "suspects")
    line_counts = (
        lookup_join(lines, candidate_keys, ["source_file"], "inner")
        .groupBy(*candidate_keys.columns, *CONTENT_COLUMNS)
        .count()
        .select(
            *candidate_keys.columns, F.struct(*CONTENT_COLUMNS, "count").alias("tally")
        )
    )
    mismatches = materialize(
        line_counts.groupBy("fingerprint", "suspects", "tally")
        .count()
        .filter(F.col("count") < F.col("suspects"))
        .select("fingerprint", "tally")
    )
    if mismatches.isEmpty():
        line_counts = line_counts.limit(0)
    return (
        line_counts.join(mismatches, ["fingerprint", "tally"], "semi")
        .groupBy("source_file")
        .agg(F.sort_array(F.collect_list("tally")).alias("disputed"))
    )
