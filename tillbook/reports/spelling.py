"""Fuzzy matching of misspelt item names by edit distance, without an all-pairs comparison.

Distances are in code points between normalized names (``tillbook.functions.names.normalize_name``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.components import connected_components
from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.functions.names import normalize_name
from tillbook.operators.cleaning import drop_empty_amounts
from tillbook.operators.mapping import ITEMS, current_codes, find_uncoded

_SEGMENT_KEY = ["coded_length", "piece_no", "piece"]


def suggest_item_matches(
    sales: DataFrame, item_map: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest mapped name within ``max_distance`` for each unmapped item sold.

    Mapped names are split into ``max_distance + 1`` segments. A match leaves at least one segment
    intact with a bounded shift, so an equi-join on segments misses no matches (Li, Deng, Wang and
    Feng, "Pass-Join", 2011). Ties are broken by the earliest row in the map.
    """
    normalized_name = normalize_name(F.col("item_name"))
    mapped_segments = (
        current_codes(item_map, ITEMS)
        .filter(F.col("gl_account").isNotNull())
        .groupBy(normalized_name.alias("coded_plain"))
        .agg(F.min(F.struct("row_no", "item_name", "gl_account")).alias("coded"))
        .withColumn("coded_length", F.length("coded_plain"))
        .withColumn("piece_no", F.explode(F.lit(list(range(max_distance + 1)))))
        .withColumn(
            "piece", _extract_segment(F.col("coded_plain"), F.lit(0), max_distance)
        )
    )
    unmapped_items = find_uncoded(drop_empty_amounts(sales), item_map, ITEMS)
    # Materialize so the join's null filters are not pushed down to normalize every sales line.
    unmapped_segments = (
        materialize(unmapped_items.select("item_name", normalized_name.alias("plain")))
        .select("*", F.inline(_candidate_segment_positions(max_distance)))
        .withColumn("coded_length", F.length("plain") - F.col("extra_length"))
        .withColumn(
            "piece", _extract_segment(F.col("plain"), F.col("shift"), max_distance)
        )
    )
    distance = F.levenshtein("plain", "coded_plain", max_distance)
    return (
        unmapped_segments.join(mapped_segments, _SEGMENT_KEY)
        .filter(distance >= 0)
        .groupBy("item_name")
        .agg(F.min(F.struct(distance.alias("distance"), "coded")).alias("best"))
        .select(
            "item_name",
            F.col("best.coded.item_name").alias("matched_name"),
            "best.coded.gl_account",
            "best.distance",
        )
    )


def _candidate_segment_positions(max_distance: int) -> Column:
    """List the possible segment shifts in a name ``extra_length`` longer than the mapped name.

    At least one intact segment has no more edits than segments on each side, bounding its shift.
    """
    offsets = range(-max_distance, max_distance + 1)
    return F.array(
        *[
            F.struct(
                F.lit(length_diff).alias("extra_length"),
                F.lit(segment_index).alias("piece_no"),
                F.lit(shift).alias("shift"),
            )
            for length_diff in offsets
            for segment_index in range(max_distance + 1)
            for shift in offsets
            if abs(shift) <= segment_index
            and abs(length_diff - shift) <= max_distance - segment_index
        ]
    )


def _extract_segment(text: Column, shift: Column, max_distance: int) -> Column:
    def get_segment_start(segment_index: Column) -> Column:
        return F.floor(F.col("coded_length") * segment_index / (max_distance + 1)).cast(
            "int"
        )

    start = get_segment_start(F.col("piece_no"))
    end = get_segment_start(F.col("piece_no") + 1)
    return F.when(start + shift >= 0, F.substr(text, start + shift + 1, end - start))


def cluster_item_spellings(sales: DataFrame, item_map: DataFrame) -> DataFrame:
    """Cluster all sold or mapped item names into connected components linked by single edits.

    Each cluster is labelled with its most frequently sold name.
    """
    sold_items = drop_empty_amounts(sales).select(
        "item_name", F.lit(True).alias("is_sold")
    )
    names = materialize(
        union_by_name(sold_items, item_map.select("item_name"))
        .filter(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(F.count("is_sold").alias("line_count"))
        .withColumn("form", normalize_name(F.col("item_name")))
    )
    # The generated IDs are nondeterministic, so materialize them before use.
    normalized_names = names.select("form").distinct()
    normalized_names = materialize(
        normalized_names.withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(_build_single_edit_edges(normalized_names))
    names = materialize(
        lookup_join(
            names.join(normalized_names, "form"),
            components,
            ["node"],
            spread_by=["item_name"],
        ).select(
            "item_name", "line_count", F.coalesce("component", "node").alias("family")
        )
    )
    canonical_name = F.min(F.struct(-F.col("line_count"), "item_name"))["item_name"]
    clusters = names.groupBy("family").agg(
        canonical_name.alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return lookup_join(
        names, clusters, ["family"], "inner", spread_by=["item_name"]
    ).drop("family")


def _build_single_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges between name IDs with the same connectivity as all pairs at edit distance 1.

    Two names are one edit apart if and only if they share a prefix and suffix around at most one
    character. Names sharing a prefix and suffix thus form a clique, so linking each to the lowest
    ID is sufficient. Only hashes and IDs are shuffled until the candidate edges are verified.
    """
    pattern_key = ["head", "tail"]
    patterns = materialize(build_edit_patterns(normalized_names))
    representatives = (
        patterns.groupBy(*pattern_key)
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("forms"))
        .filter(F.col("forms") > 1)
    )
    candidate_edges = (
        lookup_join(patterns, representatives, pattern_key, "inner", spread_by=["node"])
        .filter(F.col("node") != F.col("neighbour"))
        .select("node", "neighbour")
        .distinct()
    )
    neighbour_names = normalized_names.select(
        F.col("node").alias("neighbour"), F.col("form").alias("other_form")
    )
    return (
        candidate_edges.join(normalized_names, "node")
        .join(neighbour_names, "neighbour")
        .filter(F.levenshtein("form", "other_form", 1) >= 0)
        .select("node", "neighbour")
    )


def build_edit_patterns(normalized_names: DataFrame) -> DataFrame:
    """Return ``node, head, tail``: prefix and suffix hashes at each character and insertion point.

    Each value XORs the hashes of its characters paired with their offsets from that end of the
    name. Values are computed incrementally, so the cost is linear in the length of the name.
    """
    character = F.col("character")
    position = F.col("place")
    # Append an empty string as a sentinel for the insertion point at the end of the name.
    characters = F.array_append(F.regexp_extract_all("form", F.lit("(?s)."), 0), "")

    def hash_character(offset: Column) -> Column:
        return F.when(character != "", F.xxhash64(offset, character)).otherwise(0)

    name_window = Window.partitionBy("node")
    prefix_window = name_window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_hash = (
        F.bit_xor("in_tail")
        .over(name_window)
        .bitwiseXOR(F.bit_xor("in_tail").over(prefix_window))
    )
    # Names are small but CPU-intensive, so repartition explicitly instead of by data size.
    return (
        normalized_names.repartition(
            normalized_names.sparkSession.sparkContext.defaultParallelism, "node"
        )
        .withColumn("length", F.length("form"))
        .select("node", "length", F.posexplode(characters).alias("place", "character"))
        .withColumns(
            {
                "in_head": hash_character(position),
                "in_tail": hash_character(F.col("length") - position),
            }
        )
        .withColumn(
            "head",
            F.bit_xor("in_head").over(prefix_window).bitwiseXOR(F.col("in_head")),
        )
        .withColumn(
            "tails",
            F.array_distinct(
                F.array(suffix_hash, suffix_hash.bitwiseXOR(F.col("in_tail")))
            ),
        )
        .select("node", "head", F.explode_outer("tails").alias("tail"))
    )
