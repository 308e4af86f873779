"""Mix sources to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling: a source whose share would exceed ``max_epochs``
epochs is capped, and the excess is redistributed to the others by weight until all shares fit. Each
document is then included once per whole epoch, and a seeded sample covers the fractional epoch.

The plan has one row per source and samples by a hash of the id, so applying it shuffles no text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, unique_column_name, union_by_name
from tillbook.distributed.running import with_row_number, with_running_aggregate
from tillbook.distributed.scratch import materialize
from tillbook.llm.documents import sanitized_text


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id, source, size``.

    ``size`` is the number of words separated by ASCII whitespace, or 0 for a null text.
    """
    word_count = F.regexp_count(sanitized_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    return materialize(docs.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Return ``source, weight``, cycling weights from 1 to ``cycle`` in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_row_number(sources, "rank", [], [F.asc_nulls_last("source")])
    return ranked.select("source", ((F.col("rank") - 1) % cycle + 1).alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``source, source_size, weight, target, whole_epochs, last_draw, seed`` for each source.

    ``sizes`` has ``doc_id, source, size`` in any unit, and ``weights`` has ``source, weight``.
    The targets sum to ``budget``, which defaults to the corpus size; if the caps make that
    infeasible, every source is set to its cap. Each source's sampled size differs from its target
    by at most half the size of its largest document.

    A null source is treated as a regular source, and a null size as 0. Multiple weights for one
    source are summed. A source without a positive weight gets a target of 0. Rows that share an id
    are sampled together. Other columns are ignored, and empty inputs return an empty plan.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError("max_epochs must be positive, and the budget not negative")
    sizes = sizes.select("source", _sampling_hash(F.lit(seed)).alias("draw"), "size")
    sources = materialize(
        union_by_name(
            sizes.drop("draw"), weights.select("source", F.col("weight").cast("double"))
        )
        .groupBy("source")
        .agg(
            F.greatest(F.sum("size"), F.lit(0)).alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight = _solve_size_per_weight(sources, cap, budget)
    target = F.when(
        F.col("weight") > 0, F.least(cap, F.col("weight") * size_per_weight)
    ).otherwise(0.0)
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = sources.withColumn("target", target).withColumn(
        "whole_epochs", whole_epochs
    )
    plan = _join_on_source(
        targets, _compute_sampling_cutoffs(sizes, targets), spread_by="source"
    )
    return materialize(plan.withColumn("seed", F.lit(seed)))


def count_repeats(
    docs: DataFrame, plan: DataFrame, output_col: str = "mix"
) -> DataFrame:
    """Add the struct ``output_col`` with each row's ``repeats``, ``source_size`` and ``target``.

    Rows whose source is missing from the plan get 0 repeats.
    """
    plan_lookup = plan.select(
        "source", F.struct(*plan.drop("source").columns).alias(output_col)
    )
    source_plan = F.col(output_col)
    is_sampled = F.coalesce(
        _sampling_hash(source_plan["seed"]) <= source_plan["last_draw"], F.lit(False)
    )
    repeats = F.coalesce(
        source_plan["whole_epochs"] + is_sampled.cast("long"), F.lit(0)
    )
    source_stats = (source_plan[name].alias(name) for name in ("source_size", "target"))
    return _join_on_source(
        docs.drop(output_col), plan_lookup, spread_by="doc_id"
    ).withColumn(output_col, F.struct(repeats.alias("repeats"), *source_stats))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as the plan specifies."""
    mix_col = unique_column_name(docs, "mix")
    copies = F.array_repeat(F.lit(0), F.col(mix_col)["repeats"].cast("int"))
    return (
        count_repeats(docs, plan, mix_col)
        .withColumn(mix_col, F.explode(copies))
        .drop(mix_col)
    )


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64(seed, F.lit("mix"), F.col("doc_id").cast("long"))


def _join_on_source(df: DataFrame, lookup_df: DataFrame, spread_by: str) -> DataFrame:
    return lookup_join(
        df, lookup_df, ["source"], spread_by=[spread_by], match_nulls=True
    )


def _solve_size_per_weight(
    sources: DataFrame, cap: Column, budget: float | None
) -> float:
    """Solve for the size per unit weight of uncapped sources. Each iteration collects one row."""
    size_per_weight, weight = 0.0, F.col("weight")
    while True:
        is_capped = cap <= weight * size_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return float("inf")
        next_estimate = (
            (total_size if budget is None else budget) - (capped_size or 0)
        ) / uncapped_weight
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's sampling hash cutoff that best approximates its fractional epoch."""
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    cumulative = with_running_aggregate(
        sizes.filter(F.col("size") > 0), "so_far", F.col("size"), ["source"], ["draw"]
    )
    return (
        _join_on_source(
            cumulative,
            targets.select("source", remainder.alias("rest")),
            spread_by="draw",
        )
        .filter(F.col("so_far") - F.col("size") / 2 < F.col("rest"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
