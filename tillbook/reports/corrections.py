"""Draft correcting entries for unbalanced days, for a bookkeeper to approve."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.functions.labels import format_account
from tillbook.functions.money import credit, debit, round_to_cents, total
from tillbook.operators.cleaning import invalid_lines, select_valid_lines
from tillbook.operators.findings import reconcile_days
from tillbook.operators.journal import code_lines, is_sales_line
from tillbook.operators.mapping import lookup_item_codes
from tillbook.reports.balancing import match_offsetting_days
from tillbook.rules import DEFAULT_RULES
from tillbook.schemas import LINE_KEY, TIMESTAMP_NTZ, MONEY_TOTAL, SITE_DAY

RESENT_DAY = "resent_day"

# Other detectable causes, ordered from strongest to weakest evidence.
CAUSES = (
    "keyed_twice",  # the imbalance equals a line duplicated within one of the day's files
    "unplaced_line",  # a line in the same file with no site or date would balance the day
    "misplaced_sales",  # a nearby day, or another day in the same file, has the opposite imbalance
    "lost_line",  # a line in the stored version of the day would balance it
    "wrong_sign",  # the imbalance is twice the amount of one line
    "stray_line",  # the imbalance equals the amount of one line
    "till_difference",  # no line explains the imbalance, but it is within the till tolerance
    "unexplained",
)

_VERSION_KEY = (*SITE_DAY, "source_file")
_EVIDENCE_COLUMNS = (*LINE_KEY, "item_name")
_OTHER_DAY_KEY = ("other_site", "other_date")


@dataclass(frozen=True)
class CorrectionPolicy:
    """Fallback accounts for unattributed amounts and settings for detecting misplaced sales."""

    over_short_account: str = "6900"
    suspense_account: str = "9999"
    till_tolerance: Decimal = Decimal("20.00")
    within_days: int = 7
    opening_hour: int = 5
    tender_account: str = DEFAULT_RULES.tender_account


def propose_correcting_entries(
    sales: DataFrame,
    item_map: DataFrame,
    site_map: DataFrame,
    journal: DataFrame,
    policy: CorrectionPolicy = CorrectionPolicy(),
) -> DataFrame:
    """Return draft journal lines for each unbalanced day, labelled with their ``cause``.

    Adding a day's drafts to its lines balances it. If the day was resent, superseded versions are
    first reversed item by item. Any remaining imbalance gets one draft with the most likely of the
    ``CAUSES``. That draft uses the account of the evidence line (``source_file``, ``line_no``),
    falling back to an account from ``policy``.
    """
    unbalanced_days = materialize(_get_day_imbalances(sales))
    lines = materialize(
        lookup_join(select_valid_lines(sales), unbalanced_days, SITE_DAY, "semi")
    )
    deliveries = materialize(
        _summarize_deliveries(lines, select_valid_lines(sales), item_map, policy)
    )
    superseded = materialize(_find_superseded_deliveries(deliveries))
    reversals = (
        lookup_join(lines, superseded, _VERSION_KEY, "semi")
        .groupBy(*_VERSION_KEY, "item_name")
        .agg((-total("amount")).alias("amount"), F.lit(RESENT_DAY).alias("cause"))
        .filter(F.col("amount") != 0)
    )
    current_deliveries = deliveries.join(superseded, list(_VERSION_KEY), "anti")
    current_deliveries = current_deliveries.select(
        *_VERSION_KEY, (~F.col("is_version")).alias("is_spilled")
    )
    current_lines = lookup_join(lines, current_deliveries, _VERSION_KEY, "inner")
    adjustments = _diagnose_imbalances(
        current_lines, invalid_lines(sales), journal, policy
    )
    return _assign_draft_accounts(
        lookup_join(union_by_name(adjustments, reversals), unbalanced_days, SITE_DAY),
        item_map,
        site_map,
        policy,
    )


def _get_day_imbalances(sales: DataFrame) -> DataFrame:
    return reconcile_days(sales).select(*SITE_DAY, F.col("amount").alias("off_by"))


def _summarize_deliveries(
    lines: DataFrame,
    all_lines: DataFrame,
    item_map: DataFrame,
    policy: CorrectionPolicy,
) -> DataFrame:
    """Aggregate ``lines`` by site-day and file, flagging full versions of a day as ``is_version``.

    A single-day file always counts as a version. In a multi-day file, a version requires a closed
    till, with both sales and their payments. Other deliveries, and those recorded entirely before
    the opening hour, are treated as spillover from another day in the file.
    """
    site_day = F.struct(*SITE_DAY)
    multi_day_flags = (
        all_lines.select(*_VERSION_KEY)
        .distinct()
        .groupBy("source_file")
        .agg((F.min(site_day) != F.max(site_day)).alias("has_other_days"))
    )
    is_payment = F.col("gl_account").eqNullSafe(policy.tender_account)
    is_closed = (F.bool_or(is_payment) & F.bool_or(~is_payment)) | (
        round_to_cents(F.sum("amount")) == 0
    )
    # Tills encode date-only values as exactly midnight.
    has_time = F.col("end_date") > F.col("business_date").cast(TIMESTAMP_NTZ)
    all_before_opening = F.bool_and(
        has_time & (F.hour("end_date") < policy.opening_hour)
    )
    deliveries = (
        lookup_item_codes(lines, item_map)
        .groupBy(*_VERSION_KEY)
        .agg(
            F.max("received_at").alias("received_at"),
            (is_closed & ~all_before_opening).alias("is_whole_day"),
        )
    )
    return lookup_join(
        deliveries, multi_day_flags, ["source_file"], spread_by=SITE_DAY
    ).withColumn("is_version", F.col("is_whole_day") | ~F.col("has_other_days"))


def _find_superseded_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return all but the latest version of each day, plus their spillover into the next day."""
    versions = deliveries.filter("is_version")
    latest_files = versions.groupBy(*SITE_DAY).agg(
        F.max(F.struct("received_at", "source_file"))["source_file"].alias(
            "newest_file"
        )
    )
    older_versions = (
        lookup_join(versions, latest_files, SITE_DAY, spread_by=["source_file"])
        .filter(F.col("source_file") != F.col("newest_file"))
        .select(*_VERSION_KEY)
    )
    next_day_keys = older_versions.withColumn(
        "business_date", F.date_add("business_date", 1)
    )
    spillover = deliveries.filter(~F.col("is_version")).join(
        next_day_keys, list(_VERSION_KEY), "semi"
    )
    return older_versions.unionByName(spillover.select(*_VERSION_KEY))


def _diagnose_imbalances(
    lines: DataFrame,
    rejected_lines: DataFrame,
    journal: DataFrame,
    policy: CorrectionPolicy,
) -> DataFrame:
    """Return one draft per unbalanced day in ``lines``, using its highest-priority cause."""
    unbalanced_days = materialize(_get_day_imbalances(lines))
    lines = materialize(lookup_join(lines, unbalanced_days, SITE_DAY, "inner"))
    deliveries = lines.select(*_VERSION_KEY, "off_by").distinct()
    extra_lines = _get_most_duplicated_lines(
        lines.filter(round_to_cents("amount") == F.col("off_by"))
    )
    is_within_tolerance = F.abs("off_by") <= policy.till_tolerance
    candidate_causes = union_by_name(
        _select_candidate_cause(
            extra_lines,
            F.when(F.col("copies") > 1, "keyed_twice").otherwise("stray_line"),
        ),
        _find_unplaced_lines(rejected_lines, deliveries),
        _find_misplaced_sales(unbalanced_days, deliveries, extra_lines, policy),
        _find_lost_lines(journal, unbalanced_days, lines),
        _select_candidate_cause(
            lines.filter(round_to_cents(2 * F.col("amount")) == F.col("off_by")),
            F.lit("wrong_sign"),
        ),
        _select_candidate_cause(
            unbalanced_days,
            F.when(is_within_tolerance, "till_difference").otherwise("unexplained"),
        ),
    )
    cause_rank = F.array_position(F.lit(list(CAUSES)), F.col("cause")).alias("strength")
    return (
        candidate_causes.groupBy(
            *SITE_DAY, (-F.col("off_by")).cast(MONEY_TOTAL).alias("amount")
        )
        .agg(
            F.min(
                F.struct(cause_rank, "cause", *_EVIDENCE_COLUMNS, *_OTHER_DAY_KEY)
            ).alias("best")
        )
        .select(*SITE_DAY, "amount", "best.*")
    )


def _select_candidate_cause(df: DataFrame, cause: Column) -> DataFrame:
    available_columns = [
        column
        for column in (*_EVIDENCE_COLUMNS, *_OTHER_DAY_KEY)
        if column in df.columns
    ]
    return df.select(*SITE_DAY, "off_by", cause.alias("cause"), *available_columns)


def _get_most_duplicated_lines(lines: DataFrame) -> DataFrame:
    """Return each day's most duplicated line, with its count within its file as ``copies``.

    The last occurrence is returned. On ties, such as between unique lines, spillover is preferred.
    """
    return (
        lines.groupBy(*_VERSION_KEY, "is_spilled", "off_by", "item_name", "amount")
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct(*_EVIDENCE_COLUMNS)).alias("line"),
        )
        .groupBy(*SITE_DAY, "off_by")
        .agg(F.max(F.struct("copies", "is_spilled", "line")).alias("best"))
        .select(*SITE_DAY, "off_by", "best.copies", "best.line.*")
    )


def _find_unplaced_lines(rejected_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    unplaced_lines = (
        rejected_lines.groupBy(
            "source_file", (-round_to_cents("amount")).alias("off_by")
        )
        .agg(F.min(F.struct("line_no", "item_name")).alias("line"))
        .select("source_file", "off_by", "line.*")
    )
    matched = lookup_join(
        deliveries,
        unplaced_lines,
        ["source_file", "off_by"],
        "inner",
        spread_by=SITE_DAY,
    )
    return _select_candidate_cause(matched, F.lit("unplaced_line"))


def _find_misplaced_sales(
    unbalanced_days: DataFrame,
    deliveries: DataFrame,
    extra_lines: DataFrame,
    policy: CorrectionPolicy,
) -> DataFrame:
    """Return both days of each offsetting pair, with the misplaced line if one line explains it."""

    def build_day_struct(date_column: str, off_by: Column) -> Column:
        return F.struct(
            "site", F.col(date_column).alias("business_date"), off_by.alias("off_by")
        )

    imbalances = unbalanced_days.withColumnRenamed("off_by", "amount")
    nearby_pairs = match_offsetting_days(imbalances, policy.within_days).select(
        build_day_struct("first_date", F.col("amount")).alias("one"),
        build_day_struct("second_date", -F.col("amount")).alias("two"),
    )
    delivery_day = build_day_struct("business_date", F.col("off_by"))
    same_file_pairs = (
        deliveries.groupBy("source_file", F.abs("off_by"))
        .agg(
            F.min(delivery_day).alias("one"),
            F.max(delivery_day).alias("two"),
            F.count("*").alias("days"),
        )
        .filter((F.col("days") == 2) & (F.col("one.off_by") != F.col("two.off_by")))
        .select("one", "two")
    )
    symmetric_pairs = F.array(F.array("one", "two"), F.array("two", "one"))
    paired_days = (
        union_by_name(nearby_pairs, same_file_pairs)
        .select(F.explode(symmetric_pairs).alias("pair"))
        .select(F.col("pair")[0].alias("own"), F.col("pair")[1].alias("other"))
        .select(
            "own.*",
            *[
                F.col("other")[field].alias(alias)
                for field, alias in zip(SITE_DAY, _OTHER_DAY_KEY)
            ],
        )
    )
    for join_key, line_column in (
        (SITE_DAY, "own_line"),
        (_OTHER_DAY_KEY, "other_line"),
    ):
        evidence = extra_lines.select(*SITE_DAY, F.struct(*_EVIDENCE_COLUMNS)).toDF(
            *join_key, line_column
        )
        paired_days = paired_days.join(evidence, list(join_key), "left")
    # Small imbalances often offset by chance, so keep them only if there is a matching line.
    paired_days = paired_days.withColumn("line", F.coalesce("own_line", "other_line"))
    paired_days = paired_days.filter(
        F.col("line").isNotNull() | (F.abs("off_by") > policy.till_tolerance)
    )
    return _select_candidate_cause(
        paired_days.select("*", "line.*"), F.lit("misplaced_sales")
    )


def _find_lost_lines(
    journal: DataFrame, unbalanced_days: DataFrame, lines: DataFrame
) -> DataFrame:
    would_balance = round_to_cents("amount") == -F.col("off_by")
    stored_lines = lookup_join(
        journal.filter(is_sales_line()), unbalanced_days, SITE_DAY, "inner"
    ).filter(would_balance)
    join_key = [*SITE_DAY, "item_name", "amount"]
    current_keys = lines.filter(would_balance).select(*join_key).distinct()
    return _select_candidate_cause(
        lookup_join(stored_lines, current_keys, join_key, "anti", match_nulls=True),
        F.lit("lost_line"),
    )


def _assign_draft_accounts(
    drafts: DataFrame,
    item_map: DataFrame,
    site_map: DataFrame,
    policy: CorrectionPolicy,
) -> DataFrame:
    fallback_account = F.when(
        F.col("cause") == "till_difference", policy.over_short_account
    ).otherwise(policy.suspense_account)
    return (
        code_lines(drafts, item_map, site_map)
        .withColumn("gl_account", F.coalesce("gl_account", fallback_account))
        .select(
            *SITE_DAY,
            "off_by",
            "cause",
            *_EVIDENCE_COLUMNS,
            *_OTHER_DAY_KEY,
            "gl_account",
            format_account(F.col("site_id"), F.col("gl_account")).alias("account"),
            debit(F.col("amount")).alias("debit"),
            credit(F.col("amount")).alias("credit"),
        )
    )
