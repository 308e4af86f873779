"""Compute the result of posting sales batches, without writing to the ledger."""

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize
from tillbook.distributed.selective import sparse_lookup_join
from tillbook.distributed.tally import MetricsObserver
from tillbook.distributed.threads import run_concurrently
from tillbook.functions.checksums import row_hash
from tillbook.functions.money import credit, total
from tillbook.operators import cleaning
from tillbook.operators.control_totals import Totals
from tillbook.operators.findings import collect_findings
from tillbook.operators.holdback import (
    DELIVERY_KEY,
    validate_deliveries,
    is_quarantined,
    select_quarantined_lines,
    mark_final,
)
from tillbook.operators.journal import (
    adjusting_entries,
    assemble_journal,
    daily_aggregates,
)
from tillbook.operators.mapping import ITEMS, SITES, build_lookup_table, lookup_codes
from tillbook.operators.versions import is_superseded
from tillbook.rules import DEFAULT_RULES, PostingRules
from tillbook.schemas import TIMESTAMP_NTZ, MONEY_TOTAL, SITE_DAY


@dataclass(frozen=True)
class Posting:
    """The journal and findings for any number of batches.

    A single pass pre-aggregates the lines into a small ``digest``: totals per delivery, with
    separate rows for invalid lines and uncoded items. The digest alone determines what is
    quarantined, which batch takes precedence for each day, the adjusting entries and the findings.
    Months of batches therefore need no more passes than a single batch.

    ``totals`` are the control totals of all lines with an amount, and ``site_count`` is
    approximate. The ``fingerprint`` changes whenever a line, its assigned codes or the rules
    change. Placeholder rows that a run adds to the maps supply no code, so they do not affect it.
    """

    sales: DataFrame
    item_codes: DataFrame
    site_codes: DataFrame
    rules: PostingRules
    digest: DataFrame
    deliveries: DataFrame
    totals: Totals
    site_count: int
    fingerprint: str

    @classmethod
    def of(
        cls,
        sales: DataFrame,
        item_map: DataFrame,
        site_map: DataFrame,
        rules: PostingRules = DEFAULT_RULES,
    ) -> "Posting":
        """Validate and aggregate ``sales``, which need a ``batch_id``. Higher ids are later."""
        if "received_at" not in sales.columns:
            sales = sales.withColumn("received_at", F.lit(None).cast(TIMESTAMP_NTZ))
        item_codes, site_codes = run_concurrently(
            sales.sparkSession,
            lambda: materialize(build_lookup_table(item_map, ITEMS)),
            lambda: materialize(build_lookup_table(site_map, SITES)),
        )
        line_count = F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count")
        sums = (total(name).alias(name) for name in ("net", "credit"))
        digest, line_metrics = _materialize_with_metrics(
            _preaggregate_sales(sales, item_codes, rules), line_count, *sums
        )
        deliveries, delivery_metrics = _materialize_with_metrics(
            lookup_codes(
                _aggregate_deliveries(digest, rules), site_codes, SITES, DELIVERY_KEY
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"),
        )
        hash_input = (
            f"{line_metrics.pop('checksum')} {delivery_metrics['checksum']} {rules}"
        )
        metadata = (
            line_metrics,
            delivery_metrics["sites"],
            hashlib.sha256(hash_input.encode()).hexdigest(),
        )
        return cls(sales, item_codes, site_codes, rules, digest, deliveries, *metadata)

    def yielding_to(self, day_owners: DataFrame) -> "Posting":
        """Return a copy with days superseded where the ``get_day_owners`` batch has precedence."""
        deliveries = lookup_join(
            self.deliveries, day_owners, SITE_DAY, spread_by=DELIVERY_KEY
        ).withColumns(
            {
                "holder": F.when(F.col("is_final") & is_superseded(), F.col("holder")),
                "is_final": F.col("is_final") & ~is_superseded(),
            }
        )
        return replace(
            self, deliveries=materialize(deliveries.drop("open_from", "named_batches"))
        )

    def days(self) -> DataFrame:
        """Return one row per site-day to be posted."""
        return cleaning.assign_period(self.deliveries.filter("is_final")).drop(
            "source_file"
        )

    def versions(self) -> DataFrame:
        """Like ``days``, but with one row per valid batch version, including superseded ones."""
        return cleaning.assign_period(self.deliveries.filter(~is_quarantined())).drop(
            "source_file"
        )

    def journal(self) -> DataFrame:
        """Build the journal of posted days, with each row's ``batch_id`` and ``received_at``."""
        excluded_keys = self.deliveries.filter(~F.col("is_final")).select(*DELIVERY_KEY)
        lines = sparse_lookup_join(
            cleaning.select_valid_lines(self.sales), excluded_keys, DELIVERY_KEY, "anti"
        )
        return self._journal_of(lines, self.days())

    def superseded_journal(self) -> DataFrame:
        """Like ``journal``, but for day versions superseded by a later incoming or stored batch."""
        superseded = self.deliveries.filter(~is_quarantined() & ~F.col("is_final"))
        lines = cleaning.select_valid_lines(self.sales)
        lines = sparse_lookup_join(
            lines, superseded.select(*DELIVERY_KEY), DELIVERY_KEY, "semi"
        )
        return self._journal_of(lines, superseded.drop("source_file"))

    def held_lines(self) -> DataFrame:
        """Return the lines quarantined by row-level or file-level checks, with the reason."""
        return select_quarantined_lines(self.sales, self.deliveries)

    def uncoded_items(self) -> DataFrame:
        """Return the item names posted without an account, per batch."""
        uncoded = self.digest.filter(F.col("is_valid") & F.col("is_uncoded"))
        quarantined = self.deliveries.filter(is_quarantined()).select(*DELIVERY_KEY)
        posted = lookup_join(
            uncoded, quarantined, DELIVERY_KEY, "anti", spread_by=["item_name"]
        )
        return posted.select("batch_id", "item_name").distinct()

    def uncoded_sites(self) -> DataFrame:
        """Return the sites posted without a code, per batch."""
        uncoded = self.deliveries.filter(~is_quarantined() & F.col("site_id").isNull())
        return uncoded.select("batch_id", "site").distinct()

    def findings(self) -> DataFrame:
        """Return the findings for each batch, as if it had been posted in isolation."""
        invalid = self.digest.filter(~F.col("is_valid"))
        uncoded = self.uncoded_items(), self.uncoded_sites()
        return collect_findings(invalid, self.deliveries, *uncoded)

    def _journal_of(self, lines: DataFrame, day_totals: DataFrame) -> DataFrame:
        coded = lookup_codes(
            lookup_codes(lines, self.item_codes, ITEMS), self.site_codes, SITES
        )
        entries = adjusting_entries(day_totals, self.rules)
        return assemble_journal(coded, entries, keep=["batch_id", "received_at"])


def _materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and observe its ``checksum`` and ``aggregates``. Rows must be distinct."""
    observer = MetricsObserver(
        df, F.bit_xor(row_hash(*df.columns)).alias("checksum"), *aggregates
    )
    return materialize(observer.rows), observer.observed()


def _preaggregate_sales(
    sales: DataFrame, item_codes: DataFrame, rules: PostingRules
) -> DataFrame:
    lines = cleaning.assign_business_date(cleaning.drop_empty_amounts(sales))
    is_valid = cleaning.has_site_and_date()
    is_uncoded = F.col("gl_account").isNull()
    checksum = F.bit_xor(row_hash("line_no", "item_name", "amount", *ITEMS.values))
    return (
        lookup_codes(lines, item_codes, ITEMS)
        .groupBy(
            *DELIVERY_KEY,
            is_valid.alias("is_valid"),
            F.when(~is_valid, F.col("line_no")).alias("line_no"),
            is_uncoded.alias("is_uncoded"),
            F.when(is_uncoded, F.col("item_name")).alias("item_name"),
        )
        .agg(
            *daily_aggregates(rules),
            F.sum(credit(F.col("amount"))).alias("credit"),
            F.max("received_at").alias("received_at"),
            checksum.alias("checksum"),
        )
    )


def _aggregate_deliveries(digest: DataFrame, rules: PostingRules) -> DataFrame:
    sum_cols = ["net", "offset_base", "split_base"]
    return mark_final(
        validate_deliveries(digest.filter("is_valid"), rules.one_site_per_file)
        .groupBy(*DELIVERY_KEY, "reason", "site_count", "file_count")
        .agg(
            *[F.sum(name).cast(MONEY_TOTAL).alias(name) for name in sum_cols],
            F.max("received_at").alias("received_at"),
        )
    )
