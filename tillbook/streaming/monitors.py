"""Live monitoring tables for bookkeepers. Each stream is partially aggregated before the
shuffle, so a hot site or item key sends only a few rows to the task that holds its state.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook import filesystem
from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.functions.money import debit_and_credit_totals, difference, round_to_cents
from tillbook.operators.cleaning import (
    assign_period,
    drop_empty_amounts,
    select_valid_lines,
)
from tillbook.schemas import (
    CENTS,
    DATE,
    BOOLEAN,
    TIMESTAMP_NTZ,
    LONG,
    MONEY_TOTAL,
    SITE_DAY,
    TEXT,
    build_schema,
)
from tillbook.sinks.table import BUCKET, BatchTable, KeyedTable, Layout
from tillbook.streaming import runner

BALANCES_LAYOUT = Layout(
    schema=build_schema(
        period=TEXT,
        site=TEXT,
        business_date=DATE,
        line_count=LONG,
        debit=MONEY_TOTAL,
        credit=MONEY_TOTAL,
        off_by=CENTS,
        balanced=BOOLEAN,
        last_received_at=TIMESTAMP_NTZ,
    ),
    key=("period", *SITE_DAY),
    partition_by=("period", "business_date", BUCKET),
    bucket_by="site",
    sort_by=SITE_DAY,
    required="site",
)
NEW_ITEMS = build_schema(
    item_name=TEXT, first_received_at=TIMESTAMP_NTZ, first_file=TEXT, line_count=LONG
)
INACTIVITY_GAPS = build_schema(
    site=TEXT, silent_from=TIMESTAMP_NTZ, resumed_at=TIMESTAMP_NTZ
)
ARRIVAL_SLOTS_LAYOUT = Layout(
    schema=build_schema(
        site=TEXT, slot=LONG, first_arrival=TIMESTAMP_NTZ, last_arrival=TIMESTAMP_NTZ
    ),
    key=("slot", "site"),
    partition_by=("slot", BUCKET),
    bucket_by="site",
    sort_by=("site", "slot"),
    required="site",
)

_EPOCH = datetime(1970, 1, 1)


class DayBalanceMonitor:
    """Maintains a ``table`` of debits, credits and imbalance per site and business date.

    A new line rewrites only the partition for its date and site bucket.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.root = root
        self.table = KeyedTable(spark, f"{root}/day_balances", BALANCES_LAYOUT, buckets)

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. See ``runner.start`` for trigger behavior."""
        daily_balances = (
            select_valid_lines(sales)
            .groupBy(*SITE_DAY)
            .agg(
                F.count("*").alias("line_count"),
                *debit_and_credit_totals(),
                F.max("received_at").alias("last_received_at"),
            )
            .withColumn("off_by", round_to_cents(difference("credit", "debit")))
            .withColumn("balanced", F.col("off_by") == 0)
        )
        checkpoint = f"{self.root}/progress/day_balances"
        return runner.start(
            assign_period(daily_balances),
            self._store,
            checkpoint,
            "update",
            trigger_interval,
        )

    def _store(self, updated_balances: DataFrame, batch_no: int) -> None:
        self.table.replace(updated_balances, keys=updated_balances)


class NewItemMonitor:
    """Writes one row to ``alerts`` the first time an unmapped item name is seen.

    The ``table`` tracks each unmapped item's running line count and earliest occurrence.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        layout = Layout.by_name(NEW_ITEMS, "item_name", sort_by="item_name")
        self.table = KeyedTable(spark, f"{root}/new_items", layout)
        alert_schema = build_schema(NEW_ITEMS, batch_id=TEXT)
        self.alerts = BatchTable(
            spark, f"{root}/new_item_alerts", alert_schema, ("item_name",)
        )

    def start(
        self, sales: DataFrame, item_map: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. See ``runner.start`` for trigger behavior."""
        item_lines = drop_empty_amounts(sales).filter(F.col("item_name").isNotNull())
        first_seen = F.min(F.struct("received_at", "source_file"))
        unmapped_items = (
            lookup_join(
                item_lines,
                item_map.select("item_name").distinct(),
                ["item_name"],
                "anti",
            )
            .groupBy("item_name")
            .agg(
                first_seen["received_at"].alias("first_received_at"),
                first_seen["source_file"].alias("first_file"),
                F.count("*").alias("line_count"),
            )
        )
        return runner.start(
            unmapped_items,
            self._store,
            f"{self.root}/progress/new_items",
            "update",
            trigger_interval,
        )

    def _store(self, updated_items: DataFrame, batch_no: int) -> None:
        batch_id = runner.batch_name(batch_no)
        previous_alerts = self.alerts.read().filter(F.col("batch_id") < batch_id)
        self.alerts.store(
            updated_items.join(previous_alerts, "item_name", "anti"), batch_id
        )
        self.table.replace(updated_items, keys=updated_items)


class SiteInactivityMonitor:
    """Maintains a ``table`` of gaps in which a site sent no data for more than ``quiet_hours``.

    Time is split into tumbling windows (slots) of that length. No such gap fits within one slot, so
    the state holds only each site's first and last arrival per slot. A micro-batch checks only
    sites that sent data or have just timed out, and rewrites only those whose gaps changed.
    The clock is the latest ``received_at`` across all lines, never wall-clock time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        quiet_hours: int = 192,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.quiet_hours = quiet_hours
        layout = Layout.by_name(INACTIVITY_GAPS, "site", sort_by="silent_from")
        self.table = KeyedTable(spark, f"{root}/silences", layout, buckets)
        self._slots = KeyedTable(
            spark, f"{root}/arrival_slots", ARRIVAL_SLOTS_LAYOUT, buckets
        )
        self._clock_note = f"{root}/progress/silences_clock"

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. See ``runner.start`` for trigger behavior."""
        epoch_hours = F.unix_date(F.col("received_at").cast("date")) * 24 + F.hour(
            "received_at"
        )
        slots = sales.groupBy(
            "site", F.floor(epoch_hours / self.quiet_hours).alias("slot")
        ).agg(
            F.min("received_at").alias("first_arrival"),
            F.max("received_at").alias("last_arrival"),
        )
        return runner.start(
            slots,
            self._store,
            f"{self.root}/progress/silences",
            "update",
            trigger_interval,
        )

    def _store(self, updated_slots: DataFrame, batch_no: int) -> None:
        (latest_arrival,) = updated_slots.agg(F.max("last_arrival")).first()
        if latest_arrival is None:
            return
        saved_clock = filesystem.read_text_file(self.spark, self._clock_note)
        previous_clock = datetime.fromisoformat(saved_clock) if saved_clock else None
        clock = max(latest_arrival, previous_clock or latest_arrival)

        site_slots = updated_slots.dropna(subset="site")
        self._slots.replace(site_slots, keys=site_slots)
        sites = materialize(
            union_by_name(site_slots, self._overtaken(previous_clock, clock))
            .select("site")
            .distinct()
        )
        self.table.recover()
        current_gaps = materialize(
            self._silences(_read_site_rows(self._slots, sites), clock)
        )
        gap_counts = (
            union_by_name(current_gaps, _read_site_rows(self.table, sites))
            .groupBy(*INACTIVITY_GAPS.names)
            .count()
        )
        changed_sites = materialize(
            gap_counts.filter(F.col("count") == 1).select("site").distinct()
        )
        if not changed_sites.isEmpty():
            self.table.replace(
                current_gaps.join(changed_sites, "site", "semi"), dropped=changed_sites
            )
        # Save the clock last so that a replayed batch covers the same time range.
        filesystem.write_text_file(self.spark, self._clock_note, clock.isoformat())

    def _overtaken(self, previous_clock: datetime | None, clock: datetime) -> DataFrame:
        """Return the slots that timed out since ``previous_clock``, or all slots if it is None."""
        if previous_clock is None:
            return self._slots.read()
        slot_duration = timedelta(hours=self.quiet_hours)
        first_slot, last_slot = (
            (ts - _EPOCH) // slot_duration - 1 for ts in (previous_clock, clock)
        )
        slots = [
            slot
            for slot in self._slots.partition_values()
            if first_slot <= int(slot) <= last_slot
        ]
        is_timed_out = self._deadline("last_arrival").between(
            _timestamp_literal(previous_clock), _timestamp_literal(clock)
        )
        return self._slots.read_partitions(slots).filter(is_timed_out)

    def _silences(self, slots: DataFrame, clock: datetime) -> DataFrame:
        next_arrival = F.lead("first_arrival").over(
            Window.partitionBy("site").orderBy("slot")
        )
        return slots.select(
            "site",
            F.col("last_arrival").alias("silent_from"),
            next_arrival.alias("resumed_at"),
        ).filter(
            F.coalesce("resumed_at", _timestamp_literal(clock))
            > self._deadline("silent_from")
        )

    def _deadline(self, arrival_column: str) -> Column:
        return F.timestamp_add("HOUR", F.lit(self.quiet_hours), arrival_column)


def _timestamp_literal(local_time: datetime) -> Column:
    return F.lit(local_time.isoformat()).cast(TIMESTAMP_NTZ)


def _read_site_rows(table: KeyedTable, sites: DataFrame) -> DataFrame:
    return lookup_join(
        table.read_near(sites), sites, ["site"], "semi", spread_by=table.layout.sort_by
    )
