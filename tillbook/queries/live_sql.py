"""DuckDB reference SQL for the final output tables of the ``live`` queries."""

from tillbook.queries.common_sql import (
    CREDIT,
    DEBIT,
    WITH_INPUTS,
    round_to_cents,
    journal_sql,
)

STREAM_POST_LATEST_DAYS = f"""{WITH_INPUTS},
newest AS (
  SELECT * FROM valid
  QUALIFY rank() OVER (
    PARTITION BY site, business_date ORDER BY received_at DESC, source_file DESC) = 1)
SELECT * FROM ({journal_sql("newest")})"""

STREAM_DAY_BALANCES = f"""{WITH_INPUTS}
SELECT site, business_date, count(*) AS line_count, {DEBIT} AS debit, {CREDIT} AS credit,
       {round_to_cents("sum(amount)")} AS off_by, off_by = 0 AS balanced,
       max(received_at) AS last_received_at
FROM valid GROUP BY site, business_date"""

STREAM_NEW_ITEM_ALERTS = f"""{WITH_INPUTS}
SELECT item_name, min(received_at) AS first_received_at,
       first(source_file ORDER BY received_at, source_file) AS first_file, count(*) AS line_count
FROM sold ANTI JOIN items USING (item_name) WHERE item_name IS NOT NULL GROUP BY item_name"""

STREAM_SILENT_SITES = """
SELECT site, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY site ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT site, received_at FROM sales_lines WHERE site IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM sales_lines))
        > received_at + INTERVAL 192 HOUR"""

STREAM_MAP_EDITS = f"""{WITH_INPUTS}
SELECT item_name, gl_account, pwc, edit_id FROM last_edits WHERE edit_kind = 'set'
UNION ALL
SELECT item_name, gl_account, pwc, NULL
FROM item_map SEMI JOIN items USING (row_no) ANTI JOIN last_edits USING (item_name)"""
