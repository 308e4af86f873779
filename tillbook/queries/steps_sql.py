"""DuckDB reference SQL for the ``steps`` queries."""

from tillbook.queries.common_sql import (
    ACCOUNT,
    ROW_POS,
    UPLOAD_COLUMNS,
    WITH_INPUTS,
    round_to_cents,
    journal_sql,
    imbalance_message_sql,
    summary_sql,
)

_LINE_COLUMNS = "source_file, line_no, site, end_date, item_name, amount"
_JOURNAL_KEY = "site, business_date, leg, source_file, line_no"
_ENTRY_COLUMNS = "site, business_date, site_id, leg, gl_account, item_name, amount"
_PERIOD_LABEL_COLUMNS = """
  'Sales Entry - ' || site || ' - ' || strftime(business_date, '%B %Y') AS title,
  CAST(day(business_date) AS INTEGER) AS day_of_month"""
_WITH_JOURNAL = f"{WITH_INPUTS}, journal AS ({journal_sql('valid')})"

PROJECT_SALES = f"SELECT {_LINE_COLUMNS} FROM sales_lines"

DROP_EMPTY_AMOUNTS = (
    f"SELECT {_LINE_COLUMNS} FROM sales_lines WHERE coalesce(amount, 0) <> 0"
)

ASSIGN_BUSINESS_DATE = f"""{WITH_INPUTS}
SELECT {_LINE_COLUMNS}, CAST(end_date AS DATE) AS business_date, strftime(end_date, '%Y-%m') AS period
FROM sold"""

LOOKUP_ITEM_CODES = f"""{WITH_INPUTS}
SELECT {_LINE_COLUMNS}, gl_account, pwc FROM sold LEFT JOIN items USING (item_name)"""

LOOKUP_SITE_IDS = f"{WITH_INPUTS} SELECT {_LINE_COLUMNS}, site_id FROM sold LEFT JOIN sites USING (site)"

FIND_UNMAPPED_ITEMS = f"""{WITH_INPUTS}
SELECT DISTINCT item_name, '-' AS placeholder
FROM sold LEFT JOIN items USING (item_name) WHERE gl_account IS NULL"""

FIND_UNMAPPED_SITES = f"""{WITH_INPUTS}
SELECT DISTINCT site, '-' AS placeholder
FROM sold LEFT JOIN sites USING (site) WHERE site IS NOT NULL AND site_id IS NULL"""

LIST_SITE_DAYS = f"""{WITH_INPUTS}
SELECT DISTINCT site, business_date, site_id FROM valid LEFT JOIN sites USING (site)"""

PERIOD_LABELS = f"{WITH_INPUTS} SELECT DISTINCT site, business_date, {_PERIOD_LABEL_COLUMNS} FROM valid"

DAILY_TOTALS = f"""{_WITH_JOURNAL}
SELECT site, business_date, site_id, {_PERIOD_LABEL_COLUMNS}, count(*) AS line_count,
       CAST(sum(amount) AS DECIMAL(28, 4)) AS net,
       CAST(sum(amount) FILTER (WHERE gl_account = '2164') AS DECIMAL(28, 4)) AS offset_base,
       CAST(sum(amount) FILTER (WHERE pwc = 'x') AS DECIMAL(28, 4)) AS split_base
FROM journal WHERE leg = 0 GROUP BY site, business_date, site_id"""

OFFSET_ENTRIES = (
    f"{_WITH_JOURNAL} SELECT {_ENTRY_COLUMNS} FROM journal WHERE leg IN (1, 2)"
)

SPLIT_ENTRIES = (
    f"{_WITH_JOURNAL} SELECT {_ENTRY_COLUMNS} FROM journal WHERE leg IN (3, 4, 5)"
)

BUILD_JOURNAL = f"{_WITH_JOURNAL} SELECT * FROM journal"

RECONCILE_DAYS = f"""{WITH_INPUTS}
SELECT site, business_date, off_by AS amount, {imbalance_message_sql("off_by")} AS message
FROM imbalances"""

FINDING_MESSAGE = f"""
SELECT site, business_date, {imbalance_message_sql(round_to_cents("sum(amount)"))} AS message
FROM stored_journal GROUP BY site, business_date HAVING {round_to_cents("sum(amount)")} <> 0"""

ACCOUNT_SUMMARY = summary_sql("stored_journal")

TOTALS_BY_ACCOUNT = (
    f"SELECT site, period, label, amount FROM ({ACCOUNT_SUMMARY}) WHERE section = 1"
)

TOTALS_BY_ITEM = (
    f"SELECT site, period, label, amount FROM ({ACCOUNT_SUMMARY}) WHERE section = 2"
)

ORDER_SUMMARY = (
    f"{_WITH_JOURNAL} {summary_sql('journal')} ORDER BY site, period, row_pos"
)

ORDER_JOURNAL = f"SELECT *, {ROW_POS} AS row_pos FROM stored_journal"

FORMAT_UPLOAD_ROWS = f"SELECT {_JOURNAL_KEY}, {UPLOAD_COLUMNS} FROM stored_journal"

ACCOUNT_STRING = (
    f"SELECT DISTINCT site_id, gl_account, {ACCOUNT} AS account FROM stored_journal"
)

ACCOUNTING_DATE = (
    f"SELECT DISTINCT site, business_date, accntg_date FROM ({FORMAT_UPLOAD_ROWS})"
)

LINE_DESCRIPTION = """
SELECT DISTINCT item_name, substr(item_name, 1, 30) AS description FROM stored_journal"""

DEBIT_CREDIT = f"""
SELECT {_JOURNAL_KEY}, amount, debit, credit
FROM (SELECT *, {UPLOAD_COLUMNS} FROM stored_journal)"""
