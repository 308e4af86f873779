"""DuckDB reference SQL for the ``posting`` queries."""

from tillbook.queries.common_sql import (
    CREDIT,
    DEBIT,
    ROW_POS,
    UPLOAD_COLUMNS,
    WITH_INPUTS,
    round_to_cents,
    journal_sql,
    imbalance_message_sql,
    summary_sql,
    validated_lines_sql,
)


def _csv_field(column: str) -> str:
    return f"""CASE WHEN regexp_matches({column}, '[,"\\r\\n]')
                    THEN '"' || replace({column}, '"', '""') || '"' ELSE coalesce({column}, '') END"""


def _csv_money(amount: str) -> str:
    return f"regexp_replace(CAST({amount} AS VARCHAR), '0?0$', '')"


_WITH_BATCH = f"{WITH_INPUTS}, batch AS ({journal_sql('posted')})"

_WITH_NIGHTS = f"""{WITH_INPUTS},
winning AS (
  SELECT *, CAST(received_at AS DATE) AS batch_date
  FROM ({validated_lines_sql("CAST(received_at AS DATE)")})
  WHERE NOT mixed AND NOT contested
  QUALIFY batch_date = max(batch_date) OVER (PARTITION BY site, business_date)),
store AS (
  SELECT * FROM ({journal_sql("winning")})
  JOIN (SELECT DISTINCT site, business_date, batch_date FROM winning) USING (site, business_date)
  UNION ALL
  SELECT *, NULL FROM stored_journal ANTI JOIN winning USING (site, business_date))"""

POST_SALES = f"""{_WITH_BATCH}
SELECT site, period, {ROW_POS} AS row_pos, {UPLOAD_COLUMNS} FROM batch"""

POST_NIGHTLY_BATCHES = f"{_WITH_NIGHTS} SELECT * FROM store"

RESUME_STOPPED_POSTING = f"""{_WITH_NIGHTS}
SELECT site, period, count(DISTINCT business_date) AS day_count, count(*) AS row_count,
       {DEBIT} AS debit, {CREDIT} AS credit
FROM store GROUP BY site, period HAVING count(batch_date) > 0"""

HOLD_BACK_LINES = f"""{WITH_INPUTS}
SELECT source_file, line_no, site, end_date, item_name, amount, 'invalid_row' AS reason
FROM sold WHERE site IS NULL OR end_date IS NULL
UNION ALL
SELECT source_file, line_no, site, end_date, item_name, amount,
       CASE WHEN mixed THEN 'multiple_sites' ELSE 'multiple_files' END
FROM vetted WHERE mixed OR contested"""

ASSEMBLE_JOURNAL = f"{_WITH_BATCH} SELECT * FROM batch"

STORE_JOURNAL_DAYS = f"""{_WITH_BATCH}
SELECT * FROM batch
UNION ALL
SELECT * FROM stored_journal ANTI JOIN posted USING (site, business_date)"""

STORE_SUMMARY = f"""{_WITH_BATCH}, fresh AS ({summary_sql("batch")})
SELECT * FROM fresh
UNION ALL
SELECT * FROM ({summary_sql("stored_journal")}) ANTI JOIN fresh USING (site, period)"""

STORE_FINDINGS = f"""{_WITH_BATCH}
SELECT 'batch-1' AS batch_id, kind, source_file, line_no, site, business_date, item_name,
       off_by AS amount, message
FROM (
  SELECT 'invalid_row' AS kind, source_file, line_no,
         'Line ' || line_no || ' of ' || source_file || ' has no '
           || CASE WHEN end_date IS NOT NULL THEN 'site' WHEN site IS NOT NULL THEN 'date'
                   ELSE 'site and no date' END AS message
  FROM sold WHERE site IS NULL OR end_date IS NULL
  UNION ALL BY NAME
  SELECT 'multiple_sites' AS kind, source_file,
         'Number of Sites Error: ' || count(DISTINCT site) || ' in ' || source_file || ': '
           || array_to_string(list_sort(list(DISTINCT site)), ', ') AS message
  FROM vetted WHERE mixed GROUP BY source_file
  UNION ALL BY NAME
  SELECT 'multiple_files' AS kind, site, business_date,
         'More than one file found: ' || count(DISTINCT source_file) || ' for ' || site || ' on '
           || CAST(business_date AS VARCHAR) AS message
  FROM vetted WHERE contested GROUP BY site, business_date
  UNION ALL BY NAME
  SELECT 'unbalanced_day' AS kind, site, business_date, {round_to_cents("sum(amount)")} AS off_by,
         {imbalance_message_sql("off_by")} AS message
  FROM posted GROUP BY site, business_date HAVING off_by <> 0
  UNION ALL BY NAME
  SELECT DISTINCT 'unmapped_item' AS kind, item_name,
         'No account for ' || coalesce(item_name, 'unnamed lines') AS message
  FROM batch WHERE gl_account IS NULL
  UNION ALL BY NAME
  SELECT DISTINCT 'unmapped_site' AS kind, site, 'No code for ' || site AS message
  FROM batch WHERE site_id IS NULL)"""

SCAN_JOURNAL_MONTH = """
SELECT * FROM stored_journal WHERE site = 'Online Counter' AND period = '2017-08'"""

EXPORT_UPLOAD_CSV = f"""
SELECT site, period, row_pos,
       concat_ws(',', record, {_csv_field("account")}, accntg_date, journal, ref_1, ref_2,
                 {_csv_field("description")}, {_csv_money("debit")}, {_csv_money("credit")},
                 accrual_or_cash) AS csv_record
FROM (SELECT site, period, {ROW_POS} AS row_pos, {UPLOAD_COLUMNS} FROM stored_journal)
UNION ALL
SELECT DISTINCT site, period, 0,
       'RECORD,ACCOUNT,ACCNTG DATE,JOURNAL,REF 1,REF 2,DESCRIPTION,DEBIT,CREDIT,ACCRUAL OR CASH'
FROM stored_journal"""
