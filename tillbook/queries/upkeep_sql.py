"""DuckDB reference SQL for the ``upkeep`` queries that do not require file parsing."""

from tillbook.queries.common_sql import (
    CREDIT,
    DEBIT,
    UPLOAD_COLUMNS,
    WITH_INPUTS,
    journal_sql,
    total,
    validated_lines_sql,
)


def _journal_as_of_sql(as_of: str) -> str:
    """Return SQL for the journal after posting nightly batches through ``as_of``, oldest first."""
    return f"""
    WITH winning AS (
      SELECT *, CAST(received_at AS DATE) AS batch_date
      FROM ({validated_lines_sql("CAST(received_at AS DATE)")})
      WHERE NOT mixed AND NOT contested AND batch_date <= DATE '{as_of}'
      QUALIFY batch_date = max(batch_date) OVER (PARTITION BY site, business_date))
    SELECT * FROM ({journal_sql("winning", "batch_date")})
    UNION ALL
    SELECT *, NULL FROM stored_journal ANTI JOIN winning USING (site, business_date)"""


ROLL_BACK_BATCHES = f"""{WITH_INPUTS},
postable AS (
  SELECT *, CAST(received_at AS DATE) AS batch_date,
         batch_date BETWEEN DATE '2017-10-02' AND DATE '2017-10-15' AS withdrawn
  FROM ({validated_lines_sql("CAST(received_at AS DATE)")})
  WHERE NOT mixed AND NOT contested),
winning AS (
  SELECT * FROM postable WHERE NOT withdrawn
  QUALIFY batch_date = max(batch_date) OVER (PARTITION BY site, business_date)),
store AS (
  SELECT * FROM ({journal_sql("winning")})
  JOIN (SELECT DISTINCT site, business_date, batch_date FROM winning) USING (site, business_date)
  UNION ALL
  SELECT *, NULL FROM stored_journal ANTI JOIN winning USING (site, business_date))
SELECT site, business_date,
       CASE WHEN max(batch_date) > DATE '2017-10-15' THEN 'superseded'
            WHEN count(leg) > 0 THEN 'restored' ELSE 'removed' END AS outcome,
       max(batch_date) AS batch_date, count(leg) AS row_count, {DEBIT} AS debit, {CREDIT} AS credit
FROM (SELECT DISTINCT site, business_date FROM postable WHERE withdrawn)
LEFT JOIN store USING (site, business_date)
GROUP BY site, business_date"""

KEEP_DAY_HISTORY = f"""{WITH_INPUTS},
postable AS (
  SELECT *, CAST(received_at AS DATE) AS batch_date
  FROM ({validated_lines_sql("CAST(received_at AS DATE)")})
  WHERE NOT mixed AND NOT contested),
versions AS (
  SELECT site, business_date, batch_date, count(*) AS row_count, {DEBIT} AS debit,
         {CREDIT} AS credit
  FROM (SELECT * FROM ({journal_sql("postable", "batch_date")})
        UNION ALL SELECT *, NULL FROM stored_journal)
  GROUP BY ALL)
SELECT site, business_date, row_number() OVER in_order AS version, batch_date,
       lead(batch_date) OVER in_order AS superseded_on, superseded_on IS NULL AS in_force,
       row_count, debit, credit
FROM versions
WINDOW in_order AS (PARTITION BY site, business_date ORDER BY batch_date NULLS FIRST)"""

SCAN_JOURNAL_AS_OF = f"{WITH_INPUTS} SELECT * FROM ({_journal_as_of_sql('2017-10-31')})"

AMEND_CLOSED_MONTHS = f"""{WITH_INPUTS},
closed AS ({_journal_as_of_sql("2017-10-31")}),
corrected AS ({_journal_as_of_sql("infinity")}),
gaps AS (
  SELECT site, period, business_date, leg, site_id, gl_account, item_name, sum(amount) AS amount
  FROM (SELECT * FROM corrected WHERE period IN (SELECT period FROM closed)
        UNION ALL SELECT * REPLACE (-amount AS amount) FROM closed)
  GROUP BY ALL)
SELECT * REPLACE (nullif(description, '') AS description)
FROM (
  SELECT site, period,
         row_number() OVER (
           PARTITION BY site, period
           ORDER BY business_date, leg, site_id NULLS FIRST, gl_account NULLS FIRST,
                    item_name NULLS FIRST) AS row_pos,
         {UPLOAD_COLUMNS}
  FROM gaps WHERE amount <> 0)"""

PREVIEW_ROLLBACK = f"""
WITH trail AS (
  SELECT *, coalesce(batch_date BETWEEN DATE '2017-10-02' AND DATE '2017-10-15', false) AS goes
  FROM ({KEEP_DAY_HISTORY})),
before AS (
  SELECT * FROM trail QUALIFY in_force AND bool_or(goes) OVER (PARTITION BY site, business_date)),
after AS (
  SELECT * FROM trail WHERE NOT goes
  QUALIFY version = max(version) OVER (PARTITION BY site, business_date))
SELECT site, business_date,
       CASE WHEN NOT before.goes THEN 'superseded' WHEN after.version IS NULL THEN 'removed'
            ELSE 'restored' END AS outcome,
       after.batch_date, coalesce(after.row_count, 0) - before.row_count AS row_change,
       CAST(coalesce(after.debit, 0) - before.debit AS DECIMAL(28, 4)) AS debit_change,
       CAST(coalesce(after.credit, 0) - before.credit AS DECIMAL(28, 4)) AS credit_change
FROM before LEFT JOIN after USING (site, business_date)"""

TIE_OUT_BATCHES = f"""{WITH_INPUTS},
fates AS (
  SELECT source_file, line_no, CAST(received_at AS DATE) AS night,
         night = max(night) OVER (PARTITION BY site, business_date) AS is_last
  FROM ({validated_lines_sql("CAST(received_at AS DATE)")})
  WHERE NOT mixed AND NOT contested)
SELECT 'nightly-' || CAST(received_at AS DATE) AS batch_id, count(*) AS read_lines,
       count(*) FILTER (is_last) AS posted_lines, count(*) FILTER (NOT is_last) AS superseded_lines,
       count(*) FILTER (is_last IS NULL) AS held_lines,
       {CREDIT} AS read_credit, {total("amount", "amount > 0 AND is_last")} AS posted_credit,
       {total("amount", "amount > 0 AND NOT is_last")} AS superseded_credit,
       {total("amount", "amount > 0 AND is_last IS NULL")} AS held_credit, true AS ties_out
FROM sold LEFT JOIN fates USING (source_file, line_no) GROUP BY batch_id"""
