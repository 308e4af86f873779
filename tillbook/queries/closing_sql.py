"""DuckDB reference SQL for the queries in ``closing``."""

from tillbook.queries.common_sql import (
    CREDIT,
    DEBIT,
    WITH_INPUTS,
    round_to_cents,
    journal_sql,
    total,
)


def _stored_bases_sql(group_columns: str) -> str:
    return f"""
    SELECT {group_columns}, {total("amount", "gl_account = '2164'")} AS s, {total("amount", "pwc = 'x'")} AS p
    FROM stored_journal WHERE leg = 0 GROUP BY ALL"""


_BALANCE_COLUMNS = f"""
  {DEBIT} AS debit, {CREDIT} AS credit, {total("amount")} AS balance, count(*) AS row_count"""

MONTH_CLOSE_STATUS = f"""
SELECT site, period, count(*) AS posted_days,
       day(last_day(min(business_date))) - count(*) AS missing_days,
       count(*) FILTER (WHERE off_by <> 0) AS unbalanced_days,
       CAST(sum(blanks) AS BIGINT) AS blank_account_rows,
       missing_days = 0 AND unbalanced_days = 0 AND blank_account_rows = 0 AS ready
FROM (
  SELECT site, strftime(business_date, '%Y-%m') AS period, business_date,
         {round_to_cents("sum(amount)")} AS off_by, count(*) - count(site_id || gl_account) AS blanks
  FROM stored_journal GROUP BY site, business_date)
GROUP BY site, period"""

SUMMARY_TIE_OUT = f"""
SELECT site, period, {DEBIT} AS upload_debit, {CREDIT} AS upload_credit,
       {total("amount", "kind = 'account'")} AS account_total,
       {total("amount", "kind = 'tender'")} AS tender_total,
       {total("amount", "kind = 'omitted'")} AS omitted_total,
       count(*) FILTER (WHERE kind = 'omitted') AS omitted_rows
FROM (
  SELECT *, CASE WHEN site_id IS NOT NULL AND gl_account <> '1099' THEN 'account'
                 WHEN gl_account = '1099' AND item_name IS NOT NULL THEN 'tender'
                 ELSE 'omitted' END AS kind
  FROM stored_journal)
GROUP BY site, period"""

CORRECTION_DELTAS = f"""{WITH_INPUTS}, batch AS ({journal_sql("posted")})
SELECT site, business_date, site_id, gl_account,
       {total("amount", "NOT is_new")} AS stored_amount, {total("amount", "is_new")} AS new_amount,
       CAST(new_amount - stored_amount AS DECIMAL(28, 4)) AS delta
FROM (SELECT *, false AS is_new FROM stored_journal SEMI JOIN batch USING (site, business_date)
      UNION ALL
      SELECT *, true FROM batch SEMI JOIN stored_journal USING (site, business_date))
GROUP BY site, business_date, site_id, gl_account HAVING delta <> 0"""

TRIAL_BALANCE = f"""
SELECT 'site_account' AS level, period, gl_account, site_id, {_BALANCE_COLUMNS}
FROM stored_journal GROUP BY period, gl_account, site_id
UNION ALL
SELECT 'account', period, gl_account, NULL, {_BALANCE_COLUMNS}
FROM stored_journal GROUP BY period, gl_account
UNION ALL
SELECT 'period', period, NULL, NULL, {_BALANCE_COLUMNS} FROM stored_journal GROUP BY period"""

ACCOUNT_ROLL_FORWARD = f"""
SELECT site, gl_account, business_date,
       CAST(closing - credit + debit AS DECIMAL(28, 4)) AS opening, debit, credit, closing
FROM (
  SELECT site, gl_account, business_date, {DEBIT} AS debit, {CREDIT} AS credit,
         CAST(sum(sum(amount)) OVER (PARTITION BY site, gl_account ORDER BY business_date)
              AS DECIMAL(28, 4)) AS closing
  FROM stored_journal WHERE gl_account IS NOT NULL GROUP BY site, gl_account, business_date)"""

PERIOD_VARIANCE = f"""
WITH coded AS (
  SELECT site, gl_account, amount, date_trunc('month', business_date) AS opened
  FROM stored_journal WHERE gl_account IS NOT NULL),
compared AS (
  SELECT site, opened FROM coded INTERSECT SELECT site, opened + INTERVAL 1 MONTH FROM coded)
SELECT site, period, gl_account, this_month AS amount, prior_amount,
       CAST(this_month - prior_amount AS DECIMAL(28, 4)) AS delta,
       CAST(delta AS DOUBLE) / nullif(CAST(abs(prior_amount) AS DOUBLE), 0) AS delta_ratio
FROM (
  SELECT m.site, strftime(m.opened, '%Y-%m') AS period, gl_account,
         {total("amount", "c.opened = m.opened")} AS this_month,
         {total("amount", "c.opened < m.opened")} AS prior_amount
  FROM compared m
  JOIN coded c ON c.site = m.site AND c.opened IN (m.opened, m.opened - INTERVAL 1 MONTH)
  GROUP BY m.site, m.opened, gl_account)"""

TENDER_TOTALS_BY_DAY = f"""
SELECT site, business_date, item_name, count(*) AS row_count, {total("-amount")} AS collected,
       CAST(collected AS DOUBLE)
         / nullif(CAST(sum(collected) OVER (PARTITION BY site, business_date) AS DOUBLE), 0)
         AS share
FROM stored_journal WHERE gl_account = '1099' GROUP BY site, business_date, item_name"""

TOP_ITEMS_BY_ACCOUNT = f"""
SELECT period, gl_account,
       CAST(row_number() OVER (account ORDER BY abs(amount) DESC, item_name) AS INTEGER)
         AS item_rank,
       item_name, amount, site_count,
       CAST(sum(amount) OVER account AS DECIMAL(28, 4)) AS account_total
FROM (
  SELECT period, gl_account, item_name, {total("amount")} AS amount,
         count(DISTINCT site) AS site_count
  FROM stored_journal WHERE gl_account IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL)
WINDOW account AS (PARTITION BY period, gl_account)
QUALIFY item_rank <= 10"""

AUDIT_STORED_ENTRIES = f"""
WITH bases AS ({_stored_bases_sql("site, business_date")}),
expected AS (
  SELECT site, business_date, unnest([1, 2]) AS leg,
         unnest([{round_to_cents("s")}, -{round_to_cents("s")}]) AS amount
  FROM bases WHERE {round_to_cents("s")} <> 0
  UNION ALL
  SELECT site, business_date, unnest([3, 4, 5]),
         unnest([{round_to_cents("p * 0.2")}, {round_to_cents("p * 0.8")}, -{round_to_cents("p * 0.2")} - {round_to_cents("p * 0.8")}])
  FROM bases WHERE {round_to_cents("p")} <> 0),
entries AS (
  SELECT site, business_date, leg, {total("amount")} AS stored_amount
  FROM stored_journal WHERE leg <> 0 GROUP BY ALL)
SELECT site, business_date, leg,
       CASE WHEN stored_amount IS NULL THEN 'missing' WHEN amount IS NULL THEN 'surplus'
            ELSE 'wrong_amount' END AS problem,
       CAST(amount AS DECIMAL(28, 4)) AS expected_amount, stored_amount
FROM expected FULL JOIN entries USING (site, business_date, leg)
WHERE amount IS DISTINCT FROM stored_amount"""

RESTATE_SPLIT_ENTRIES = f"""
WITH restated AS (
  SELECT site, period, unnest([3, 4, 5]) AS leg,
         unnest([{round_to_cents("p * 0.25")}, {round_to_cents("p * 0.75")},
                 -{round_to_cents("p * 0.25")} - {round_to_cents("p * 0.75")}]) AS restated
  FROM ({_stored_bases_sql("site, period, business_date")}) WHERE {round_to_cents("p")} <> 0)
SELECT site, period, leg, ['1201', '2163', '2162'][leg - 2] AS gl_account,
       {total("amount")} AS stored_amount, {total("restated")} AS restated_amount,
       CAST(restated_amount - stored_amount AS DECIMAL(28, 4)) AS delta
FROM (SELECT * FROM restated
      UNION ALL BY NAME
      SELECT site, period, leg, amount FROM stored_journal WHERE leg BETWEEN 3 AND 5)
GROUP BY site, period, leg"""

MONETARY_UNIT_SAMPLE = """
WITH laid_out AS (
  SELECT period, site, business_date, source_file, line_no, item_name, amount,
         CAST(sum(abs(amount)) OVER (
           PARTITION BY period
           ORDER BY site, business_date, source_file NULLS FIRST, line_no NULLS FIRST
           ROWS UNBOUNDED PRECEDING) AS DECIMAL(28, 4)) AS running_total
  FROM stored_journal WHERE leg = 0)
SELECT *, (CAST(floor(running_total) AS BIGINT) + 7500) // 10000
          - (CAST(floor(running_total - abs(amount)) AS BIGINT) + 7500) // 10000 AS hits
FROM laid_out WHERE hits > 0"""
