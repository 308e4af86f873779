"""DuckDB reference SQL for the exact (non-approximate) queries in ``balancing``."""

from tillbook.queries.common_sql import CREDIT, WITH_INPUTS, round_to_cents

EXPLAIN_IMBALANCES = f"""{WITH_INPUTS},
lines AS (
  SELECT *, count(*) OVER (PARTITION BY site, business_date, item_name, amount) > 1 AS has_twin
  FROM valid JOIN imbalances USING (site, business_date))
SELECT source_file, line_no, hint, site, business_date, item_name, amount, off_by, has_twin
FROM (SELECT *, 'extra_line' AS hint FROM lines WHERE {round_to_cents("net - amount")} = 0
      UNION ALL
      SELECT *, 'wrong_sign' FROM lines WHERE {round_to_cents("net - amount - amount")} = 0)"""

MATCH_OFFSETTING_DAYS = f"""{WITH_INPUTS}
SELECT a.site, a.business_date AS first_date, b.business_date AS second_date, a.off_by AS amount,
       month(a.business_date) <> month(b.business_date) AS crosses_period
FROM imbalances a JOIN imbalances b
  ON a.site = b.site AND a.off_by = -b.off_by
 AND b.business_date - a.business_date BETWEEN 1 AND 7"""

UNBALANCED_STREAKS = f"""{WITH_INPUTS},
starts AS (
  SELECT site, business_date AS first_date FROM imbalances a
  WHERE NOT EXISTS (
    SELECT 1 FROM imbalances b WHERE b.site = a.site AND b.business_date = a.business_date - 1))
SELECT d.site, first_date, max(business_date) AS last_date, count(*) AS day_count,
       CAST(sum(off_by) AS DECIMAL(28, 2)) AS amount,
       CAST(sum(sum(off_by)) OVER (PARTITION BY d.site ORDER BY first_date) AS DECIMAL(28, 2))
         AS cumulative_amount
FROM imbalances d ASOF JOIN starts s ON s.site = d.site AND d.business_date >= s.first_date
GROUP BY d.site, first_date"""

FLAG_UNUSUAL_DAYS = f"""{WITH_INPUTS},
days AS (
  SELECT site, business_date, dayofweek(business_date) AS weekday, {CREDIT} AS takings
  FROM valid GROUP BY site, business_date),
centred AS (
  SELECT *, count(*) OVER peers AS peer_count, quantile_disc(takings, 0.5) OVER peers AS usual
  FROM days WINDOW peers AS (PARTITION BY site, weekday))
SELECT site, business_date, takings, usual,
       CAST(quantile_disc(abs(takings - usual), 0.5) OVER (PARTITION BY site, weekday)
            AS DECIMAL(28, 4)) AS spread,
       CAST(takings - usual AS DOUBLE) / nullif(CAST(spread AS DOUBLE), 0) AS score
FROM centred QUALIFY peer_count >= 5 AND spread > 0 AND abs(takings - usual) > 6 * spread"""
