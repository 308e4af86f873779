"""DuckDB reference SQL for the ``deliveries`` queries."""

from tillbook.queries.common_sql import WITH_INPUTS, total

CHECK_SINGLE_SITE = f"""{WITH_INPUTS}
SELECT source_file, count(DISTINCT site) AS site_count, list_sort(list(DISTINCT site)) AS sites
FROM vetted WHERE mixed GROUP BY source_file"""

CHECK_SINGLE_SOURCE = f"""{WITH_INPUTS}
SELECT site, business_date, source_file,
       count(*) OVER (PARTITION BY site, business_date) AS file_count,
       row_number() OVER (
         PARTITION BY site, business_date ORDER BY max(received_at), source_file) AS version,
       max(received_at) AS received_at, count(*) AS line_count, {total("amount")} AS net
FROM vetted WHERE contested GROUP BY site, business_date, source_file"""

FILE_CONTROL_TOTALS = f"""{WITH_INPUTS},
fates AS (
  SELECT l.source_file, l.amount,
         CASE WHEN coalesce(l.amount, 0) = 0 THEN 'empty' WHEN j.site IS NULL THEN 'invalid'
              WHEN j.mixed OR j.contested THEN 'held' ELSE 'posted' END AS fate
  FROM sales_lines l LEFT JOIN vetted j USING (source_file, line_no))
SELECT source_file, count(*) AS lines_read,
       count(*) FILTER (WHERE fate = 'empty') AS empty_lines,
       count(*) FILTER (WHERE fate = 'invalid') AS invalid_lines,
       count(*) FILTER (WHERE fate = 'held') AS held_lines,
       count(*) FILTER (WHERE fate = 'posted') AS posted_lines,
       {total("-amount", "fate = 'posted' AND amount < 0")} AS posted_debit,
       {total("amount", "fate = 'posted' AND amount > 0")} AS posted_credit,
       {total("amount", "fate IN ('invalid', 'held')")} AS unposted_amount
FROM fates GROUP BY source_file"""

FIND_DUPLICATE_FILES = f"""{WITH_INPUTS},
contents AS (
  SELECT source_file, min(received_at) AS arrival, count(*) AS line_count,
         list_sort(list(struct_pack(site, end_date, item_name, amount))) AS lines
  FROM sold GROUP BY source_file)
SELECT source_file,
       first_value(source_file) OVER (PARTITION BY lines ORDER BY arrival, source_file)
         AS original_file,
       count(*) OVER (PARTITION BY lines) AS group_size, line_count
FROM contents QUALIFY group_size > 1"""

GROUP_OVERLAPPING_FILES = f"""{WITH_INPUTS},
shared AS (SELECT DISTINCT site, business_date, source_file FROM vetted WHERE contested),
links AS (
  SELECT DISTINCT a.source_file, b.source_file AS other
  FROM shared a JOIN shared b USING (site, business_date)),
reach AS (
  SELECT * FROM links
  UNION
  SELECT r.source_file, l.other FROM reach r JOIN links l ON l.source_file = r.other),
members AS (SELECT source_file, min(other) AS group_file FROM reach GROUP BY source_file)
SELECT source_file, group_file, file_count, contested_days
FROM members JOIN (
  SELECT group_file, count(DISTINCT source_file) AS file_count,
         count(DISTINCT (site, business_date)) AS contested_days
  FROM members JOIN shared USING (source_file) GROUP BY group_file) USING (group_file)"""

LATE_DELIVERY_REPORT = f"""{WITH_INPUTS}
SELECT site, period, count(*) AS day_count, count(*) FILTER (WHERE days_late > 7) AS late_days,
       count(*) FILTER (WHERE files > 1) AS resent_days,
       CAST(max(days_late) AS INTEGER) AS max_lag_days, avg(days_late) AS mean_lag_days
FROM (
  SELECT site, period, CAST(min(received_at) AS DATE) - business_date AS days_late,
         count(DISTINCT source_file) AS files
  FROM valid GROUP BY site, period, business_date)
GROUP BY site, period"""

MISSING_SITE_DAYS = f"""{WITH_INPUTS},
reported AS (
  SELECT site, business_date FROM valid UNION SELECT site, business_date FROM stored_journal),
calendar AS (
  SELECT site,
         CAST(unnest(generate_series(min(business_date), DATE '2017-12-10', INTERVAL 1 DAY))
              AS DATE) AS business_date
  FROM reported GROUP BY site),
missing AS (
  SELECT *, business_date - CAST(
           row_number() OVER (PARTITION BY site ORDER BY business_date) AS INTEGER) AS run
  FROM calendar ANTI JOIN reported USING (site, business_date))
SELECT site, min(business_date) AS gap_start, max(business_date) AS gap_end,
       CAST(count(*) AS INTEGER) AS missing_days, gap_end = DATE '2017-12-10' AS still_open
FROM missing GROUP BY site, run"""
