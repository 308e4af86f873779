"""Shared DuckDB SQL fragments for the reference implementations of the queries.

The reference SQL favors readability over performance and shares no logic with the Spark code.
"""


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds a decimal half-even to cents without casting to double."""
    return (
        f"CAST(CASE WHEN abs(({amount}) * 100) % 1 = 0.5 THEN round(({amount}) * 0.5, 2) * 2 "
        f"ELSE round({amount}, 2) END AS DECIMAL(28, 2))"
    )


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums the amounts matching ``condition``, defaulting to 0."""
    return (
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS DECIMAL(28, 4))"
    )


def code(column: str) -> str:
    """Return SQL that normalizes a placeholder or blank code to null."""
    return f"CASE WHEN {column} <> '-' AND replace({column}, ' ', '') <> '' THEN {column} END"


def imbalance_message_sql(amount: str) -> str:
    return f"strftime(business_date, '%-m-%-d-%y') || ' - off by $' || CAST({amount} AS VARCHAR)"


def validated_lines_sql(batch_key: str = "1") -> str:
    """Return SQL that adds per-batch validation flags to the valid lines.

    ``mixed`` flags files with multiple sites; ``contested`` flags site-days with multiple files.
    """
    return f"""
    SELECT *,
           count(DISTINCT site) OVER (PARTITION BY {batch_key}, source_file) > 1 AS mixed,
           count(DISTINCT source_file) OVER (PARTITION BY {batch_key}, site, business_date) > 1
             AS contested
    FROM valid"""


def journal_sql(lines_table: str, *group_columns: str) -> str:
    """Return SQL that builds a journal from valid lines, per site-day and ``group_columns``."""
    extra_columns = "".join(f", {column}" for column in group_columns)
    return f"""
    WITH coded AS (
      SELECT l.site, l.period, l.business_date, 0 AS leg, l.source_file, l.line_no, s.site_id,
             i.gl_account, l.item_name, i.pwc, l.amount{extra_columns}
      FROM {lines_table} l
      LEFT JOIN items i ON i.item_name = l.item_name
      LEFT JOIN sites s ON s.site = l.site),
    sums AS (
      SELECT site, period, business_date, site_id{extra_columns},
             {total("amount", "gl_account = '2164'")} AS s, {total("amount", "pwc = 'x'")} AS p
      FROM coded GROUP BY ALL),
    legs AS (
      SELECT *, 1 AS leg, '2164' AS gl_account, 'GSR B1G1 Sold' AS item_name,
             {round_to_cents("s")} AS amount FROM sums
      UNION ALL SELECT *, 2, '2165', 'GSR B1G1 Sold Dscnt', -{round_to_cents("s")} FROM sums
      UNION ALL SELECT *, 3, '1201', 'Accounts Receivable', {round_to_cents("p * 0.2")} FROM sums
      UNION ALL SELECT *, 4, '2163', 'GSR PC - Discount', {round_to_cents("p * 0.8")} FROM sums
      UNION ALL SELECT *, 5, '2162', 'GSR PC - Dscnt',
                       -{round_to_cents("p * 0.2")} - {round_to_cents("p * 0.8")} FROM sums)
    SELECT * FROM coded
    UNION ALL
    SELECT site, period, business_date, leg, NULL, NULL, site_id, gl_account, item_name, NULL,
           CAST(amount AS DECIMAL(18, 4)){extra_columns}
    FROM legs WHERE {round_to_cents("CASE WHEN leg <= 2 THEN s ELSE p END")} <> 0"""


def summary_sql(journal_table: str) -> str:
    """Return SQL for the account summary of a journal table."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY site, period ORDER BY section, label) AS row_pos
    FROM (
      SELECT site, period, 1 AS section, {ACCOUNT} AS label, {total("amount")} AS amount
      FROM {journal_table} WHERE gl_account <> '1099' AND site_id IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT site, period, 2, item_name, {total("amount")}
      FROM {journal_table} WHERE gl_account = '1099' AND item_name IS NOT NULL GROUP BY ALL)"""


ACCOUNT = "site_id || '-' || gl_account || '.000'"
DEBIT = total("-amount", "amount < 0")
CREDIT = total("amount", "amount > 0")

ROW_POS = """row_number() OVER (
  PARTITION BY site, period
  ORDER BY business_date, leg, source_file NULLS FIRST, line_no NULLS FIRST)"""

UPLOAD_COLUMNS = f"""
  'GLT' AS record, {ACCOUNT} AS account, strftime(business_date, '%-m/%-d/%y') AS accntg_date,
  10 AS journal, '' AS ref_1, '' AS ref_2, substr(item_name, 1, 30) AS description,
  CAST(greatest(-amount, 0) AS DECIMAL(18, 4)) AS debit,
  CAST(greatest(amount, 0) AS DECIMAL(18, 4)) AS credit, 1 AS accrual_or_cash"""

# WITH clause defining the input CTEs shared by most statements.
WITH_INPUTS = f"""
WITH RECURSIVE
sold AS (SELECT * FROM sales_lines WHERE amount <> 0),
valid AS (
  SELECT *, CAST(end_date AS DATE) AS business_date, strftime(end_date, '%Y-%m') AS period
  FROM sold WHERE site IS NOT NULL AND end_date IS NOT NULL),
items AS (
  SELECT item_name, row_no, {code("gl_account")} AS gl_account, pwc
  FROM item_map WHERE item_name IS NOT NULL
  QUALIFY row_no = min(row_no) OVER (PARTITION BY item_name)),
sites AS (
  SELECT site, row_no, {code("site_id")} AS site_id
  FROM site_map WHERE site IS NOT NULL
  QUALIFY row_no = min(row_no) OVER (PARTITION BY site)),
vetted AS ({validated_lines_sql()}),
posted AS (SELECT * FROM vetted WHERE NOT mixed AND NOT contested),
imbalances AS (
  SELECT site, business_date, sum(amount) AS net, {round_to_cents("sum(amount)")} AS off_by
  FROM valid GROUP BY site, business_date HAVING off_by <> 0),
edits AS (
  SELECT DISTINCT * FROM map_edits WHERE item_name IS NOT NULL AND edit_kind IN ('set', 'delete')),
last_edits AS (
  SELECT * FROM edits
  QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY edited_at DESC, edit_id DESC) = 1)"""
