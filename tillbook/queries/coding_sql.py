"""DuckDB reference SQL for the queries in ``coding``."""

from tillbook.queries.common_sql import WITH_INPUTS, code, journal_sql, total

# DuckDB's edit distance counts bytes, so replace the few multibyte characters in each pair of
# names with uppercase letters and control characters, which do not occur in normalized names.
_NON_ASCII_CHARS = """array_to_string(list_distinct(
  regexp_extract_all(a.plain || b.plain, '[^\\x00-\\x7f]')), '')"""
_SUBSTITUTE_CHARS = """array_to_string(list_transform(
  range(65, 91) || range(14, 32), lambda point: chr(CAST(point AS INTEGER))), '')"""
_EDIT_DISTANCE = f"""
  CASE WHEN strlen(a.plain || b.plain) = length(a.plain || b.plain)
       THEN levenshtein(a.plain, b.plain)
       ELSE levenshtein(translate(a.plain, {_NON_ASCII_CHARS}, {_SUBSTITUTE_CHARS}),
                        translate(b.plain, {_NON_ASCII_CHARS}, {_SUBSTITUTE_CHARS})) END"""
_NORMALIZED_NAME = """trim(regexp_replace(
  translate(item_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
  '[ \\t\\n\\xa0]+', ' ', 'g'), ' ')"""

DEDUPE_MAPPING = f"""
WITH entries AS (
  SELECT 'item' AS map_name, item_name AS lookup_name, row_no, {code("gl_account")} AS code, pwc
  FROM item_map
  UNION ALL
  SELECT 'site', site, row_no, {code("site_id")}, NULL FROM site_map),
winners AS (
  SELECT * FROM entries QUALIFY row_no = min(row_no) OVER (PARTITION BY map_name, lookup_name))
SELECT w.*, count(*) AS row_count,
       bool_or(e.code IS DISTINCT FROM w.code
               OR coalesce(e.pwc = 'x', false) <> coalesce(w.pwc = 'x', false)) AS conflicting
FROM winners w JOIN entries e USING (map_name, lookup_name) GROUP BY ALL"""

REGISTER_UNMAPPED_ITEMS = f"""{WITH_INPUTS}
SELECT row_no, item_name, gl_account, pwc FROM item_map
UNION ALL
SELECT (SELECT coalesce(max(row_no), 0) FROM item_map) + row_number() OVER (ORDER BY item_name),
       item_name, '-', NULL
FROM (SELECT item_name FROM sold EXCEPT SELECT item_name FROM item_map)
WHERE item_name IS NOT NULL"""

REGISTER_UNMAPPED_SITES = f"""{WITH_INPUTS}
SELECT row_no, site, site_id FROM site_map
UNION ALL
SELECT (SELECT coalesce(max(row_no), 0) FROM site_map) + row_number() OVER (ORDER BY site),
       site, '-'
FROM (SELECT site FROM sold EXCEPT SELECT site FROM site_map) WHERE site IS NOT NULL"""

APPLY_MAP_EDITS = f"""{WITH_INPUTS}
SELECT m.row_no, m.item_name,
       CASE WHEN e.edit_kind = 'set' AND m.row_no = i.row_no THEN e.gl_account
            ELSE m.gl_account END AS gl_account,
       CASE WHEN e.edit_kind = 'set' AND m.row_no = i.row_no THEN e.pwc ELSE m.pwc END AS pwc
FROM item_map m
LEFT JOIN items i ON i.item_name = m.item_name
LEFT JOIN last_edits e ON e.item_name = m.item_name
WHERE e.edit_kind IS DISTINCT FROM 'delete'
UNION ALL
SELECT (SELECT coalesce(max(row_no), 0) FROM item_map) + row_number() OVER (ORDER BY item_name),
       item_name, gl_account, pwc
FROM last_edits ANTI JOIN items USING (item_name) WHERE edit_kind = 'set'"""

RECODE_STORED_JOURNAL = f"""{WITH_INPUTS},
stored_lines AS (SELECT * FROM stored_journal WHERE leg = 0)
SELECT site, period, site_id, gl_account,
       {total("amount", "NOT is_new")} AS old_amount, {total("amount", "is_new")} AS new_amount,
       CAST(new_amount - old_amount AS DECIMAL(28, 4)) AS delta
FROM (SELECT *, false AS is_new FROM stored_journal
      UNION ALL SELECT *, true FROM ({journal_sql("stored_lines")}))
GROUP BY site, period, site_id, gl_account HAVING delta <> 0"""

CODE_LINES_AS_OF = f"""{WITH_INPUTS},
in_force AS (
  SELECT l.source_file, l.line_no, l.item_name, l.amount, e.edit_id,
         CASE WHEN e.edit_id IS NULL THEN i.gl_account
              WHEN e.edit_kind = 'set' THEN e.gl_account END AS written,
         CASE WHEN e.edit_id IS NULL THEN i.pwc WHEN e.edit_kind = 'set' THEN e.pwc END AS pwc
  FROM sold l
  LEFT JOIN items i ON i.item_name = l.item_name
  LEFT JOIN edits e ON e.item_name = l.item_name AND e.edited_at <= l.received_at
  QUALIFY row_number() OVER (
    PARTITION BY l.source_file, l.line_no ORDER BY e.edited_at DESC, e.edit_id DESC) = 1)
SELECT source_file, line_no, item_name, amount, {code("written")} AS gl_account, pwc, edit_id
FROM in_force"""

UNCODED_WORKLIST = f"""{WITH_INPUTS},
uncoded AS (
  SELECT 'item' AS map_name, item_name AS lookup_name, row_no, amount, business_date
  FROM valid LEFT JOIN items USING (item_name) WHERE gl_account IS NULL
  UNION ALL
  SELECT 'site', site, row_no, amount, business_date
  FROM valid LEFT JOIN sites USING (site) WHERE site_id IS NULL)
SELECT map_name, lookup_name, count(row_no) > 0 AS in_map, count(*) AS line_count,
       {total("abs(amount)")} AS gross_amount,
       min(business_date) AS first_date, max(business_date) AS last_date,
       row_number() OVER (
         PARTITION BY map_name ORDER BY gross_amount DESC, lookup_name NULLS LAST) AS priority
FROM uncoded GROUP BY map_name, lookup_name"""

SHEET_ACCOUNT_MISMATCHES = f"""{WITH_INPUTS}
SELECT item_name, sheet_account, gl_account, count(*) AS line_count,
       count(DISTINCT site) AS site_count, {total("amount")} AS amount
FROM sold JOIN items USING (item_name)
WHERE {code("sheet_account")} <> gl_account GROUP BY ALL"""

DESCRIPTION_COLLISIONS = f"""
SELECT item_name, substr(item_name, 1, 30) AS description,
       count(*) OVER (PARTITION BY description) AS name_count,
       count(*) AS row_count, {total("amount")} AS amount
FROM stored_journal WHERE item_name IS NOT NULL GROUP BY item_name QUALIFY name_count > 1"""

SUGGEST_ITEM_MATCHES = f"""{WITH_INPUTS},
coded AS (SELECT *, {_NORMALIZED_NAME} AS plain FROM items WHERE gl_account IS NOT NULL),
uncoded AS (
  SELECT item_name, {_NORMALIZED_NAME} AS plain
  FROM (SELECT item_name FROM sold EXCEPT SELECT item_name FROM coded))
SELECT a.item_name, b.item_name AS matched_name, b.gl_account,
       CAST({_EDIT_DISTANCE} AS INTEGER) AS distance
FROM uncoded a JOIN coded b ON length(b.plain) BETWEEN length(a.plain) - 2 AND length(a.plain) + 2
QUALIFY row_number() OVER (PARTITION BY a.item_name ORDER BY distance, b.row_no) = 1
    AND distance <= 2"""

CLUSTER_ITEM_SPELLINGS = f"""{WITH_INPUTS},
spellings AS (
  SELECT item_name, count(amount) AS line_count, {_NORMALIZED_NAME} AS plain
  FROM (SELECT item_name, amount FROM sold UNION ALL SELECT item_name, NULL FROM item_map)
  WHERE item_name IS NOT NULL GROUP BY item_name),
forms AS (SELECT DISTINCT plain FROM spellings),
links AS MATERIALIZED (
  SELECT a.plain, b.plain AS other
  FROM forms a JOIN forms b ON length(b.plain) BETWEEN length(a.plain) - 1 AND length(a.plain) + 1
  WHERE {_EDIT_DISTANCE} <= 1),
reach AS (
  SELECT * FROM links
  UNION
  SELECT r.plain, l.other FROM reach r JOIN links l ON l.plain = r.other)
SELECT item_name, line_count,
       first_value(item_name) OVER (PARTITION BY root ORDER BY line_count DESC, item_name)
         AS cluster_name,
       count(*) OVER (PARTITION BY root) AS cluster_size
FROM spellings JOIN (SELECT plain, min(other) AS root FROM reach GROUP BY plain) USING (plain)"""
