"""DuckDB reference SQL for the ``files`` queries that do not require file parsing."""

DISCOVER_SALES_FILES = """
SELECT file_path, octet_length(file_bytes) AS size_bytes
FROM drop_files
WHERE ends_with(file_path, '-2017.xlsx') AND NOT contains(file_path, '/')
  AND NOT contains(file_path, 'Sales Entry') AND NOT starts_with(file_path, '~$')"""
