"""Every job and report by name, as a function of a session and a folder of tables.

The folder is a ``tillbook.sources.dataset.Dataset`` and is never changed: a job that writes does so
into a new ledger in the shared scratch folder, and the query returns what it wrote. Each module has
a ``_sql`` twin that states the same results in DuckDB SQL, which the tests compare them with.
"""
