"""Named queries: each takes a session and a directory of source tables and returns a DataFrame.

Queries that write data take an optional output directory as their third argument, defaulting to a
new one under `spark.checkpoint.dir`. Monetary values are decimals internally and doubles in results.

Each module's companion `<module>_sql.py` defines equivalent DuckDB SQL for the tests.
"""
