"""Named queries over a folder of Parquet tables.

Every public function in the query modules takes ``(spark, folder)`` and returns a DataFrame.
Queries that run a write job send its output to a new folder under ``spark.checkpoint.dir``.
Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used in tests.
"""
