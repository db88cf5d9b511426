"""Clean raw exports as they arrive. Spark's file sink appends every batch exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordlean.operators.cleaning import clean_lines
from wordlean.sources.tables import LINES_SCHEMA, read_parquet
from wordlean.streaming.runner import start_query


def table_path(output: str) -> str:
    """Return the line table path under ``output``, readable by batch and streaming count jobs."""
    return f"{output}/lines.parquet"


def start(lines: DataFrame, output: str, interval: str | None = None) -> StreamingQuery:
    """Start a query that cleans raw lines and appends them to the table under ``output``."""
    writer = (
        clean_lines(lines)
        .writeStream.format("parquet")
        .option("path", table_path(output))
    )
    return start_query(writer, output, interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the cleaned ``line_id, file_name, line`` rows from all committed batches."""
    return read_parquet(spark, table_path(output), LINES_SCHEMA)
