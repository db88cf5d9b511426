"""Helpers for reading file streams and starting checkpointed streaming queries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordlean.sources.lines import is_line_table, get_file_name_root, source_file_name
from wordlean.sources.paths import (
    as_glob,
    is_file,
    require_input,
    require_no_hidden_files,
)
from wordlean.sources.tables import LINES_SCHEMA


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and newly arriving files at ``path`` with an explicit schema."""
    require_input(spark, path)
    pattern = as_glob(spark, path)
    if is_file(spark, path):
        # The file source accepts only directories and globs, so wrap a single file in a glob.
        pattern = re.sub(r"[^/]+$", r"{\g<0>}", pattern)
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(pattern, recursiveFileLookup=file_format == "text")


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``line_id, file_name, line`` from a line table, or from text files with null IDs."""
    if is_line_table(path):
        return read_stream(spark, path, LINES_SCHEMA, files_per_batch)
    require_no_hidden_files(spark, path)
    file_name = source_file_name(get_file_name_root(spark, path)).alias("file_name")
    lines = read_stream(spark, path, "line string", files_per_batch, "text")
    return lines.select(F.lit(None).cast("bigint").alias("line_id"), file_name, "line")


def start_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint stored under ``output``, alongside its results.

    With an ``interval`` such as ``"30 seconds"``, the query keeps running on a processing-time
    trigger. Otherwise it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
