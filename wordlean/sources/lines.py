"""Readers and writers for physical lines of UTF-8 text.

A path ending in ``.parquet`` is a line table (``line_id, file_name, line``). Any other path is a
text file, a directory (read recursively) or a glob. Spark writes output as a directory of part
files, so a directory named like a file (``a.csv``, ``a.txt`` or ``file_name=a``) is treated as one
logical file. File names are relative to the input root, so ``mar/a.csv`` and ``apr/a.csv`` remain
distinct.

Spark's CSV reader is deliberately avoided: each line is an independent record, and malformed
quoting must not affect adjacent lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from wordlean.operators.joins import join_lookup
from wordlean.operators.ranking import position_in_partition
from wordlean.session import store
from wordlean.sources.paths import (
    as_glob,
    get_input_root,
    literal,
    require_input,
    require_safe_to_overwrite,
    require_no_hidden_files,
)
from wordlean.sources.tables import LINES_SCHEMA, read_parquet

BYTE_ORDER_MARK = "\ufeff"

_PARTITION_PREFIX = "file_name="
_DEFAULT_PARTITION = f"{_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"
_FILE_PATH_PATTERN = rf"(^|/){_PARTITION_PREFIX}[^/]*$|\.(csv|txt)$"
_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"


def is_line_table(path: str) -> bool:
    """Return whether ``path`` refers to a line table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def _unescape(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def get_file_name_root(spark: SparkSession, path: str) -> str:
    """Return the directory that the input's file names are relative to."""
    root = get_input_root(spark, path)
    return (
        root.rpartition("/")[0]
        if re.search(_FILE_PATH_PATTERN, root)
        else root.rstrip("/")
    )


def source_file_name(root: str) -> Column:
    """Return a column with each row's logical source file name, relative to ``root``."""
    depth = re.sub(_SCHEME_AND_HOST_PATTERN, "", root).count("/")
    root_pattern = rf"{_SCHEME_AND_HOST_PATTERN}(/[^/]+){{{depth}}}/"
    relative_path = _unescape(F.regexp_replace("_metadata.file_path", root_pattern, ""))
    dir_path = F.regexp_extract(relative_path, r"^(.*)/part-[^/]*$", 1)
    parent = F.regexp_replace(dir_path, "[^/]*$", "")
    dir_name = F.substring_index(dir_path, "/", -1)
    partition_value = _unescape(F.substr(dir_name, F.lit(len(_PARTITION_PREFIX) + 1)))
    return (
        F.when(~F.col("_metadata.file_name").startswith("part-"), relative_path)
        .when(dir_name == _DEFAULT_PARTITION, parent)
        .when(dir_name.startswith(_PARTITION_PREFIX), F.concat(parent, partition_value))
        .when(dir_name.rlike(_FILE_PATH_PATTERN), dir_path)
        .otherwise(relative_path)
    )


def _read_text(
    spark: SparkSession, path: str, root: str, *extra_cols: Column
) -> DataFrame:
    require_input(spark, path)
    require_no_hidden_files(spark, path)
    root = get_file_name_root(spark, root)
    if not f"{get_input_root(spark, path)}/".startswith(f"{root}/"):
        raise ValueError(f"{path} does not lie below {root}")
    raw_lines = spark.read.text(as_glob(spark, path), recursiveFileLookup=True)
    file_name = source_file_name(root).alias("file_name")
    return raw_lines.select(file_name, F.col("value").alias("line"), *extra_cols)


def read_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Read one ``file_name, line`` row per physical line. Raise if the path is missing.

    Text file names are relative to ``root``, which defaults to the input's root directory.
    """
    if is_line_table(path):
        return read_parquet(spark, path, LINES_SCHEMA).drop("line_id")
    return _read_text(spark, path, root or path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as in ``read_lines``, with a ``line_id`` that orders them within each file.

    For text files, ``line_id`` is the 1-based line number. It is derived from per-split line
    counts, so large files are numbered in parallel without shuffling the lines. The scan is
    materialized first because a second scan might produce different input splits.
    """
    if is_line_table(path):
        return read_parquet(spark, path, LINES_SCHEMA)
    split_keys = ["file_path", "file_block_start"]
    lines = _read_text(
        spark, path, path, *[F.col(f"_metadata.{field}") for field in split_keys]
    )
    lines = store(lines.withColumn("serial", F.monotonically_increasing_id()))
    window = Window.partitionBy("file_name").orderBy(*split_keys)
    offsets = (
        lines.groupBy("file_name", *split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(window) - F.col("last_serial")).alias("shift"),
        )
    )
    return join_lookup(lines, offsets, split_keys).select(
        (F.col("serial") + F.col("shift")).alias("line_id"), "file_name", "line"
    )


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite directory ``path`` with the ``line`` column as text and return the written lines.

    Readers strip a leading U+FEFF as a byte order mark (BOM). If a part file's first line starts
    with that character, an extra BOM is prepended so that the line round-trips unchanged.
    """
    require_safe_to_overwrite(lines.sparkSession, path)
    line = F.col("line")
    needs_bom = (position_in_partition() == 0) & line.startswith(BYTE_ORDER_MARK)
    escaped_line = F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    lines.select(escaped_line).write.mode("overwrite").option(
        "maxRecordsPerFile", 0
    ).text(path)
    return lines.sparkSession.read.schema("line string").text(literal(path))


def _per_file_writer(lines: DataFrame) -> DataFrameWriter:
    writer = lines.select("file_name", "line").write.partitionBy("file_name")
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_lines_per_file(lines: DataFrame, path: str) -> None:
    """Write lines as text, partitioned by ``file_name`` under ``path/file_name=<name>/``.

    Dynamic partition overwrite replaces only the partitions present in ``lines``.
    """
    _per_file_writer(lines).text(path)


def write_empty_files(file_names: DataFrame, path: str) -> None:
    """Write an empty file for each ``file_name``, using the ``write_lines_per_file`` layout."""
    # For a null row, the text writer emits a blank line but the CSV writer emits nothing.
    _per_file_writer(file_names.withColumn("line", F.lit(None).cast("string"))).csv(
        path
    )
