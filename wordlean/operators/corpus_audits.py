"""Profiling, CSV-to-TXT conversion and format parity checks for cleaned datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.text import words
from wordlean.operators.joins import LookupTable
from wordlean.operators.records import (
    dialect,
    is_blank,
    is_header,
    parse_mixed_records,
    extract_record_text,
    split_label_and_text,
)
from wordlean.operators.tokens import explode_words

_LINE_TYPES = ("blank", "headers", "comma", "space", "rejected")


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's size, line counts by type, and the number of words in its records."""
    line = F.col("line")
    fallback_type = (
        F.when(is_blank(line), "blank")
        .when(is_header(line), "headers")
        .otherwise("rejected")
    )
    text = F.when(F.col("kind").isin("comma", "space"), extract_record_text(line))
    return (
        lines.withColumn("kind", F.coalesce(dialect(line), fallback_type))
        .withColumn("text", text)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.octet_length(line) + 1).alias("n_bytes"),
            *[
                F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
                for kind in _LINE_TYPES
            ],
            F.sum(F.size(words("text"))).alias("n_words"),
        )
    )


def _list_dataset_files(lines: DataFrame) -> DataFrame:
    """List each ``.csv`` or ``.txt`` file with its ``stem`` and format (``form``).

    ``has_twin`` is true if the dataset exists in both formats.
    """
    name = F.col("file_name")
    return (
        lines.where(name.endswith(".csv") | name.endswith(".txt"))
        .select("file_name")
        .distinct()
        .groupBy(F.left(name, F.length(name) - 4).alias("stem"))
        .agg(F.collect_list(F.right(name, F.lit(3))).alias("forms"))
        .select(
            "stem",
            (F.size("forms") == 2).alias("has_twin"),
            F.explode("forms").alias("form"),
        )
        .withColumn("file_name", F.concat_ws(".", "stem", "form"))
    )


def csv_to_txt(lines: DataFrame) -> DataFrame:
    """Convert CSV-only datasets to ``file_name, line`` rows in TXT format.

    Records without text are dropped, since a label-only line would not be parsed when read back.
    """
    csv_only_files = _list_dataset_files(lines).where(
        (F.col("form") == "csv") & ~F.col("has_twin")
    )
    csv_lines = LookupTable.of(csv_only_files.select("file_name", "stem")).join(
        lines, ["file_name"]
    )
    return (
        parse_mixed_records(csv_lines)
        .where(F.col("text") != "")
        .select(
            F.concat("stem", F.lit(".txt")).alias("file_name"),
            F.concat_ws(" ", "sentiment", "text").alias("line"),
        )
    )


def check_parity(lines: DataFrame) -> DataFrame:
    """Check whether CSV and TXT word counts match for each dataset that exists in both formats."""
    paired_files = LookupTable.of(_list_dataset_files(lines).where("has_twin"))
    counts = (
        explode_words(split_label_and_text(paired_files.join(lines, ["file_name"])))
        .groupBy("stem", "sentiment", "word")
        .agg(*[F.count_if(F.col("form") == fmt).alias(fmt) for fmt in ("csv", "txt")])
        .select("stem", "csv", "txt")
    )
    zero_counts = paired_files.entries.select(
        "stem", F.lit(0).alias("csv"), F.lit(0).alias("txt")
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("stem")
        .agg(
            F.sum("csv").alias("csv_words"),
            F.sum("txt").alias("txt_words"),
            F.count_if(F.col("csv") != F.col("txt")).alias("n_differing"),
        )
        .withColumn("is_equal", F.col("n_differing") == 0)
    )
