"""Compute, sort, validate and merge word counts with the schema ``sentiment, word, n``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.csv_fields import parse_integer, quote, split_fields, unquote
from wordlean.functions.labels import label_sort_key
from wordlean.functions.stop_words import STOP_WORDS
from wordlean.functions.text import normalize_key
from wordlean.operators.evaluation import with_columns_no_pushdown
from wordlean.operators.ranking import add_global_row_number, top_k
from wordlean.operators.tokens import explode_words

DEFAULT_TOP_N = 20


def count_words(
    records: DataFrame,
    keys: Sequence[str] = ("sentiment",),
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Count the occurrences ``n`` of each word in ``text``, grouped by ``keys``.

    With map-side aggregation, even a frequent word shuffles only one row per task.
    """
    occurrences = explode_words(records, stop_words=stop_words)
    return occurrences.groupBy(*keys, "word").agg(F.count("*").alias("n"))


def order_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sort by ``keys``, sentiment (positive first, then by name), descending count and word."""
    # Project the sort key so it is computed once per row rather than once per comparison.
    with_sort_key = counts.withColumn("place", label_sort_key("sentiment"))
    return with_sort_key.orderBy(*keys, "place", "sentiment", F.desc("n"), "word").drop(
        "place"
    )


def sort_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sort with ``order_counts`` and add a global, 1-based ``row_no``."""
    return add_global_row_number(order_counts(counts, keys), "row_no")


def preview_counts(counts: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the first ``k`` rows of the ordered frequency table without a full sort."""
    return order_counts(counts).limit(k)


def top_words(
    counts: DataFrame, keys: Sequence[str] = ("sentiment",), k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``k`` words by count per group, with ``word_rank``. Break ties by word."""
    return top_k(counts, keys, [F.desc("n"), "word"], k, "word_rank")


def format_count_line(label_column: str = "sentiment") -> Column:
    """Format a count row as a ``label,word,count`` CSV line, quoting fields where needed."""
    return F.concat_ws(",", quote(F.col(label_column)), quote(F.col("word")), "n")


def validate_counts(lines: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each line of a count file, and ``sentiment, word, n`` if it is ``ok``.

    The outcome is ``field_count`` if the line is not three well-formed CSV fields, or
    ``bad_count`` if the third field is not a 64-bit integer.
    """
    sentiment, word, count = (unquote(F.get("fields", index)) for index in range(3))
    parsed = with_columns_no_pushdown(lines, fields=split_fields(F.col("line"), 3))
    is_valid = F.col("n").isNotNull()
    error_reason = F.when(F.col("fields").isNull(), "field_count").otherwise(
        "bad_count"
    )
    return with_columns_no_pushdown(parsed, n=parse_integer(count)).select(
        *lines.columns,
        F.when(is_valid, "ok").otherwise(error_reason).alias("outcome"),
        F.when(is_valid, sentiment).alias("sentiment"),
        F.when(is_valid, word).alias("word"),
        "n",
    )


def parse_valid_counts(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``sentiment, word, n``, dropping invalid lines."""
    return validate_counts(lines).where(F.col("n").isNotNull()).drop("line", "outcome")


def normalize_counts(counts: DataFrame) -> DataFrame:
    """Normalize the case and padding of ``label`` and ``word`` before aggregating saved counts.

    Saved counts may be very large or negative, so ``n`` is widened to keep partial sums exact.
    """
    normalized = with_columns_no_pushdown(
        counts, label=normalize_key("sentiment"), word=normalize_key("word")
    )
    return normalized.withColumn("n", F.col("n").cast("decimal(28,0)"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum saved counts across files into ``label, word, n, n_files``.

    A sum that overflows 64 bits is null.
    """
    return (
        normalize_counts(counts)
        .groupBy("label", "word")
        .agg(
            F.sum("n").try_cast("bigint").alias("n"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )
