"""Build and query the word index (``word, positive, negative``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import POLAR_LABELS, sum_by_label
from wordlean.functions.shares import total_count, percent, format_two_decimals
from wordlean.functions.text import normalize_key
from wordlean.operators.counts import normalize_counts
from wordlean.operators.joins import LookupTable
from wordlean.operators.tokens import explode_words


def build_word_index(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each word's positive and negative occurrences in ``label, text`` records."""
    return explode_words(records).groupBy(*keys, "word").agg(*sum_by_label())


def pivot_labels(counts: DataFrame) -> DataFrame:
    """Normalize saved counts and pivot them into positive and negative sums per non-empty word.

    Other labels do not contribute to the sums, but their words are kept. A sum that overflows
    64 bits is null.
    """
    return (
        normalize_counts(counts)
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(*sum_by_label(F.col("n")))
        .withColumns({label: F.col(label).try_cast("bigint") for label in POLAR_LABELS})
    )


def label_shares(word_index: DataFrame) -> DataFrame:
    """Add ``total``, ``positive_pct`` and ``negative_pct``; drop the words whose total is zero.

    A total that overflows 64 bits is null, but both percentages are still computed.
    """
    return (
        word_index.where(total_count() != 0)
        .withColumn("total", F.try_add("positive", "negative"))
        .withColumns(
            {f"{label}_pct": percent(label, total_count()) for label in POLAR_LABELS}
        )
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Replace ``term`` with a normalized, untokenized ``word`` and deduplicate the requests."""
    return requests.withColumn("word", normalize_key("term")).drop("term").distinct()


def get_distinct_requested_words(requests: DataFrame) -> DataFrame:
    """Return the distinct non-empty words in ``requests``."""
    return (
        requests.select(normalize_key("term").alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def lookup_words(requests: DataFrame, shares: LookupTable) -> DataFrame:
    """Look up each distinct request in a table built by ``label_shares``.

    Only whole words match. Where ``is_found`` is false, the counts and percentages are null.
    """
    normalized_requests = normalize_requests(requests.select("request_id", "term"))
    return shares.join(normalized_requests, ["word"], "left").select(
        "request_id",
        "word",
        F.col("positive").isNotNull().alias("is_found"),
        "positive",
        "negative",
        "positive_pct",
        "negative_pct",
    )


def format_percentages(results: DataFrame) -> DataFrame:
    """Format both percentage columns as strings with two decimal places."""
    pct_columns = [f"{label}_pct" for label in POLAR_LABELS]
    return results.withColumns(
        {name: format_two_decimals(F.col(name)) for name in pct_columns}
    )
