"""Approximate statistics from fixed-size sketches, for vocabularies too large to count exactly."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import POLAR_LABELS, sum_by_label
from wordlean.functions.shares import positive_percent
from wordlean.functions.text import TOKEN, is_stop_word, words
from wordlean.operators.joins import LookupTable
from wordlean.operators.tokens import explode_words
from wordlean.operators.tweets import (
    select_distinct_tweets,
    filter_not_null,
    filter_labelled_tweets,
)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_vocabulary_size(tweets: DataFrame, register_bits: int = 14) -> DataFrame:
    """Estimate distinct word counts per label and topic, and per label, with HyperLogLog.

    The default size has a standard error under 1%. Each label's sketch is the union of its
    per-topic sketches.
    """
    sketches = (
        explode_words(filter_labelled_tweets(tweets))
        .groupBy("topic_name", "label")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("word", register_bits).alias("sketch"),
        )
    )
    return (
        sketches.groupingSets(
            [["label", "topic_name"], ["label"]], "label", "topic_name"
        )
        .agg(
            F.when(F.grouping("topic_name") == 1, "all")
            .otherwise("topic")
            .alias("grain"),
            F.sum("n").alias("n_words"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .where((F.col("grain") == "all") | F.col("topic_name").isNotNull())
        .select("grain", "label", "topic_name", "n_words", "distinct_estimate")
    )


def approx_frequent_words(
    tweets: DataFrame, min_share: float = 0.0015, relative_error: float = 0.0005
) -> DataFrame:
    """Return each label's words with an estimated relative frequency of at least ``min_share``.

    A frequent-items sketch with 4 / ``relative_error`` counters bounds the error of each estimate
    by ``relative_error`` times the label's total word count.
    """
    n_counters = math.ceil(4 / relative_error)
    frequent_items = F.expr(f"approx_top_k(word, {n_counters}, {n_counters})")
    return (
        explode_words(filter_labelled_tweets(tweets))
        .groupBy("label")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("label_words"))
        .select(
            "label", F.inline("frequent").alias("word", "n_estimate"), "label_words"
        )
        .where(F.col("n_estimate") >= min_share * F.col("label_words"))
    )


def approx_length_quantiles(tweets: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of words per tweet, by topic and label."""
    quantiles = F.percentile_approx("n_words", list(_QUANTILES.values()), accuracy)
    return (
        filter_labelled_tweets(filter_not_null(tweets, "topic_name"))
        .withColumn("n_words", F.size(words("text")))
        .groupBy("topic_name", "label")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def sampled_word_polarity(
    tweets: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate from a sample the positive percentage of the tweets containing each word.

    Sampling hashes the tweet ID, so it is deterministic across reruns and duplicates. Unsampled
    tweets are filtered out before any shuffle or tokenization.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "tweet_id") / 2.0**64 + 0.5
    sample = select_distinct_tweets(
        filter_labelled_tweets(tweets.where(normalized_hash < fraction)),
        "label",
        "text",
    )
    return (
        explode_words(sample, distinct=True)
        .groupBy("word")
        .agg(F.count("*").alias("n_sampled"), *sum_by_label())
        .select("word", "n_sampled", positive_percent().alias("positive_pct_estimate"))
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch for both polar labels, stored in at most ``depth * width`` rows.

    Counts are never underestimated. The probability of overestimating by more than e / ``width``
    times the label's total word count is below exp(-``depth``).
    """

    depth: int = 5
    width: int = 65_536

    def _cells(self) -> Column:
        cells = [
            F.pmod(F.xxhash64(F.lit(row), "word"), self.width) + row * self.width
            for row in range(self.depth)
        ]
        return F.explode(F.array(*cells))

    def summarize(self, word_index: DataFrame) -> DataFrame:
        """Aggregate a word index into a sketch of ``cell, positive, negative`` rows.

        Sketches can be merged by summing per cell.
        """
        label_sums = [F.sum(label).alias(label) for label in POLAR_LABELS]
        return (
            word_index.withColumn("cell", self._cells())
            .groupBy("cell")
            .agg(*label_sums)
        )

    def summarize_records(self, records: DataFrame) -> DataFrame:
        """Build a sketch from ``label, text`` records. Only cells are shuffled, not words."""
        indicators = {
            label: (F.col("label") == label).cast("bigint") for label in POLAR_LABELS
        }
        return self.summarize(explode_words(records.withColumns(indicators)))

    def estimate(self, sketch: DataFrame, terms: DataFrame) -> DataFrame:
        """Estimate counts per distinct ``word`` from a stored sketch with the same dimensions."""
        probes = terms.withColumn("cell", self._cells())
        is_valid_word = F.col("word").rlike(rf"^{TOKEN}\z") & ~is_stop_word("word")
        estimates = [
            F.when(is_valid_word, F.min(F.zeroifnull(label)))
            .otherwise(0)
            .alias(f"{label}_estimate")
            for label in POLAR_LABELS
        ]
        cells = LookupTable.stored(sketch).join(probes, ["cell"], "left")
        return cells.groupBy("word").agg(*estimates)
