"""Word-level statistics beyond basic counts and percentages.

Tweet inputs are not deduplicated: a tweet that was delivered twice is counted twice.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordlean.functions.labels import ALL_LABELS, POLAR_LABELS, sum_by_label
from wordlean.functions.shares import is_polarity_flipped, percent, positive_percent
from wordlean.functions.text import is_stop_word
from wordlean.operators.counts import DEFAULT_TOP_N, count_words
from wordlean.operators.joins import join_lookup
from wordlean.operators.polarity import build_word_index
from wordlean.operators.ranking import add_global_row_number, top_k
from wordlean.operators.tokens import (
    explode_token_counts,
    explode_words,
    remove_custom_stop_words,
    remove_stop_words,
)
from wordlean.operators.tweets import deduplicate_with_counts, filter_labelled_tweets
from wordlean.session import pin


def custom_stop_word_counts(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count words per label, excluding the standard stop words and a table of custom ones."""
    filtered = remove_custom_stop_words(
        explode_words(filter_labelled_tweets(tweets)), stop_words
    )
    return filtered.groupBy("label", "word").agg(F.count("*").alias("n"))


def most_polar_words(
    tweets: DataFrame, k: int = DEFAULT_TOP_N, z: float = 1.96
) -> DataFrame:
    """Return the ``k`` words most strongly associated with each label.

    Words are ranked by the lower bound of the Wilson score interval for the label's share, so a
    word seen once at 100% does not outrank one seen a thousand times at 95%.
    """
    counts = (
        build_word_index(filter_labelled_tweets(tweets))
        .withColumn("total", F.col("positive") + F.col("negative"))
        .unpivot(["word", "total"], list(POLAR_LABELS), "label", "n")
        .where(F.col("n") > 0)
    )
    total = F.col("total").cast("double")
    share = F.col("n") / total
    margin = z * F.sqrt(share * (1 - share) / total + z * z / (4 * total * total))
    lower_bound = (share + z * z / (2 * total) - margin) / (1 + z * z / total)
    scored = counts.select(
        "label", "word", "n", "total", lower_bound.alias("lower_bound")
    )
    return top_k(scored, ["label"], [F.desc("lower_bound"), "word"], k, "word_rank")


def balanced_polarity(tweets: DataFrame) -> DataFrame:
    """Compute each word's rate per million words by label, and the positive share of the rates.

    Unlike the share of raw counts, this is not affected by class imbalance.
    """
    word_index = pin(build_word_index(filter_labelled_tweets(tweets)))
    [totals] = word_index.agg(
        *[F.sum(label).alias(label) for label in POLAR_LABELS]
    ).collect()
    rates = {
        f"{label}_rate": F.col(label) / (totals[label] or 1) * 1e6
        for label in POLAR_LABELS
    }
    return word_index.withColumns(rates).withColumn(
        "balanced_pct", positive_percent(*rates)
    )


def word_label_dependence(tweets: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square statistic for each word's presence against all four labels.

    ``top_label`` is the label with the highest proportion of rows containing the word.
    """
    labelled = filter_labelled_tweets(tweets, ALL_LABELS)
    label_counts = dict(sorted(labelled.groupBy("label").count().collect())) or {
        ALL_LABELS[0]: 1
    }
    total = sum(label_counts.values())
    doc_freqs = (
        explode_words(labelled, distinct=True)
        .groupBy("word")
        .agg(F.count("*").alias("n_rows"), *sum_by_label(labels=list(label_counts)))
    )
    shares = {label: F.col(label) / n_rows for label, n_rows in label_counts.items()}
    # A label's present and absent cells have the same squared deviation, so one term covers both.
    p_present = F.col("n_rows") / total
    p_absent = (total - F.col("n_rows")) / total
    sum_squares = reduce(
        add,
        [
            (shares[label] - p_present) ** 2 * label_counts[label]
            for label in label_counts
        ],
    )
    chi_square = F.coalesce(F.try_divide(sum_squares, p_present * p_absent), F.lit(0.0))
    max_share = F.array_max(F.array(*shares.values()))
    top_label = F.coalesce(
        *[F.when(share == max_share, label) for label, share in shares.items()]
    )
    return doc_freqs.select(
        "word", "n_rows", chi_square.alias("chi_square"), top_label.alias("top_label")
    )


def word_spread(tweets: DataFrame) -> DataFrame:
    """Compute occurrences and exact distinct tweet, group and topic counts per label and word."""
    columns = ["tweet_id", "group_id", "topic_name", "label", "text"]
    token_counts = explode_token_counts(
        deduplicate_with_counts(filter_labelled_tweets(tweets).select(columns))
    )
    # Two grouping sets give both distinct counts and the sums; count_distinct would need three.
    keys = ["label", "word"]
    subtotals = (
        remove_stop_words(token_counts)
        .groupingSets(
            [[*keys, "group_id"], [*keys, "topic_name"]],
            *keys,
            "group_id",
            "topic_name",
        )
        .agg(
            F.grouping("group_id").alias("by_topic"),
            F.sum(F.col("times") * F.col("copies")).alias("n"),
            F.count("*").alias("n_tweets"),
            F.max("times").alias("max_in_tweet"),
        )
    )
    return subtotals.groupBy(*keys).agg(
        *[
            F.sum(F.col(name) * F.col("by_topic")).alias(name)
            for name in ("n", "n_tweets")
        ],
        F.count("group_id").alias("n_groups"),
        F.count("topic_name").alias("n_topics"),
        F.max("max_in_tweet").alias("max_in_tweet"),
    )


def vocabulary_coverage(tweets: DataFrame) -> DataFrame:
    """Rank each label's full vocabulary by frequency and compute its cumulative text coverage.

    Words with equal counts form a frequency bucket, and the running total is computed over buckets
    rather than words: a corpus of T words has fewer than sqrt(2T) buckets.
    """
    counts = count_words(filter_labelled_tweets(tweets), ["label"])
    ranked = add_global_row_number(
        counts.orderBy("label", F.desc("n"), "word"), "row_no"
    )
    label_window = Window.partitionBy("label")
    frequency_buckets = (
        ranked.groupBy("label", "n")
        .agg(F.count("*").alias("n_words"), F.max("row_no").alias("last_row_no"))
        .withColumn("mass", F.col("n") * F.col("n_words"))
        .select(
            "label",
            "n",
            "last_row_no",
            F.sum("n_words").over(label_window.orderBy(F.desc("n"))).alias("last_rank"),
            F.sum("mass")
            .over(label_window.orderBy(F.desc("n")))
            .alias("last_running_n"),
            F.sum("mass").over(label_window).alias("label_words"),
        )
    )
    remaining_in_bucket = F.col("last_row_no") - F.col("row_no")
    return (
        join_lookup(ranked, frequency_buckets, ["label", "n"])
        .withColumn("word_rank", F.col("last_rank") - remaining_in_bucket)
        .withColumn(
            "running_n", F.col("last_running_n") - remaining_in_bucket * F.col("n")
        )
        .withColumn("covered_pct", percent("running_n", "label_words"))
        .select("label", "word", "n", "word_rank", "running_n", "covered_pct")
    )


def stop_word_review(tweets: DataFrame, min_row_pct: float = 1) -> DataFrame:
    """Report polarity for stop words and for tokens in at least ``min_row_pct`` percent of rows."""
    labelled = filter_labelled_tweets(tweets)
    n_labelled = labelled.count()
    return (
        explode_token_counts(labelled)
        .groupBy("word")
        .agg(*sum_by_label(F.col("times")), F.count("*").alias("n_rows"))
        .withColumn("is_stop_word", is_stop_word("word"))
        .where(
            F.col("is_stop_word") | (F.col("n_rows") * 100 >= min_row_pct * n_labelled)
        )
        .select(
            "word",
            "is_stop_word",
            "positive",
            "negative",
            positive_percent().alias("positive_pct"),
            percent("n_rows", F.lit(n_labelled)).alias("row_pct"),
        )
    )


def polarity_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two word indexes and classify each word's polarity drift.

    ``drift`` is ``new``, ``gone``, ``flipped`` (the positive share crossed 50%) or ``kept``.
    """
    baseline_pct = F.col("saved_pct")
    current_pct = F.col("fresh_pct")
    drift = (
        F.when(baseline_pct.isNull(), "new")
        .when(current_pct.isNull(), "gone")
        .when(is_polarity_flipped(baseline_pct, current_pct), "flipped")
        .otherwise("kept")
    )
    return (
        baseline.select("word", positive_percent().alias("saved_pct"))
        .join(
            current.select("word", positive_percent().alias("fresh_pct")),
            "word",
            "full",
        )
        .where(baseline_pct.isNotNull() | current_pct.isNotNull())
        .withColumn("drift", drift)
    )
