"""Word and sentiment statistics by topic and by group. Topic names are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordlean.functions.labels import NEGATIVE, POLAR_LABELS, POSITIVE, sum_by_label
from wordlean.functions.shares import is_polarity_flipped, positive_percent
from wordlean.operators.counts import DEFAULT_TOP_N, count_words, top_words
from wordlean.operators.polarity import build_word_index
from wordlean.operators.ranking import top_k
from wordlean.operators.tokens import explode_words_with_marker
from wordlean.operators.tweets import (
    filter_not_null,
    filter_labelled_tweets,
    with_label,
)
from wordlean.session import pin

# Grain names for the topic and label cube, indexed by grouping ID.
_GRAINS = ["topic_label", "topic", "label", "all"]


def topic_sentiment_rollup(tweets: DataFrame) -> DataFrame:
    """Count rows, words and distinct words by topic and label, with subtotals and a grand total.

    Subtotals are rolled up from the finest grain, so the text is scanned and tokenized once.
    """
    records = (
        with_label(tweets)
        .fillna("other", "label")
        .select("topic_name", "label", "text")
    )
    base_counts = (
        explode_words_with_marker(records)
        .groupBy("topic_name", "label", "word")
        .count()
    )
    grouping_sets = [["topic_name", "label"], ["topic_name"], ["label"], []]
    word_counts = base_counts.groupingSets(
        [["word", *keys] for keys in grouping_sets], "word", "topic_name", "label"
    ).agg(F.sum("count").alias("n"), F.grouping_id().cast("int").alias("level"))
    # Emit a grand total row even when the input is empty.
    zero_total = tweets.sparkSession.sql(
        f"SELECT {_GRAINS.index('all')} AS level, 0L AS n"
    )
    is_marker = F.col("word").isNull()
    return (
        word_counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy(F.lit(_GRAINS)[F.col("level")].alias("grain"), "topic_name", "label")
        .agg(
            F.sum(F.when(is_marker, F.col("n")).otherwise(0)).alias("n_rows"),
            F.sum(F.when(is_marker, 0).otherwise(F.col("n"))).alias("n_words"),
            F.count("word").alias("n_distinct_words"),
        )
    )


def topic_top_words(tweets: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``k`` most frequent words per topic and label (positive or negative)."""
    keys = ["topic_name", "label"]
    return top_words(
        count_words(
            filter_labelled_tweets(filter_not_null(tweets, "topic_name")), keys
        ),
        keys,
        k,
    )


def topic_word_polarity(tweets: DataFrame) -> DataFrame:
    """Compare each word's positive share in a topic with all other topics, and flag flips."""
    word_index = build_word_index(
        filter_labelled_tweets(filter_not_null(tweets, "topic_name")), ["topic_name"]
    )
    # Window partitions stay small: after aggregation, each word has at most one row per topic.
    word_window = Window.partitionBy("word")
    other_topic_counts = [
        F.sum(label).over(word_window) - F.col(label) for label in POLAR_LABELS
    ]
    return word_index.withColumns(
        {
            "topic_pct": positive_percent(),
            "elsewhere_pct": positive_percent(*other_topic_counts),
        }
    ).withColumn(
        "is_flipped", is_polarity_flipped(F.col("topic_pct"), F.col("elsewhere_pct"))
    )


def topic_keywords(tweets: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``k`` keywords per topic, ranked by class-based TF-IDF over all labels."""
    counts = pin(count_words(filter_not_null(tweets, "topic_name"), ["topic_name"]))
    topic_sizes = counts.groupBy("topic_name").agg(F.sum("n").alias("n"))
    mean_topic_size = topic_sizes.agg(F.try_divide(F.sum("n"), F.count("*"))).scalar()
    corpus_freq = F.sum("n").over(Window.partitionBy("word"))
    scored = counts.withColumn(
        "score", F.col("n") * F.log(1 + mean_topic_size / corpus_freq)
    )
    return top_k(scored, ["topic_name"], [F.desc("score"), "word"], k, "word_rank")


def group_sentiment(tweets: DataFrame) -> DataFrame:
    """Return each group's label counts, majority sentiment (``leaning``) and most frequent word."""
    group_tweets = filter_not_null(tweets, "group_id")
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    majority_sentiment = (
        F.when(n_positive > n_negative, POSITIVE)
        .when(n_negative > n_positive, NEGATIVE)
        .when(n_positive > 0, "tied")
        .otherwise("none")
    )
    label_counts = (
        with_label(group_tweets)
        .groupBy("group_id")
        .agg(F.count("*").alias("n_rows"), *sum_by_label(prefix="n_"))
        .withColumn("leaning", majority_sentiment)
    )
    top_word_by_group = top_words(
        count_words(group_tweets, ["group_id"]), ["group_id"], k=1
    )
    top_word_by_group = top_word_by_group.select(
        "group_id", F.col("word").alias("top_word")
    )
    return label_counts.join(top_word_by_group, "group_id", "left")
