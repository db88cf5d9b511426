"""Multinomial naive Bayes with add-one smoothing.

The model is a table of word counts per label. It stays distributed and is applied with a join, so
the vocabulary size does not need to be capped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlean.functions.labels import (
    ALL_LABELS,
    NEGATIVE,
    POLAR_LABELS,
    POSITIVE,
    sum_by_label,
)
from wordlean.functions.text import normalize_key
from wordlean.operators.joins import LookupTable, join_lookup
from wordlean.operators.tokens import explode_words_with_marker
from wordlean.operators.tweets import (
    select_distinct_tweets,
    deduplicate_tweets,
    filter_not_null,
    filter_labelled_tweets,
    with_label,
)
from wordlean.session import pin

_TIE_MARGIN = 1e-9


def is_training_row(labels: Sequence[str]) -> Column:
    """Return whether a tweet has one of ``labels`` and is outside the held-out 20% of groups.

    The split is by group because tweets in a group are often paraphrases of one another.
    """
    is_held_out = (F.col("group_id") % 5).eqNullSafe(0)
    return F.col("label").isNotNull() & F.col("label").isin(*labels) & ~is_held_out


def count_features(features: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count each word per label from ``label, word`` rows that include tweet marker rows.

    In the result, the row with a null word holds the tweet counts.
    """
    return features.groupBy("word").agg(*sum_by_label(labels=labels))


def _sum_word_counts(count_column: str) -> Column:
    return F.sum(F.when(F.col("word").isNotNull(), F.col(count_column)).otherwise(0))


def _sum_marker_counts(count_column: str) -> Column:
    return F.sum(F.when(F.col("word").isNull(), F.col(count_column)).otherwise(0))


class NaiveBayes:
    """A naive Bayes classifier backed by the materialized output of ``count_features``."""

    def __init__(self, counts: DataFrame):
        labels = [name for name in counts.columns if name != "word"]
        self._counts = LookupTable.stored(
            counts,
            vocabulary=F.count("word"),
            **{f"{label}_words": _sum_word_counts(label) for label in labels},
            **{f"{label}_tweets": _sum_marker_counts(label) for label in labels},
        )
        self.labels = [
            label for label in labels if self._counts.totals[f"{label}_tweets"]
        ]

    def log_odds(self, features: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each trained label's log odds against the last label, grouped by ``keys``."""
        totals = self._counts.totals

        def likelihood(label: str) -> Column:
            return (F.col(label) + 1) / (
                totals[f"{label}_words"] + totals.vocabulary or 1
            )

        log_ratios, scores = [], []
        for label in self.labels:
            base_label = self.labels[-1]
            prior = math.log(totals[f"{label}_tweets"] / totals[f"{base_label}_tweets"])
            log_ratios.append(
                F.log(likelihood(label) / likelihood(base_label)).alias(label)
            )
            scores.append((prior + F.sum(F.zeroifnull(label))).alias(label))
        weights = self._counts.select(
            "word", sum(map(F.col, self.labels)).alias("seen"), *log_ratios
        )
        return (
            weights.join(features, ["word"], "left", key_rows="seen")
            .groupBy(*keys)
            .agg(*scores)
        )


def _predict_polarity(log_odds: Column) -> Column:
    return F.when(log_odds < -_TIE_MARGIN, NEGATIVE).when(
        log_odds.isNotNull(), POSITIVE
    )


def naive_bayes_sentiment(tweets: DataFrame) -> DataFrame:
    """Train on positive and negative tweets, and score the rest with the log odds of positive.

    The result is empty unless both labels have a training tweet.
    """
    tweets = with_label(tweets)
    train_tweets = select_distinct_tweets(
        tweets.where(is_training_row(POLAR_LABELS)), "label", "text"
    )
    model = NaiveBayes(
        pin(count_features(explode_words_with_marker(train_tweets), POLAR_LABELS))
    )
    test_tweets = deduplicate_tweets(tweets.where(~is_training_row(POLAR_LABELS)))
    if len(model.labels) < len(POLAR_LABELS):
        scored = test_tweets.limit(0).withColumn(POSITIVE, F.lit(0.0))
    else:
        scored = model.log_odds(explode_words_with_marker(test_tweets), ["tweet_id"])
    log_odds = F.col(POSITIVE)
    return scored.select(
        "tweet_id",
        log_odds.alias("log_odds"),
        _predict_polarity(log_odds).alias("predicted"),
    )


def _extract_features(tweets: DataFrame) -> DataFrame:
    topic = F.concat_ws("", F.lit("topic:"), normalize_key("topic_name"))
    return explode_words_with_marker(tweets, topic)


def train_multiclass(tweets: DataFrame) -> DataFrame:
    """Return the feature counts of a four-label model trained on each tweet's words and topic."""
    train_tweets = with_label(tweets).where(is_training_row(ALL_LABELS))
    deduplicated = select_distinct_tweets(train_tweets, "label", "topic_name", "text")
    return count_features(_extract_features(deduplicated), ALL_LABELS)


def exclude_training_rows(tweets: DataFrame) -> DataFrame:
    """Return the tweets that ``train_multiclass`` excludes: held out or without a valid label."""
    return with_label(tweets).where(~is_training_row(ALL_LABELS))


def predict_multiclass(tweets: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return each tweet's true ``label``, ``predicted`` label and ``confidence``.

    ``confidence`` is the probability of the predicted label. A model with no training data
    predicts null.
    """
    keys = ["tweet_id", "label"]
    tweets = with_label(tweets)
    if not model.labels:
        null_columns = [
            F.expr("string(NULL) AS predicted"),
            F.expr("double(NULL) AS confidence"),
        ]
        return deduplicate_tweets(tweets).select(*keys, *null_columns)
    # Round so that floating-point summation order does not affect tie-breaking.
    scores = F.array(*[F.round(label, 9) for label in model.labels])
    max_score = F.array_max("scores")
    normalizer = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    predicted = F.element_at(
        F.lit(model.labels), F.array_position("scores", max_score).cast("int")
    )
    return (
        model.log_odds(_extract_features(deduplicate_tweets(tweets)), keys)
        .withColumn("scores", scores)
        .select(
            *keys, predicted.alias("predicted"), (1 / normalizer).alias("confidence")
        )
    )


def build_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count labelled tweets (``n_tweets``) by true and predicted label."""
    grouped = filter_not_null(predictions, "label").groupBy("label", "predicted")
    return grouped.agg(F.count("*").alias("n_tweets"))


def _count_out_of_topic_features(features: DataFrame) -> LookupTable:
    """Count each word inside and outside each topic, and flag words seen in other topics."""
    # The window is safe from skew: after aggregation, a word has at most one row per topic.
    word_window = Window.partitionBy("word")
    out_of_topic_counts = {
        f"other_{label}": F.sum(label).over(word_window) - F.col(label)
        for label in POLAR_LABELS
    }
    counts = (
        features.groupBy("topic_name", "word")
        .agg(*sum_by_label())
        .withColumns(out_of_topic_counts)
    )
    return LookupTable.of(
        counts.withColumn(
            "is_seen", F.col("other_positive") + F.col("other_negative") > 0
        ),
        vocabulary=F.count_distinct("word"),
        **{label: _sum_word_counts(label) for label in POLAR_LABELS},
    )


def _fit_leave_one_topic_out(counts: LookupTable) -> DataFrame:
    """Compute each topic's ``prior`` log odds and ``per_word`` likelihood normalization term."""
    totals = counts.totals
    vocab_size = totals.vocabulary - F.count_if(
        F.col("word").isNotNull() & ~F.col("is_seen")
    )
    denominators = {
        label: F.lit(totals[label]) - _sum_word_counts(label) + vocab_size
        for label in POLAR_LABELS
    }
    prior_odds = F.try_divide(
        _sum_marker_counts("other_positive"), _sum_marker_counts("other_negative")
    )
    return counts.entries.groupBy("topic_name").agg(
        F.log(prior_odds).alias("prior"),
        F.log(F.try_divide(denominators[NEGATIVE], denominators[POSITIVE])).alias(
            "per_word"
        ),
        (_sum_marker_counts(POSITIVE) + _sum_marker_counts(NEGATIVE)).alias("n_tweets"),
    )


def cross_topic_evaluation(tweets: DataFrame) -> DataFrame:
    """Compute per-topic accuracy with leave-one-topic-out cross-validation.

    Counts are additive, so each model is the overall counts minus the held-out topic's counts, and
    one pass trains them all. Accuracy is null if a label is missing from the other topics.
    """
    features = explode_words_with_marker(
        deduplicate_tweets(
            filter_labelled_tweets(filter_not_null(tweets, "topic_name"))
        )
    )
    counts = _count_out_of_topic_features(features)
    log_ratio = F.log((F.col("other_positive") + 1) / (F.col("other_negative") + 1))
    join_strategy = counts.route_by(
        F.col(POSITIVE) + F.col(NEGATIVE), ["topic_name", "word"]
    )
    weights = counts.entries.where("is_seen").select(
        *join_strategy.keys, log_ratio.alias("evidence")
    )
    scored = (
        join_strategy.join(features, weights, "left")
        .groupBy("tweet_id", "topic_name", "label")
        .agg(F.sum("evidence").alias("evidence"), F.count("evidence").alias("n_seen"))
    )
    word_score = F.zeroifnull(F.col("evidence") + F.col("n_seen") * F.col("per_word"))
    is_correct = _predict_polarity(F.col("prior") + word_score) == F.col("label")
    return (
        join_lookup(
            scored,
            _fit_leave_one_topic_out(counts),
            ["topic_name"],
            key_rows="n_tweets",
        )
        .groupBy("topic_name")
        .agg(
            F.count("*").alias("n_tweets"),
            F.sum(is_correct.cast("bigint")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_tweets"))
    )
