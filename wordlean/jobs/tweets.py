"""Jobs that write reusable artifacts. ``source`` is the path to a Parquet table of tweets."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from wordlean.analytics.sketches import CountMinSketch
from wordlean.jobs.saved_counts import as_requests
from wordlean.models import naive_bayes
from wordlean.operators.polarity import get_distinct_requested_words
from wordlean.operators.tokens import tokenize
from wordlean.operators.tweets import filter_labelled_tweets
from wordlean.sources.paths import require_disjoint_paths, require_input
from wordlean.sources.tables import TWEETS_SCHEMA, read_parquet, write_table

log = logging.getLogger(__name__)


def tokenize_tweets(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each tweet's normalized text and tokens, exactly as used for word counts."""
    require_disjoint_paths(spark, source, output)
    texts = (
        read_parquet(spark, source, TWEETS_SCHEMA).select("tweet_id", "text").distinct()
    )
    return write_table(tokenize(texts), output)


def summarize_words(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a count-min sketch of the word counts. Its size does not grow with the vocabulary."""
    require_disjoint_paths(spark, source, output)
    records = filter_labelled_tweets(read_parquet(spark, source, TWEETS_SCHEMA))
    return write_table(CountMinSketch().summarize_records(records), output)


def estimate_counts(
    spark: SparkSession, summary: str, terms: DataFrame | Sequence[str]
) -> DataFrame:
    """Estimate term counts using only a saved sketch. Counts are never underestimated."""
    cells = read_parquet(
        spark, summary, "cell bigint, positive bigint, negative bigint"
    )
    return CountMinSketch().estimate(
        cells, get_distinct_requested_words(as_requests(spark, terms))
    )


@dataclass(frozen=True)
class ClassifierReport:
    """A classifier's held-out predictions and confusion matrix. ``str`` formats it for display."""

    predictions: DataFrame
    confusion: list[Row]

    @property
    def accuracy(self) -> float | None:
        """The fraction of held-out tweets classified correctly, or ``None`` if the set is empty."""
        n_tweets = sum(row.n_tweets for row in self.confusion)
        n_correct = sum(
            row.n_tweets for row in self.confusion if row.label == row.predicted
        )
        return n_correct / n_tweets if n_tweets else None

    def __str__(self) -> str:
        accuracy = "unknown" if self.accuracy is None else f"{self.accuracy:.2%}"
        rows = sorted(
            f"{row.label},{row.predicted},{row.n_tweets}" for row in self.confusion
        )
        return "\n".join(
            [f"Held-out accuracy: {accuracy}", "label,predicted,n_tweets", *rows]
        )


def train_classifier(spark: SparkSession, source: str, output: str) -> ClassifierReport:
    """Train and save a four-class Naive Bayes model, then evaluate it on held-out tweets.

    Writes the tables ``model``, ``predictions`` and ``confusion`` under ``output``.
    """
    require_disjoint_paths(spark, source, output)
    tweets = read_parquet(spark, source, TWEETS_SCHEMA)
    counts = write_table(naive_bayes.train_multiclass(tweets), f"{output}/model")
    predictions = naive_bayes.predict_multiclass(
        naive_bayes.exclude_training_rows(tweets), naive_bayes.NaiveBayes(counts)
    )
    predictions = write_table(predictions, f"{output}/predictions")
    confusion = write_table(
        naive_bayes.build_confusion_matrix(predictions), f"{output}/confusion"
    )
    report = ClassifierReport(predictions, confusion.collect())
    log.info("%s", report)
    return report


def classify(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Predict each tweet's label using the ``model`` table saved by ``train_classifier``."""
    require_input(spark, model)
    classifier = naive_bayes.NaiveBayes(spark.read.parquet(model))
    return naive_bayes.predict_multiclass(
        read_parquet(spark, source, TWEETS_SCHEMA), classifier
    )
