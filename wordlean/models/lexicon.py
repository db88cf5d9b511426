"""Lexicon-based sentiment scoring of tweets using a word index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import NEGATIVE, POSITIVE
from wordlean.operators.joins import join_lookup
from wordlean.operators.polarity import label_shares
from wordlean.operators.tokens import explode_words_with_marker
from wordlean.operators.tweets import deduplicate_tweets

_TIE_MARGIN = 1e-9


def score_tweets(tweets: DataFrame, index: DataFrame) -> DataFrame:
    """Score each tweet by the mean positive percentage of its known words and add a ``verdict``.

    A word is known if the index has counts for it and both are non-negative.
    """
    valid_entries = label_shares(index).where(F.least("positive", "negative") >= 0)
    lexicon = valid_entries.select("word", "positive_pct", "total")
    occurrences = explode_words_with_marker(
        deduplicate_tweets(tweets.select("tweet_id", "text"))
    )
    polarity = F.col("score") - 50
    verdict = (
        F.when(polarity > _TIE_MARGIN, POSITIVE)
        .when(polarity < -_TIE_MARGIN, NEGATIVE)
        .otherwise("undecided")
    )
    return (
        join_lookup(occurrences, lexicon, ["word"], "left", key_rows="total")
        .groupBy("tweet_id")
        .agg(
            F.count("positive_pct").alias("n_known"),
            F.avg("positive_pct").alias("score"),
        )
        .withColumn("verdict", verdict)
    )
