"""Sentiment polarity of phrases, negated words, hashtags and mentions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import sum_by_label
from wordlean.functions.shares import positive_percent
from wordlean.functions.text import is_stop_word, tokens
from wordlean.operators.tokens import remove_stop_words
from wordlean.operators.tweets import filter_labelled_tweets

# Tokens that negate the next two tokens; "t" comes from contractions such as "don't".
NEGATIONS = ("not", "no", "nor", "never", "cannot", "without", "t")

_TAG_PATTERN = "(?<![a-z0-9_])[#@][a-z0-9_]+"


def _words_in_context(tweets: DataFrame, **offsets: int) -> DataFrame:
    """Return a ``label, word`` row per word, with the token (or null) at each named offset."""
    context_cols = [
        F.get("tokens", F.col("position") + offset).alias(name)
        for name, offset in offsets.items()
    ]
    exploded = (
        filter_labelled_tweets(tweets)
        .select("label", tokens("text").alias("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("position", "word"))
    )
    return remove_stop_words(exploded).select("label", "word", *context_cols)


def phrase_polarity(tweets: DataFrame, min_count: int = 2) -> DataFrame:
    """Compute polarity for frequent bigrams and trigrams with no stop word at either end."""
    bigram = F.when(~is_stop_word("second"), F.concat_ws(" ", "word", "second"))
    trigram = F.when(
        ~is_stop_word("third"), F.concat_ws(" ", "word", "second", "third")
    )
    return (
        _words_in_context(tweets, second=1, third=2)
        .select("label", F.explode(F.array(bigram, trigram)).alias("phrase"))
        .where(F.col("phrase").isNotNull())
        .groupBy("phrase")
        .agg(*sum_by_label())
        .where(F.col("positive") + F.col("negative") >= min_count)
        .select(
            "phrase",
            F.size(F.split("phrase", " ")).alias("n_tokens"),
            "positive",
            "negative",
            positive_percent().alias("positive_pct"),
        )
    )


def negated_word_polarity(
    tweets: DataFrame, negations: Sequence[str] = NEGATIONS
) -> DataFrame:
    """Count plain and negated occurrences per label for each word negated at least once."""
    follows_negation = F.col("last").isin(*negations) | F.col("before_last").isin(
        *negations
    )
    negated = F.col("negated")
    return (
        _words_in_context(tweets, last=-1, before_last=-2)
        .withColumn("negated", F.when(follows_negation, 1).otherwise(0))
        .groupBy("word")
        .agg(
            *sum_by_label(1 - negated, prefix="plain_"),
            *sum_by_label(negated, prefix="negated_"),
        )
        .where(F.col("negated_positive") + F.col("negated_negative") > 0)
    )


def tag_polarity(tweets: DataFrame) -> DataFrame:
    """Compute polarity for hashtags and mentions, preserving prefixes, digits and underscores."""
    tags = F.regexp_extract_all(F.lower("text"), F.lit(_TAG_PATTERN), 0)
    return (
        filter_labelled_tweets(
            tweets.where(F.col("text").contains("#") | F.col("text").contains("@"))
        )
        .select("label", F.explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(*sum_by_label())
        .select(
            "tag",
            F.when(F.col("tag").startswith("#"), "hashtag")
            .otherwise("mention")
            .alias("kind"),
            "positive",
            "negative",
            positive_percent().alias("positive_pct"),
        )
    )
