"""Tokenize a ``text`` column into rows of words. The other columns are repeated on every row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.stop_words import STOP_WORDS
from wordlean.functions.text import (
    normalize_key,
    is_stop_word,
    normalize,
    tokens,
    without_stop_words,
)
from wordlean.operators.joins import LookupTable


def normalize_text(records: DataFrame) -> DataFrame:
    """Lowercase ``text`` and blank out everything except ASCII letters and whitespace."""
    return records.withColumn("text", normalize("text"))


def explode_tokens(records: DataFrame, distinct: bool = False) -> DataFrame:
    """Explode ``text`` into one ``word`` row per token, optionally deduplicated per record."""
    token_array = F.array_distinct(tokens("text")) if distinct else tokens("text")
    return records.withColumn("word", F.explode(token_array)).drop("text")


def remove_stop_words(
    occurrences: DataFrame, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Drop the rows whose ``word`` is one of ``stop_words``."""
    return occurrences.where(~is_stop_word("word", stop_words))


def explode_words(
    records: DataFrame, distinct: bool = False, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Like ``explode_tokens``, with stop words removed."""
    return remove_stop_words(explode_tokens(records, distinct), stop_words)


def explode_words_with_marker(records: DataFrame, *extra_words: Column) -> DataFrame:
    """Like ``explode_words``, plus one marker row with a null ``word`` for every record.

    One aggregation can then count records along with words, and keep records that have no words.
    Each value in ``extra_words`` is treated as an additional word of its record.
    """
    tokens_with_marker = F.concat(
        F.array(F.lit(None).cast("string"), *extra_words), tokens("text")
    )
    return (
        records.withColumn("word", F.explode(tokens_with_marker))
        .where(F.col("word").isNull() | ~is_stop_word("word"))
        .drop("text")
    )


def explode_token_counts(records: DataFrame) -> DataFrame:
    """Explode ``text`` into ``word, times``: each distinct token and its count in the record.

    Counts are computed as run lengths in the sorted token array, which avoids a shuffle.
    """
    sorted_tokens = F.col("sorted_tokens")
    run_bounds = F.filter(
        F.sequence(F.lit(0), F.size(sorted_tokens)),
        lambda index: ~F.get(sorted_tokens, index).eqNullSafe(
            F.get(sorted_tokens, index - 1)
        ),
    )
    return (
        records.withColumn("sorted_tokens", F.sort_array(tokens("text")))
        .withColumn("run_bounds", run_bounds)
        .select("*", F.posexplode_outer("run_bounds").alias("run", "run_start"))
        .where(F.col("run_start") < F.size(sorted_tokens))
        .select(
            *[name for name in records.columns if name != "text"],
            F.get(sorted_tokens, "run_start").alias("word"),
            (F.get("run_bounds", F.col("run") + 1) - F.col("run_start"))
            .cast("bigint")
            .alias("times"),
        )
    )


def remove_custom_stop_words(
    occurrences: DataFrame, custom_stop_words: DataFrame
) -> DataFrame:
    """Drop the ``topic_name, word`` rows that match ``custom_stop_words``.

    A stop word with a null topic applies to every row; otherwise the topic must match exactly.
    """
    stop_word_lookup = LookupTable.of(
        custom_stop_words.select(
            normalize_key("word").alias("word"), "topic_name"
        ).distinct()
    )
    global_stop_words = stop_word_lookup.where(F.col("topic_name").isNull()).select(
        "word"
    )
    filtered_df = global_stop_words.join(occurrences, ["word"], "left_anti")
    return stop_word_lookup.join(filtered_df, ["word", "topic_name"], "left_anti")


def tokenize(records: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``normalized`` form, ``words`` and stop word count ``n_stopped``."""
    return (
        records.withColumns({"normalized": normalize("text"), "tokens": tokens("text")})
        .withColumn("words", without_stop_words("tokens"))
        .withColumn("n_stopped", F.size("tokens") - F.size("words"))
        .drop("text", "tokens")
    )
