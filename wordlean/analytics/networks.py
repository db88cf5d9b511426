"""Iterative algorithms on word graphs: PageRank centrality and polarity label propagation.

Edges are partitioned once and cached. Each iteration transfers and checkpoints only the scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import (
    NEGATIVE,
    POLAR_LABELS,
    POSITIVE,
    value_for_label,
    sum_by_label,
)
from wordlean.functions.text import words
from wordlean.operators.bags import build_vocabulary, per_word, cache_word_bags
from wordlean.operators.blocks import Chunk, word_blocks
from wordlean.operators.joins import LookupTable
from wordlean.operators.tweets import filter_labelled_tweets, with_label
from wordlean.session import pin, store


def _adjacent_word_edges(tweets: DataFrame) -> DataFrame:
    """Return edges between adjacent ``words``, weighted by count. Node keys are "label word"."""
    neighbour = F.get("words", F.col("position") + 1)
    pair = [
        F.least("word", neighbour).alias("a"),
        F.greatest("word", neighbour).alias("b"),
    ]
    edges = (
        filter_labelled_tweets(tweets)
        .select("label", words("text").alias("words"))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .where(F.col("word") != neighbour)
        .groupBy("label", *pair)
        .agg(F.count("*").alias("weight"))
    )
    endpoints = F.array(*[F.concat_ws(" ", "label", endpoint) for endpoint in "ab"])
    return store(edges).select(endpoints.alias("words"), "weight")


def _aggregate_neighbours(links: Chunk, offers: np.ndarray) -> np.ndarray:
    """Return each word's weighted sum of neighbour contributions and its weighted degree."""
    endpoints = links.ids.reshape(-1, 2)
    weights = links.columns["weight"].to_numpy()
    contributions = offers[endpoints[:, ::-1], 0] * weights[:, None]
    return np.column_stack(
        [np.bincount(links.ids, contributions.ravel()), links.per_word(weights)]
    )


def word_centrality(
    tweets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each word in its label's word adjacency graph."""
    links = _adjacent_word_edges(tweets)
    label = F.substring_index("word", " ", 1)
    nodes = LookupTable.of(
        per_word(links, F.sum("weight").alias("strength")).withColumn("label", label),
        **dict(zip(POLAR_LABELS, sum_by_label())),
    )

    # Scores are scaled by the label's node count N, so the update does not depend on N.
    scores = nodes.entries.select("word", "strength", F.lit(1.0).alias("score"))
    updated_cols = [
        F.col("sums")[1].cast("bigint").alias("strength"),
        (1 - damping + damping * F.col("sums")[0]).alias("score"),
    ]
    with word_blocks(links, nodes, 1) as blocks:
        for _ in range(iterations):
            contributions = scores.withColumn(
                "vector", F.array(F.col("score") / F.col("strength"))
            )
            scores = pin(
                blocks.per_word(contributions, _aggregate_neighbours, 2).select(
                    "word", *updated_cols
                )
            )

    n_nodes = value_for_label({name: nodes.totals[name] or 1 for name in POLAR_LABELS})
    return scores.withColumn("label", label).select(
        "label",
        F.substring_index("word", " ", -1).alias("word"),
        "strength",
        (F.col("score") / n_nodes).alias("score"),
    )


def _sum_tweet_mean_scores(tweets: Chunk, scores: np.ndarray) -> np.ndarray:
    """Sum the mean scores of the tweets containing each word."""
    return tweets.per_word(tweets.per_bag(scores)[:, 0] / tweets.sizes)


def polarity_propagation(tweets: DataFrame, iterations: int = 10) -> DataFrame:
    """Score each word from 0 to 1 using label propagation on the tweet-word bipartite graph.

    Positive tweets are clamped to 1 and negative ones to 0; all others are treated as unlabelled
    and start at 0.5. Each iteration sets every word to the mean of its tweets, then every
    unlabelled tweet to the mean of its words. Clamped tweets are pre-aggregated into two counts per
    word, so iterations process only the unlabelled ones.
    """
    seed_score = value_for_label({POSITIVE: 1.0, NEGATIVE: 0.0}).alias("fixed")
    seed_aggs = [
        F.count("fixed").alias("n_labelled"),
        F.sum(F.zeroifnull("fixed")).alias("value"),
    ]
    n_unlabelled = F.col("n_tweets") - F.col("n_labelled")
    initial_score = (F.col("value") + 0.5 * n_unlabelled) / F.col("n_tweets")
    with cache_word_bags(with_label(tweets), seed_score) as bags:
        vocabulary = build_vocabulary(bags, 1, *seed_aggs)
        unlabelled = bags.where(F.col("fixed").isNull())
        active_words = vocabulary.where(n_unlabelled > 0)
        scores = active_words.entries.select("word", initial_score.alias("score"))
        updated_score = ((F.col("value") + F.col("sums")[0]) / F.col("n_tweets")).alias(
            "score"
        )
        with word_blocks(unlabelled.select("words"), active_words, 1) as blocks:
            for _ in range(iterations - 1):
                score_vectors = scores.withColumn("vector", F.array("score"))
                sums = blocks.per_word(score_vectors, _sum_tweet_mean_scores, 1)
                scores = pin(
                    sums.join(active_words.entries, "word").select(
                        "word", updated_score
                    )
                )
    return vocabulary.entries.join(scores, "word", "left").select(
        "word",
        "n_tweets",
        "n_labelled",
        F.coalesce("score", initial_score).alias("score"),
    )
