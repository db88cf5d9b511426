"""Word embeddings and nearest-neighbour search for requested words.

Embeddings are computed by power iteration on the word co-occurrence matrix, which is never
materialized: starting from random vectors, each word's vector is repeatedly replaced by the mean of
its context vectors. Unlike Spark ML's Word2Vec, this never holds the full vocabulary on one machine.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import sum_by_label
from wordlean.functions.shares import positive_percent
from wordlean.functions.vectors import constant_vector, l2_norm, build_vector
from wordlean.models.neighbours import find_nearest_words
from wordlean.operators.bags import build_vocabulary, cache_word_bags
from wordlean.operators.blocks import Chunk, word_blocks
from wordlean.operators.joins import LookupTable
from wordlean.operators.polarity import get_distinct_requested_words
from wordlean.operators.tweets import with_label
from wordlean.session import pin

# Smooth each word's mean with this many zero-vector pseudo-observations. This stops chance
# co-occurrences of rare words from dominating the signal shared by frequent words.
_PRIOR_TWEETS = 20


def _mean_centre_vectors(vectors: DataFrame, dimensions: int) -> LookupTable:
    """Store and mean-centre ``word, n_tweets, vector`` rows so they do not collapse to the mean."""
    mean = build_vector(
        dimensions, "coalesce(sum(vector[{i}] * n_tweets) / sum(n_tweets), 0)"
    )
    table = LookupTable.of(vectors, mean=mean)
    centred = F.zip_with(
        "vector", constant_vector(table.totals.mean), lambda a, b: a - b
    )
    return table.select("word", "n_tweets", centred.alias("vector"))


def _sum_context_vectors(tweets: Chunk, vectors: np.ndarray) -> np.ndarray:
    """Sum tweet means per vocabulary word, minus its own contribution, and append its tweet count."""
    inverse_lengths = 1 / tweets.per_bag(tweets.known[:, None].astype(float)).clip(1)
    totals = tweets.per_word(*(tweets.per_bag(vectors) * inverse_lengths).T)
    self_contribution = tweets.per_word(*inverse_lengths.T) * vectors
    return np.column_stack(
        [totals - self_contribution, tweets.mentions() * tweets.known]
    )


def train_word_vectors(
    bags: DataFrame, vocabulary: DataFrame, dimensions: int = 32, iterations: int = 3
) -> DataFrame:
    """Train a ``vector`` per ``vocabulary`` word. More informative contexts give larger norms."""
    random_signs = build_vector(dimensions, "signum(xxhash64(word, {i}))").alias(
        "vector"
    )
    vectors = _mean_centre_vectors(
        vocabulary.select("word", "n_tweets", random_signs), dimensions
    )
    n_tweets = F.col("sums")[dimensions].cast("bigint")
    context_mean = build_vector(
        dimensions, f"sums[{{i}}] / (n_tweets + {_PRIOR_TWEETS})"
    ).alias("vector")
    with word_blocks(bags.select("words"), vectors, dimensions) as blocks:
        for _ in range(iterations):
            sums = blocks.per_word(
                vectors.entries, _sum_context_vectors, dimensions + 1
            )
            vocab_sums = sums.withColumn("n_tweets", n_tweets).where("n_tweets > 0")
            vectors = _mean_centre_vectors(
                vocab_sums.select("word", "n_tweets", context_mean), dimensions
            )
    return vectors.entries


def word_embedding_neighbours(
    tweets: DataFrame, requests: DataFrame, k: int = 5, dimensions: int = 32
) -> DataFrame:
    """Return each requested word's ``k`` nearest neighbours, with their tweet counts by label.

    All words that co-occur with another word are included. To reflect uncertainty in its direction,
    a neighbour seen in n tweets has its ``cosine`` shrunk by a factor of sqrt(n / (n + 1)).
    """
    with cache_word_bags(with_label(tweets), "label") as bags:
        flagged_bags = bags.withColumn("has_company", F.size("words") > 1)
        has_context = F.bool_or("has_company").alias("has_company")
        vocabulary = build_vocabulary(
            flagged_bags, 1, has_context, *sum_by_label()
        ).where("has_company")
        vectors = train_word_vectors(bags, vocabulary.entries, dimensions)
    # Apply shrinkage through an extra dimension that is zero for all query vectors.
    uncertainty = l2_norm("vector") / F.sqrt("n_tweets")
    candidates = pin(
        vectors.select("word", F.array_append("vector", uncertainty).alias("vector"))
    )
    requested_vectors = vectors.join(
        get_distinct_requested_words(requests), "word", "left_semi"
    )
    queries = pin(
        requested_vectors.select("word", F.array_append("vector", 0.0).alias("vector"))
    )
    polarity = vocabulary.select(
        F.col("word").alias("neighbour"), "positive", "negative"
    )
    return (
        polarity.join(pin(find_nearest_words(queries, candidates, k)), ["neighbour"])
        .select("word", "neighbour_rank", "neighbour", "cosine", "positive", "negative")
        .withColumn("positive_pct", positive_percent())
    )
