"""Latent tweet themes, modelled as a mixture of word distributions and fitted by EM.

Tweets are too short to mix many themes, so the model assumes one per tweet. Half of a tweet's words
come from that theme and half from a background distribution, which keeps common words out of the
themes. EM is initialized from seed words with dissimilar vectors. The model has one row per word.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import sum_by_label
from wordlean.functions.shares import positive_percent
from wordlean.functions.vectors import constant_vector, l2_norm, build_vector
from wordlean.models.convergence import ConvergenceError
from wordlean.models.embeddings import train_word_vectors
from wordlean.operators.bags import build_vocabulary, cache_word_bags
from wordlean.operators.blocks import Chunk, WordBlocks, word_blocks
from wordlean.operators.joins import LookupTable
from wordlean.operators.ranking import top_k
from wordlean.operators.tweets import with_label
from wordlean.session import pin

_SEED_DIMENSIONS = 16
# Pseudo-count that smooths each word's lift, split across themes in proportion to their shares.
_PRIOR_TWEETS = 5


def _init_evidence(bags: DataFrame, vocabulary: DataFrame, k: int) -> DataFrame:
    """Initialize each word's evidence ``vector`` from its cosine similarity to ``k`` seed words.

    Seeds are chosen greedily from all words, favouring a large norm and distance from earlier seeds.
    """

    def cosine_similarity(unit_vector: list[float]) -> Column:
        return (
            F.expr(
                " + ".join(f"vector[{i}] * {x:.9e}" for i, x in enumerate(unit_vector))
            )
            / norm
        )

    norm, cosines = F.col("length"), []
    vectors = train_word_vectors(bags, vocabulary, _SEED_DIMENSIONS, iterations=2)
    vectors = pin(vectors.withColumn("length", l2_norm("vector"))).where(norm > 0)
    for _ in range(k):
        novelty = norm * (1 - F.array_max(F.array(F.lit(0.0), *cosines)))
        seed = (
            vectors.withColumn("novelty", novelty)
            .orderBy(F.desc("novelty"), "word")
            .first()
        )
        cosines.append(
            cosine_similarity([x / seed.length for x in seed.vector])
            if seed
            else F.lit(0.0)
        )
    shrinkage = F.col("n_tweets") / (F.col("n_tweets") + _PRIOR_TWEETS)
    evidence = F.array(*[shrinkage * value for value in cosines])
    return vectors.select("word", "n_tweets", evidence.alias("vector"))


def _infer_mixtures(
    tweets: Chunk, evidence: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tweet's theme probabilities and log-likelihood gain over the background model."""
    scores = tweets.per_bag(evidence)
    max_scores = scores.max(axis=1)
    odds = np.exp(scores - max_scores[:, None])
    normalizer = odds.sum(axis=1)
    return odds / normalizer[:, None], max_scores + np.log(normalizer / scores.shape[1])


def _compute_expected_counts(tweets: Chunk, evidence: np.ndarray) -> np.ndarray:
    """Return each word's expected tweet count per theme, share of the gain and total tweet count."""
    mixtures, gains = _infer_mixtures(tweets, evidence)
    return np.column_stack(
        [tweets.per_word(*mixtures.T, gains / tweets.sizes), tweets.mentions()]
    )


def _run_em_step(
    blocks: WordBlocks, prev_model: DataFrame, k: int
) -> tuple[DataFrame, float]:
    """Return the updated model and the previous model's mean log-likelihood gain per word.

    A model holds expected ``counts``, ``lifts`` and an evidence ``vector``, by word and theme.
    """
    sums = F.col("sums")
    word_stats = LookupTable.of(
        blocks.per_word(prev_model, _compute_expected_counts, k + 2).select(
            "word",
            F.slice(sums, 1, k).alias("counts"),
            sums[k].alias("gain"),
            sums[k + 1].cast("bigint").alias("n_tweets"),
        ),
        shares=build_vector(k, "greatest(sum(counts[{i}]) / sum(n_tweets), 1e-12)"),
        gain=F.sum("gain") / F.sum("n_tweets"),
    )
    lift = f"(counts[{{i}}] / shares[{{i}}] + {_PRIOR_TWEETS}) / (n_tweets + {_PRIOR_TWEETS})"
    model = (
        word_stats.entries.withColumn(
            "shares", constant_vector(word_stats.totals.shares)
        )
        .withColumn("lifts", build_vector(k, lift))
        .withColumn("vector", build_vector(k, "ln((1 + lifts[{i}]) / 2)"))
    )
    return model, word_stats.totals.gain or 0.0


def _fit_themes(
    blocks: WordBlocks,
    initial_model: DataFrame,
    k: int,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    model = _run_em_step(blocks, initial_model, k)[0]
    gain = -math.inf
    for _ in range(max_iterations):
        prev_gain = gain
        model, gain = _run_em_step(blocks, model, k)
        if gain - prev_gain <= tolerance * abs(gain):
            return model
    raise ConvergenceError(
        f"the themes were still improving after {max_iterations} iterations"
    )


def _get_top_words(model: DataFrame, n_words: int) -> DataFrame:
    """Return each theme's ``top_words`` by contribution to its divergence from the background."""
    score = F.col("n") * F.log(F.get("lifts", "theme_id"))
    scored = model.select("*", F.posexplode("counts").alias("theme_id", "n"))
    scored = scored.select("theme_id", "word", score.alias("score"))
    return (
        top_k(scored, ["theme_id"], [F.desc("score"), "word"], n_words, "place")
        .groupBy("theme_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "top_words"
            )
        )
    )


def sentiment_themes(
    tweets: DataFrame,
    k: int = 12,
    n_words: int = 10,
    tolerance: float = 0.02,
    max_iterations: int = 200,
) -> DataFrame:
    """Return one row per theme with its top words and total, positive and negative tweet counts.

    Each tweet is weighted by its probability of belonging to the theme. The full vocabulary is
    used. EM stops once the relative improvement in log-likelihood gain is at most ``tolerance``.
    """
    with cache_word_bags(with_label(tweets), "label") as bags:
        initial_model = LookupTable.of(
            _init_evidence(bags, build_vocabulary(bags, 1).entries, k)
        )
        with word_blocks(bags.select("label", "words"), initial_model, k) as blocks:
            model = _fit_themes(
                blocks, initial_model.entries, k, tolerance, max_iterations
            )
            theme_counts = pin(
                blocks.per_bag(model, lambda *args: _infer_mixtures(*args)[0], "label")
                .select(
                    "label", F.posexplode_outer("values").alias("theme_id", "share")
                )
                .groupBy("theme_id")
                .agg(F.sum("share").alias("n_tweets"), *sum_by_label(F.col("share")))
            )
    summary = _get_top_words(model, n_words).join(theme_counts, "theme_id")
    return summary.withColumn("positive_pct", positive_percent())
