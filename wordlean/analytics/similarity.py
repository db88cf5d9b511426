"""Cosine similarity between topics' word count vectors, per sentiment label.

A self join on word counts would emit a row for every pair of topics sharing a word, and common
words appear in all topics. Instead, the topic-by-word matrix is partitioned into topic blocks and
word shards, and each task multiplies the submatrices of one tile. The result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.operators.counts import count_words
from wordlean.operators.joins import LookupTable
from wordlean.operators.ranking import top_k
from wordlean.operators.tweets import filter_not_null, filter_labelled_tweets
from wordlean.session import pin, get_shuffle_partitions

_TILE_KEYS = ["label", "low_block", "high_block", "shard"]
_WORDS_PER_PRODUCT = 4_096


def _tile_dot_products(cells: DataFrame, k: int | None) -> DataFrame:
    """Compute non-zero topic dot products within each tile, emitting pairs in both directions.

    ``k`` prunes pairs that cannot be in either topic's top ``k``. Set it only when tiles contain
    complete topic vectors.
    """

    def multiply_tile(tile_key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        label, low_block, high_block, _ = tile_key
        row, topic_names = pd.factorize(cells["topic_name"])
        left = np.unique(row[cells["block"] == low_block])
        right = np.unique(row[cells["block"] == high_block])
        counts = cells["n"].to_numpy(float)
        norms = np.sqrt(np.bincount(row, counts**2))

        is_shared = cells["word"].duplicated(keep=False)
        row, counts = row[is_shared], counts[is_shared]
        chunk, column = np.divmod(
            pd.factorize(cells["word"][is_shared])[0], _WORDS_PER_PRODUCT
        )
        dots = np.zeros((len(left), len(right)))
        for indices in pd.Series(chunk).groupby(chunk).indices.values():
            matrix = np.zeros((len(topic_names), _WORDS_PER_PRODUCT))
            matrix[row[indices], column[indices]] = counts[indices]
            dots += matrix[left] @ matrix[right].T

        if k and min(dots.shape) > k:
            # Keep k + 1 to allow for the self-match, with a tolerance for ties after rounding.
            cosines = dots / np.outer(norms[left], norms[right])
            thresholds = [
                np.sort(cosines, axis).take([-k - 1], axis) for axis in (0, 1)
            ]
            dots[cosines < np.minimum(*thresholds) - 2e-9] = 0
        left_idx, right_idx = np.nonzero(
            np.triu(dots, 1) if low_block == high_block else dots
        )
        return pd.DataFrame(
            {
                "label": label,
                "topic_name": topic_names[
                    np.concatenate([left[left_idx], right[right_idx]])
                ],
                "other_topic": topic_names[
                    np.concatenate([right[right_idx], left[left_idx]])
                ],
                "dot": np.tile(dots[left_idx, right_idx], 2),
            }
        )

    tiles = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInPandas(
        multiply_tile, "label string, topic_name string, other_topic string, dot double"
    )


def topic_similarity(
    tweets: DataFrame,
    k: int = 5,
    topics_per_block: int = 1_000,
    cells_per_tile: int = 250_000,
) -> DataFrame:
    """Return the top ``k`` other topics per label and topic by cosine similarity of word counts.

    ``topics_per_block`` and ``cells_per_tile`` bound per-task memory and do not affect the result.
    """
    keys = ["label", "topic_name"]
    counts = pin(
        count_words(filter_labelled_tweets(filter_not_null(tweets, "topic_name")), keys)
    )
    norm = F.sqrt(F.sum(F.col("n").cast("double") ** 2))
    topics = LookupTable.of(
        counts.groupBy(*keys).agg(norm.alias("norm"), F.count("*").alias("n_cells")),
        n_topics=F.count("*"),
        n_cells=F.sum("n_cells"),
    )
    n_blocks = max(1, math.ceil(topics.totals.n_topics / topics_per_block))
    n_shards = max(
        1, math.ceil((topics.totals.n_cells or 0) / n_blocks / cells_per_tile)
    )
    cells = counts.select(
        "*",
        F.pmod(F.xxhash64("topic_name"), n_blocks).alias("block"),
        F.pmod(F.xxhash64("word"), n_shards).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner"),
    ).withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    partial_dots = _tile_dot_products(cells, k if n_shards == 1 else None)
    dots = partial_dots.groupBy(*keys, "other_topic").agg(F.sum("dot").alias("dot"))
    other_norms = topics.entries.select(
        "label",
        F.col("topic_name").alias("other_topic"),
        F.col("norm").alias("other_norm"),
    )
    cosine = F.col("dot") / (F.col("norm") * F.col("other_norm"))
    cosines = (
        dots.join(other_norms, ["label", "other_topic"])
        .join(topics.entries, keys)
        .select(*keys, "other_topic", cosine.alias("cosine"))
    )
    return top_k(
        cosines, keys, [F.round("cosine", 9).desc(), "other_topic"], k, "topic_rank"
    )
