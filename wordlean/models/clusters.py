"""K-means clustering of negative tweets on L2-normalized word-count vectors.

Centroids are stored as a table with one row per word, and vectors are assigned by joining to it, so
the vocabulary is neither capped nor collected. Spark ML's k-means is not used because it holds the
centroids on one machine, its initialization depends on partitioning, and on short texts it tends to
produce one giant cluster. Here centroids are seeded from the most frequent words and all sums are
exact, so results are deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import NEGATIVE
from wordlean.functions.vectors import constant_vector, build_vector
from wordlean.models.convergence import ConvergenceError
from wordlean.operators.blocks import Chunk, WordBlocks, word_blocks
from wordlean.operators.joins import LookupTable
from wordlean.operators.tokens import explode_token_counts, remove_stop_words
from wordlean.operators.tweets import deduplicate_tweets, filter_labelled_tweets
from wordlean.session import estimate_cache_partitions, cached, pin, store

# Weights are integer multiples of 1 / _FIXED_POINT_SCALE, so the dot product of two unit vectors
# just fits in 64 bits.
_FIXED_POINT_SCALE = 2**31
_MAX_CLUSTER_FRACTION = 0.55
_MIN_USED_CLUSTER_FRACTION = 0.75
_MIN_VECTORS_PER_CLUSTER = 50


@dataclass(frozen=True)
class _ClusterSizes:
    """Number of tweets and distinct vectors in each cluster."""

    n_tweets: list[int]
    n_vectors: list[int]

    @classmethod
    def of(cls, assignments: DataFrame, k: int) -> _ClusterSizes:
        rows = (
            assignments.groupBy("cluster_id")
            .agg(F.sum("copies"), F.count("*"))
            .collect()
        )
        counts_by_cluster = {cluster: counts for cluster, *counts in rows}
        return cls(
            *map(
                list,
                zip(*(counts_by_cluster.get(cluster, (0, 0)) for cluster in range(k))),
            )
        )

    def splits(self) -> dict[int, int]:
        """Map each cluster to reseed to the large cluster it will split; empty if balanced."""
        k = len(self.n_vectors)
        total = sum(self.n_vectors)
        by_size = sorted(range(k), key=self.n_vectors.__getitem__)
        n_empty = self.n_vectors.count(0)
        too_few_clusters = k - n_empty < min(
            math.ceil(_MIN_USED_CLUSTER_FRACTION * k), total // _MIN_VECTORS_PER_CLUSTER
        )
        max_size = max(_MAX_CLUSTER_FRACTION, 2 / k) * total + _MIN_VECTORS_PER_CLUSTER
        if not too_few_clusters and max(self.n_vectors) <= max_size:
            return {}
        return dict(zip(by_size[: max(1, n_empty)], reversed(by_size[n_empty:])))


def _build_unit_vectors(tweets: DataFrame) -> DataFrame:
    """Return distinct ``words``, L2-normalized ``weights`` and their hash per tweet with words."""
    # Taking the square root of an exact ratio gives identical weights for proportional counts.
    weights = F.transform(
        "terms.times", lambda count: F.sqrt(count * count / F.col("squares"))
    )
    return (
        remove_stop_words(explode_token_counts(tweets.select("tweet_id", "text")))
        .groupBy("tweet_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "times"))).alias("terms"),
            F.sum("times").cast("int").alias("n_words"),
            F.sum(F.col("times") * F.col("times")).alias("squares"),
        )
        .select(
            "tweet_id",
            "n_words",
            F.col("terms.word").alias("words"),
            weights.alias("weights"),
        )
        .withColumn("vector_id", F.xxhash64("words", "weights"))
    )


def _explode_terms(vectors: DataFrame, *keys: str) -> DataFrame:
    return vectors.select(
        *keys, F.inline(F.arrays_zip("words", "weights")).alias("word", "weight")
    )


def _init_centroids(terms: DataFrame, k: int) -> LookupTable:
    """Build one-hot centroids from the ``k`` most frequent words, with a row for every word."""
    counts = pin(terms.groupBy("word").count())
    seeds = [row.word for row in counts.orderBy(F.desc("count"), "word").take(k)]
    seed_position = F.array_position(F.lit(seeds).cast("array<string>"), F.col("word"))
    means = build_vector(k, f"if(place = {{i}} + 1, {_FIXED_POINT_SCALE}L, 0L)").alias(
        "means"
    )
    return LookupTable.stored(
        counts.withColumn("place", seed_position).select("word", "count", means)
    )


def _sum_by_cluster(
    vectors: DataFrame, assignments: DataFrame, value: Column
) -> DataFrame:
    """Sum ``value`` over each word's tweets into a ``sums`` map keyed by cluster."""
    assigned_vectors = vectors.join(
        assignments.select("vector_id", "cluster_id"), "vector_id"
    )
    return (
        _explode_terms(assigned_vectors, "cluster_id", "copies")
        .groupBy("word", "cluster_id")
        .agg(F.sum(value * F.col("copies")).alias("amount"))
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cluster_id", "amount"))).alias(
                "sums"
            )
        )
    )


def _compute_centroids(
    vectors: DataFrame, assignments: DataFrame, sizes: _ClusterSizes
) -> DataFrame:
    """Compute mean word weights per cluster. Reseeded clusters copy the centroid they split."""
    k, splits = len(sizes.n_tweets), sizes.splits()
    sources = [splits.get(cluster, cluster) for cluster in range(k)]
    means = [
        f"sums[{source}] div {max(sizes.n_tweets[source], 1)}" for source in sources
    ]
    sums = _sum_by_cluster(
        vectors,
        assignments,
        F.rint(F.col("weight") * _FIXED_POINT_SCALE).cast("decimal(10,0)"),
    )
    return store(
        sums.select(
            "word",
            F.array(*[F.zeroifnull(F.expr(mean)) for mean in means]).alias("means"),
        )
    )


def _dot_products(chunk: Chunk, centres: np.ndarray) -> np.ndarray:
    """Compute all vector-centroid dot products, in fixed point if ``centres`` holds integers."""
    weights = chunk.columns["weights"].flatten().to_numpy()
    if np.issubdtype(centres.dtype, np.integer):
        weights = np.rint(weights * _FIXED_POINT_SCALE).astype(np.int64)
    return chunk.per_bag(centres, weights)


def _assign_clusters(
    blocks: WordBlocks, centres: DataFrame, k: int, salt: int
) -> DataFrame:
    """Assign each vector its nearest ``cluster_id``; ``is_nearest`` flags that centroid and any ties.

    Ties are broken by a salted hash of the vector, so two identical centroids split a cluster.
    """
    [(squared_norms,)] = centres.agg(
        build_vector(k, "coalesce(sum(means[{i}] * means[{i}]), 0)")
    ).collect()
    candidates = build_vector(
        k, f"struct(distances[{{i}}], xxhash64(vector_id, {salt}, {{i}}), {{i}} AS id)"
    )
    return (
        blocks.per_bag(
            centres.withColumnRenamed("means", "vector"),
            _dot_products,
            "vector_id",
            "copies",
        )
        .withColumnRenamed("values", "dots")
        .withColumn(
            "halves",
            constant_vector(
                [squared_norm // 2 for squared_norm in squared_norms], "bigint"
            ),
        )
        .select(
            "vector_id",
            "copies",
            build_vector(k, "halves[{i}] - dots[{i}]").alias("distances"),
        )
        .withColumn("cluster_id", F.array_min(candidates)["id"])
        .withColumn(
            "is_nearest", build_vector(k, "distances[{i}] = distances[cluster_id]")
        )
        .drop("distances")
    )


def _fit_kmeans(
    vectors: DataFrame,
    blocks: WordBlocks,
    initial_centroids: DataFrame,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Return balanced assignments where at most ``tolerance`` of tweets have a closer centroid."""
    k = blocks.width
    has_closer_centroid = ~F.get("is_nearest", "last_id")
    assignments = store(
        _assign_clusters(blocks, initial_centroids, k, salt=0).drop("is_nearest")
    )
    for iteration in range(1, max_iterations + 1):
        sizes = _ClusterSizes.of(assignments, k)
        new_assignments = store(
            _assign_clusters(
                blocks, _compute_centroids(vectors, assignments, sizes), k, iteration
            )
            .join(
                assignments.select("vector_id", F.col("cluster_id").alias("last_id")),
                "vector_id",
            )
            .select(
                *assignments.columns[:3], has_closer_centroid.alias("was_misplaced")
            )
        )
        [(n_misassigned,)] = (
            new_assignments.where("was_misplaced").agg(F.sum("copies")).collect()
        )
        if not sizes.splits() and (n_misassigned or 0) <= tolerance * sum(
            sizes.n_tweets
        ):
            return assignments.select("vector_id", "copies", "cluster_id")
        assignments = new_assignments
    raise ConvergenceError(f"k-means had not settled after {max_iterations} iterations")


def _add_centroid_distances(
    vectors: DataFrame, blocks: WordBlocks, assignments: DataFrame
) -> DataFrame:
    """Add the exact squared ``distance`` from each vector to its cluster's centroid."""
    k, cluster_id = blocks.width, F.col("cluster_id")
    sizes = constant_vector(
        max(size, 1) for size in _ClusterSizes.of(assignments, k).n_tweets
    )
    means = build_vector(k, "coalesce(sums[{i}], 0) / sizes[{i}]").alias("vector")
    sums = _sum_by_cluster(vectors, assignments, F.col("weight")).withColumn(
        "sizes", sizes
    )
    centroids = store(sums.select("word", means))
    squared_norms = build_vector(k, "coalesce(sum(vector[{i}] * vector[{i}]), 0)")
    distance = (
        1
        - 2 * F.col("values")[cluster_id]
        + constant_vector(centroids.agg(squared_norms).first()[0])[cluster_id]
    )
    return (
        blocks.per_bag(centroids, _dot_products, "vector_id")
        .join(assignments, "vector_id")
        .select(
            *assignments.columns, F.greatest(distance, F.lit(0.0)).alias("distance")
        )
    )


def complaint_clusters(
    tweets: DataFrame, k: int = 20, tolerance: float = 0.045, max_iterations: int = 200
) -> DataFrame:
    """Return the ``cluster_id`` and squared ``distance`` for each negative tweet that has words.

    At most a ``tolerance`` fraction of tweets are closer to another cluster's centroid than to
    their own. Raises ``ConvergenceError`` if k-means does not converge within ``max_iterations``.
    """
    vectors = store(
        _build_unit_vectors(
            deduplicate_tweets(filter_labelled_tweets(tweets, [NEGATIVE]))
        )
    )
    vector_aggs = [F.first(name).alias(name) for name in ("words", "weights")]
    distinct_vectors = vectors.groupBy("vector_id").agg(
        F.count("*").alias("copies"), *vector_aggs
    )
    with cached(
        distinct_vectors.repartition(estimate_cache_partitions(vectors), "vector_id")
    ) as distinct_vectors:
        initial_centroids = _init_centroids(_explode_terms(distinct_vectors), k)
        with word_blocks(distinct_vectors, initial_centroids, k) as blocks:
            assignments = _fit_kmeans(
                distinct_vectors,
                blocks,
                initial_centroids.entries,
                tolerance,
                max_iterations,
            )
            cluster_lookup = LookupTable.of(
                _add_centroid_distances(distinct_vectors, blocks, assignments)
            )
    clustered_tweets = cluster_lookup.join(
        vectors.drop("words", "weights"), ["vector_id"], key_rows="copies"
    )
    return clustered_tweets.select("tweet_id", "n_words", "cluster_id", "distance")
