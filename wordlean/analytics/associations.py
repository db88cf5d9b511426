"""Word co-occurrence analysis: frequent pairs and communities of strongly associated words.

Exact pair counts are computed with frequent-itemset mining techniques instead of a self join:

* duplicate tweets and tweets with the same word set are collapsed into one weighted row;
* words below the support threshold are pruned first, and the rest are encoded as ids;
* long texts are split into stripes and distributed across the cluster to avoid straggler tasks;
* pairs are partially aggregated before the shuffle, so a frequent pair costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import POLAR_LABELS, value_for_label, sum_by_label
from wordlean.functions.shares import positive_percent
from wordlean.operators.graphs import connected_components
from wordlean.operators.joins import LookupTable, join_lookup
from wordlean.operators.tokens import (
    explode_token_counts,
    explode_words,
    remove_stop_words,
)
from wordlean.operators.tweets import deduplicate_with_counts, filter_labelled_tweets
from wordlean.session import pin

_STRIPE_WIDTH = 64


def _frequent_words(word_counts: DataFrame, min_support: int) -> LookupTable:
    """Keep words whose ``n_rows`` is at least ``min_support`` and assign each an ``id``."""
    frequent = word_counts.where(F.col("n_rows") >= min_support)
    return LookupTable.of(frequent.withColumn("id", F.monotonically_increasing_id()))


def _count_pairs(
    tweets: DataFrame,
    vocabulary: LookupTable,
    join_keys: Sequence[str],
    min_support: int,
    max_ratio: float | None = None,
) -> DataFrame:
    """Count the word pairs that co-occur in at least ``min_support`` rows.

    Returns ``id_a, n_a, id_b, n_b`` and the co-occurrence count ``n_both``. Word a is the less
    frequent one. If ``max_ratio`` is set, word b is at most that many times as frequent.
    """
    weighted = deduplicate_with_counts(tweets.select("tweet_id", "label", "text"))
    route = vocabulary.route_by(F.col("n_rows"), join_keys)
    baskets = (
        route.join(explode_words(weighted, distinct=True), vocabulary.entries)
        .groupBy("tweet_id", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("n_rows", "id"))).alias("items"))
        .where(F.size("items") >= 2)
    )
    # A stripe is a basket suffix. Each of its first _STRIPE_WIDTH words pairs with all later words.
    starts = F.sequence(F.lit(1), F.size("items") - 1, F.lit(_STRIPE_WIDTH))
    stripes = (
        baskets.withColumn("start", F.explode(starts))
        .withColumn("items", F.slice("items", F.col("start"), F.size("items")))
        .groupBy(F.col("items.id").alias("ids"), F.col("items.n_rows").alias("sizes"))
        .agg(F.sum("copies").alias("copies"))
    )
    pairs = (
        stripes.select(
            "*", F.posexplode(F.slice("ids", 1, _STRIPE_WIDTH)).alias("a", "id_a")
        )
        .select("*", F.posexplode("ids").alias("b", "id_b"))
        .where(F.col("a") < F.col("b"))
        .withColumns({"n_a": F.get("sizes", "a"), "n_b": F.get("sizes", "b")})
    )
    if max_ratio is not None:
        pairs = pairs.where(F.col("n_b") <= max_ratio * F.col("n_a"))
    return (
        pairs.groupBy("id_a", "n_a", "id_b", "n_b")
        .agg(F.sum("copies").alias("n_both"))
        .where(F.col("n_both") >= min_support)
    )


def word_associations(tweets: DataFrame, min_support: int = 5) -> DataFrame:
    """Return each label's word pairs that co-occur in at least ``min_support`` rows.

    ``lift`` is the ratio of the observed count to the count expected under independence.
    """
    labelled = filter_labelled_tweets(tweets)
    keys = ["label", "word"]
    grouped = explode_words(labelled, distinct=True).groupBy(*keys)
    vocabulary = _frequent_words(grouped.agg(F.count("*").alias("n_rows")), min_support)
    pairs = pin(_count_pairs(labelled, vocabulary, keys, min_support))
    lookup_a = vocabulary.select(
        "label", F.col("id").alias("id_a"), F.col("word").alias("word_a")
    )
    lookup_b = vocabulary.select(
        F.col("id").alias("id_b"), F.col("word").alias("word_b")
    )
    word_pairs = lookup_b.join(lookup_a.join(pairs, ["id_a"]), ["id_b"])

    [totals] = labelled.agg(*sum_by_label()).collect()
    label_rows = value_for_label(
        {label: float(totals[label] or 0) for label in POLAR_LABELS}
    )
    in_order = F.col("word_a") < F.col("word_b")
    return word_pairs.select(
        "label",
        F.least("word_a", "word_b").alias("word_a"),
        F.greatest("word_a", "word_b").alias("word_b"),
        "n_both",
        F.when(in_order, F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"),
        F.when(in_order, F.col("n_b")).otherwise(F.col("n_a")).alias("n_b"),
        (
            F.col("n_both") * label_rows / (F.col("n_a").cast("double") * F.col("n_b"))
        ).alias("lift"),
    )


def word_communities(
    tweets: DataFrame, min_support: int = 3, max_union_ratio: int = 10
) -> DataFrame:
    """Group co-occurring words into communities, each with its size and positive percentage.

    Two words share an edge if they co-occur in at least ``min_support`` rows and their Jaccard
    similarity is at least ``1 / max_union_ratio``. Each connected component is a community, named
    after its alphabetically first word.
    """
    labelled = filter_labelled_tweets(tweets)
    word_counts = (
        remove_stop_words(explode_token_counts(labelled))
        .groupBy("word")
        .agg(F.count("*").alias("n_rows"), *sum_by_label(F.col("times")))
    )
    vocabulary = _frequent_words(word_counts, min_support)
    n_union = F.col("n_a") + F.col("n_b") - F.col("n_both")
    edges = (
        _count_pairs(
            labelled, vocabulary, ["word"], min_support, max_ratio=max_union_ratio
        )
        .where(F.col("n_both") * max_union_ratio >= n_union)
        .select("id_a", "id_b")
    )
    members = pin(connected_components(edges).join(vocabulary.entries, "id"))
    communities = members.groupBy("component").agg(
        F.min("word").alias("community"),
        F.count("*").alias("n_members"),
        positive_percent(F.sum("positive"), F.sum("negative")).alias(
            "community_positive_pct"
        ),
    )
    return join_lookup(members, communities, ["component"]).select(
        "word", "community", "n_members", "community_positive_pct"
    )
