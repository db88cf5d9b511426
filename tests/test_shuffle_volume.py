"""Test that per-iteration shuffle volume scales with vocabulary size rather than tweet count."""

import random
from itertools import product

import pytest

from tests.support import Tweet, make_df
from wordlean.analytics import networks
from wordlean.models import clusters, embeddings, themes
from wordlean.models.convergence import ConvergenceError
from wordlean.operators import blocks
from wordlean.operators.bags import build_vocabulary, cache_word_bags

pytestmark = pytest.mark.usefixtures("tables_too_large_to_broadcast")

# Synthetic vocabulary and tweets for these tests.
WORDS = ["z" + "".join(letters) for letters in product("bcdfg", repeat=3)]
N_TWEETS = 2000


@pytest.fixture(scope="module")
def tweets(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.sample(WORDS, 20)) for _ in range(N_TWEETS)]
    return make_df(
        spark, [Tweet(index, "Negative", text) for index, text in enumerate(texts)]
    )


def shuffle_bytes_per_iteration(spark, run):
    """Return the shuffle bytes written by ``run(2)`` minus those written by ``run(1)``."""
    spark_context = spark._jsc.sc()

    def get_total_shuffle_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    totals = [get_total_shuffle_bytes()]
    for n_iterations in (1, 2):
        run(n_iterations)
        totals.append(get_total_shuffle_bytes())
    return totals[2] - 2 * totals[1] + totals[0]


@pytest.mark.parametrize("mentions_per_chunk", [100, 10**6])
def test_block_sums_are_independent_of_chunk_size(
    spark, monkeypatch, mentions_per_chunk
):
    monkeypatch.setattr(blocks, "_MENTIONS_PER_CHUNK", mentions_per_chunk)
    bags = [random.Random(index).sample(WORDS, index % 9) for index in range(300)]
    values = {word: index for index, word in enumerate(WORDS) if index % 4}
    bags_df = spark.createDataFrame(
        list(enumerate(bags)), "id int, words array<string>"
    )
    vectors_df = spark.createDataFrame(
        [(word, [n]) for word, n in values.items()], ["word", "vector"]
    )
    with blocks.word_blocks(bags_df, build_vocabulary(bags_df, 1), 1) as word_blocks:
        by_bag = word_blocks.per_bag(vectors_df, blocks.Chunk.per_bag, "id").collect()
        by_word = word_blocks.per_word(
            vectors_df, lambda c, v: c.per_word(*c.per_bag(v).T), 1
        ).collect()
    sums = {
        i: sum(values.get(word, 0) for word in bag) for i, bag in enumerate(bags) if bag
    }
    assert dict(by_bag) == {index: [total] for index, total in sums.items()}
    assert dict(by_word) == {
        word: [sum(total for index, total in sums.items() if word in bags[index])]
        for word in set().union(*bags)
    }


def test_theme_iteration_does_not_shuffle_tweets(spark, tweets):
    def run(n_iterations):
        with pytest.raises(ConvergenceError):
            themes.sentiment_themes(
                tweets, k=3, tolerance=-1e9, max_iterations=n_iterations
            )

    assert shuffle_bytes_per_iteration(spark, run) < 300 * len(WORDS)


def test_clustering_iteration_does_not_shuffle_distances(spark, tweets):
    def run(n_iterations):
        with pytest.raises(ConvergenceError):
            clusters.complaint_clusters(
                tweets, tolerance=-1, max_iterations=n_iterations
            )

    assert shuffle_bytes_per_iteration(spark, run) < 160 * N_TWEETS


def test_embedding_iteration_does_not_shuffle_tweets(spark, tweets):
    def run(n_iterations):
        with cache_word_bags(tweets) as bags_df:
            embeddings.train_word_vectors(
                bags_df, build_vocabulary(bags_df, 1).entries, 8, n_iterations
            )

    assert shuffle_bytes_per_iteration(spark, run) < 500 * len(WORDS)


def test_centrality_iteration_shuffle_does_not_grow_with_partition_count(
    spark, tweets, configure
):
    configure("spark.sql.shuffle.partitions", "40")
    shuffle_bytes = shuffle_bytes_per_iteration(
        spark, lambda n: networks.word_centrality(tweets, n)
    )
    assert shuffle_bytes < 400 * len(WORDS)
