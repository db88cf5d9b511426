"""Test that sketch and sample estimates stay within their error bounds of the exact counts."""

import math
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START_TIME,
    Tweet,
    make_df,
    load_tweets,
    plain_label,
    reference_words,
    collect_sorted_rows,
    write_tables,
)
from wordlean.analytics.sketches import CountMinSketch, sampled_word_polarity
from wordlean.functions.labels import POLAR_LABELS
from wordlean.plans import sketches
from wordlean.sources.tables import read_tweets


@pytest.fixture(scope="module")
def wide_folder(tmp_path_factory):
    """Write synthetic tweets whose word cardinality far exceeds the sketches' capacity."""
    vocabulary = [
        "q" + "".join(letters) for letters in product(ascii_lowercase[:20], repeat=4)
    ]
    tweets = [
        Tweet(
            index,
            "Positive",
            " ".join(vocabulary[index::4000] + vocabulary[: 4000 // index]),
        )
        for index in range(1, 4000)
    ]
    requests = [
        (index, word, START_TIME) for index, word in enumerate(vocabulary[::97])
    ]
    tables = {"tweet_feed": tweets, "lookup_requests": requests}
    return write_tables(tmp_path_factory.mktemp("wide"), tables)


@pytest.fixture(params=["sample_folder", "awkward_folder", "wide_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_polar_tweets(folder):
    return [
        tweet for tweet in load_tweets(folder) if plain_label(tweet) in POLAR_LABELS
    ]


def counts_by_label(folder):
    counts = {label: Counter() for label in POLAR_LABELS}
    for tweet in load_polar_tweets(folder):
        counts[plain_label(tweet)].update(reference_words(tweet.text))
    return counts


def test_vocabulary_sizes(spark, folder):
    words_by_group = defaultdict(list)
    for tweet in load_polar_tweets(folder):
        for word in reference_words(tweet.text):
            words_by_group["all", plain_label(tweet), None].append(word)
            if tweet.topic_name is not None:
                words_by_group["topic", plain_label(tweet), tweet.topic_name].append(
                    word
                )
    rows = sketches.approx_vocabulary_size(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(words_by_group.keys())
    for row in rows:
        n_distinct = len(set(words_by_group[row[:3]]))
        assert row.n_words == len(words_by_group[row[:3]])
        assert abs(row.distinct_estimate - n_distinct) <= max(3, 0.05 * n_distinct)


def test_frequent_words(spark, folder):
    rows = sketches.approx_frequent_words(spark, folder).collect()
    for label, counts in counts_by_label(folder).items():
        total = counts.total()
        rows_by_word = {row.word: row for row in rows if row.label == label}
        assert {word for word, n in counts.items() if n >= 0.002 * total} <= set(
            rows_by_word
        )
        for word, row in rows_by_word.items():
            assert row.label_words == total
            assert counts[word] >= 0.001 * total
            assert abs(row.n_estimate - counts[word]) <= 0.0005 * total


def test_lookup_counts(spark, folder):
    terms = pq.read_table(f"{folder}/lookup_requests.parquet")["term"].to_pylist()
    requested_words = {(term or "").strip().lower() for term in terms} - {""}
    rows = sketches.approx_lookup_counts(spark, folder).collect()
    assert sorted(row.word for row in rows) == sorted(requested_words)
    for label, counts in counts_by_label(folder).items():
        error_bound = math.ceil(0.0001 * counts.total())
        errors = [row[f"{label}_estimate"] - counts[row.word] for row in rows]
        assert min(errors) >= 0
        assert sum(error <= error_bound for error in errors) >= 0.99 * len(rows)


def test_sketch_size_does_not_grow_with_vocabulary(spark):
    index = [(f"word{number}", 1, 2) for number in range(5000)]
    index = make_df(spark, index, "word string, positive bigint, negative bigint")
    assert CountMinSketch(depth=3, width=16).summarize(index).count() == 3 * 16


def test_length_quantiles(spark, folder):
    lengths_by_group = defaultdict(list)
    for tweet in load_polar_tweets(folder):
        if tweet.topic_name is not None:
            lengths_by_group[tweet.topic_name, plain_label(tweet)].append(
                len(reference_words(tweet.text))
            )
    rows = sketches.approx_length_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(lengths_by_group.keys())
    for row in rows:
        lengths = lengths_by_group[row[:2]]
        assert row.n_rows == len(lengths)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in lengths
            assert (
                sum(length <= value for length in lengths)
                >= (quantile - 0.005) * len(lengths) - 1
            )
            assert (
                sum(length < value for length in lengths)
                <= (quantile + 0.005) * len(lengths) + 1
            )


def test_sampled_estimates_are_within_tolerance_for_frequent_words(spark, folder):
    tweet_counts = Counter()
    positive_counts = Counter()
    for tweet in set(load_polar_tweets(folder)):
        distinct_words = set(reference_words(tweet.text))
        tweet_counts.update(distinct_words)
        positive_counts.update(
            distinct_words if plain_label(tweet) == "positive" else ()
        )
    rows_by_word = {
        row.word: row for row in sketches.sampled_word_polarity(spark, folder).collect()
    }
    assert all(
        row.n_sampled <= tweet_counts[word] for word, row in rows_by_word.items()
    )
    within_tolerance = [
        abs(rows_by_word[word].n_sampled - n / 10) <= 1.2 * math.sqrt(n)
        and abs(
            rows_by_word[word].positive_pct_estimate - positive_counts[word] / n * 100
        )
        <= 200 / math.sqrt(rows_by_word[word].n_sampled)
        for word, n in tweet_counts.items()
        if n >= 200
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_sampling_is_independent_of_partitioning_and_duplicates(spark, sample_folder):
    tweets_df = read_tweets(spark, sample_folder)
    shuffled_df = tweets_df.union(tweets_df).repartition(5)
    assert collect_sorted_rows(sampled_word_polarity(tweets_df)) == collect_sorted_rows(
        sampled_word_polarity(shuffled_df)
    )
