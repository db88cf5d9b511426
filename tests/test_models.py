"""Test the models against brute-force references, held-out tweets and synthetic data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    START_TIME,
    Tweet,
    assert_matches_sql,
    assert_rows,
    make_df,
    load_tweets,
    plain_label,
    reference_words,
    collect_sorted_rows,
    get_reference_sql,
    write_tables,
)
from wordlean.analytics.similarity import topic_similarity
from wordlean.functions.labels import ALL_LABELS, POLAR_LABELS
from wordlean.jobs.tweets import classify, train_classifier
from wordlean.models import (
    clusters,
    embeddings,
    logistic,
    naive_bayes,
    neighbours,
    themes,
)
from wordlean.models.convergence import ConvergenceError
from wordlean.plans import models
from wordlean.sources.tables import REQUESTS_SCHEMA, read_tweets

# Three disjoint synthetic vocabularies, keyed by label. Words of different labels never co-occur.
WORDS_BY_LABEL = {
    label: [stem + suffix for suffix in "abcdefghijkl"]
    for label, stem in [("Positive", "joy"), ("Negative", "woe"), ("Neutral", "meh")]
}


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(0)
    labels = rng.choices(list(WORDS_BY_LABEL), k=900)
    tweets = [
        Tweet(
            index,
            label,
            " ".join(rng.choices([*WORDS_BY_LABEL[label], "game", "today"], k=9)),
        )
        for index, label in enumerate(labels)
    ]
    edge_cases = [
        Tweet(-1, None, None),
        Tweet(-2, "Positive", "the"),
        Tweet(-3, "", "solo " * 9),
    ]
    return make_df(spark, tweets + edge_cases + tweets[:1] * 400)


def is_training_tweet(tweet):
    return plain_label(tweet) in ALL_LABELS and (
        tweet.group_id is None or tweet.group_id % 5 != 0
    )


def fit_reference_naive_bayes(training_tweets):
    """Fit a reference naive Bayes model and return a function that predicts a text's label."""
    priors = Counter(map(plain_label, training_tweets))
    counts = defaultdict(Counter)
    for tweet in training_tweets:
        counts[plain_label(tweet)].update(reference_words(tweet.text))
    vocabulary = set().union(*counts.values())
    denominators = {label: counts[label].total() + len(vocabulary) for label in priors}

    def score(label, text):
        known_words = [word for word in reference_words(text) if word in vocabulary]
        likelihoods = [
            (counts[label][word] + 1) / denominators[label] for word in known_words
        ]
        return math.log(priors[label]) + sum(map(math.log, likelihoods))

    return lambda text: max(priors, key=lambda label: score(label, text))


def test_naive_bayes_requires_both_labels(spark):
    tweets = [Tweet(1, "Positive", "good"), Tweet(2, "Negative", "bad", group_id=5)]
    assert naive_bayes.naive_bayes_sentiment(make_df(spark, tweets)).collect() == []


def test_naive_bayes_falls_back_to_prior_with_empty_vocabulary(spark):
    labels = ["Positive", "Negative", "Negative"]
    tweets = [Tweet(index, label, None) for index, label in enumerate(labels)]
    scored_df = naive_bayes.naive_bayes_sentiment(
        make_df(spark, [*tweets, Tweet(9, None, "new")])
    )
    assert_rows(scored_df, [(9, math.log(1 / 2), "negative")])


def test_topic_is_not_evaluated_when_other_topics_lack_a_label(spark):
    tweets = [Tweet(1, "Positive", "good", "A"), Tweet(2, "Negative", "bad", "A")]
    tweets += [Tweet(3, "Negative", "bad", "B"), Tweet(4, "Negative", None, "B")]
    result_df = naive_bayes.cross_topic_evaluation(make_df(spark, tweets))
    assert_rows(result_df, [("A", 2, None, None), ("B", 2, 1, 0.5)])


def test_classifier_predicts_reports_metrics_and_reloads(
    spark, sample_folder, tmp_path
):
    source = f"{sample_folder}/tweet_feed.parquet"
    report = train_classifier(spark, source, str(tmp_path))
    tweets = set(load_tweets(sample_folder))
    non_training = {
        tweet.tweet_id: tweet for tweet in tweets if not is_training_tweet(tweet)
    }
    rows = report.predictions.collect()
    assert sorted(row.tweet_id for row in rows) == sorted(non_training)
    assert all(row.predicted in ALL_LABELS and 0 < row.confidence <= 1 for row in rows)

    held_out = [row for row in rows if row.label]
    baseline = fit_reference_naive_bayes(
        [tweet for tweet in tweets if is_training_tweet(tweet)]
    )
    n_baseline_correct = sum(
        baseline(non_training[row.tweet_id].text) == row.label for row in held_out
    )
    assert len(held_out) >= 1000
    assert report.accuracy == sum(row.predicted == row.label for row in held_out) / len(
        held_out
    )
    assert report.accuracy >= n_baseline_correct / len(held_out) - 0.05
    assert {row[:2]: row.n_tweets for row in report.confusion} == Counter(
        r[1:3] for r in held_out
    )

    reloaded_rows = classify(spark, source, str(tmp_path / "model")).collect()
    assert_rows(
        report.predictions,
        [row for row in reloaded_rows if row.tweet_id in non_training],
    )


def test_held_out_labels_do_not_leak_into_training(spark, awkward_folder, tmp_path):
    tweets = load_tweets(awkward_folder)
    masked_tweets = [
        t if is_training_tweet(t) else t._replace(sentiment=None) for t in tweets
    ]
    masked_folder = write_tables(tmp_path, {"tweet_feed": masked_tweets[::-1]})
    expected = collect_sorted_rows(
        models.four_label_classifier(spark, awkward_folder).drop("label")
    )
    assert_rows(
        models.four_label_classifier(spark, masked_folder).drop("label"), expected
    )


class ReferenceLogisticRegression:
    """L2-regularized logistic loss over the word weights, with a slow but reliable solver."""

    def __init__(self, folder):
        tweets = [t for t in set(load_tweets(folder)) if plain_label(t) in POLAR_LABELS]
        features = [
            {logistic.INTERCEPT, *reference_words(tweet.text)} for tweet in tweets
        ]
        counts = Counter(word for tweet_features in features for word in tweet_features)
        self.n_tweets = {word: n for word, n in sorted(counts.items()) if n >= 5}
        word_ids = {word: index for index, word in enumerate(self.n_tweets)}
        coords = [
            (row, word_ids[w])
            for row, ws in enumerate(features)
            for w in ws
            if w in word_ids
        ]
        self.rows, self.columns = np.array(coords).T
        self.signs = np.array(
            [1 if plain_label(tweet) == "positive" else -1 for tweet in tweets]
        )
        self.penalties = np.array(
            [0.0005 * (word != logistic.INTERCEPT) for word in word_ids]
        )

    def margins(self, weights):
        return self.signs * np.bincount(self.rows, weights[self.columns])

    def objective(self, weights):
        return (
            np.logaddexp(0, -self.margins(weights)).mean() + self.penalties @ weights**2
        )

    def minimum(self):
        gram_row_sums = np.bincount(self.columns, np.bincount(self.rows)[self.rows])
        curvature_bounds = gram_row_sums / (4 * len(self.signs)) + 2 * self.penalties
        weights = np.zeros(len(curvature_bounds))
        for _ in range(3000):
            residuals = (
                self.signs / (1 + np.exp(self.margins(weights))) / len(self.signs)
            )
            gradient = 2 * self.penalties * weights - np.bincount(
                self.columns, residuals[self.rows]
            )
            weights -= gradient / curvature_bounds
        return self.objective(weights)

    def excess(self, weights_df):
        rows = sorted(weights_df.collect())
        assert [(row.word, row.n_tweets) for row in rows] == list(self.n_tweets.items())
        return (
            self.objective(np.array([row.weight for row in rows])) / self.minimum() - 1
        )


def test_logistic_weights_minimize_loss(spark, folder):
    assert (
        ReferenceLogisticRegression(folder).excess(
            models.logistic_word_weights(spark, folder)
        )
        < 0.005
    )


@pytest.mark.usefixtures("tables_too_large_to_broadcast")
def test_logistic_weights_minimize_loss_without_broadcast(spark, sample_folder):
    weights_df = models.logistic_word_weights(spark, sample_folder)
    assert ReferenceLogisticRegression(sample_folder).excess(weights_df) < 0.005


@pytest.mark.parametrize("n_negative", [3, 300])
def test_logistic_weights_minimize_loss_on_separable_data(spark, tmp_path, n_negative):
    rng = random.Random(0)
    tweets = [
        Tweet(
            index,
            label,
            " ".join(rng.choices([*WORDS_BY_LABEL[label], "game"], k=index % 12)),
        )
        for index, label in enumerate(["Positive"] * 600 + ["Negative"] * n_negative)
    ]
    folder = write_tables(tmp_path, {"tweet_feed": tweets})
    assert (
        ReferenceLogisticRegression(folder).excess(
            models.logistic_word_weights(spark, folder)
        )
        < 0.005
    )


def test_duplicate_texts_do_not_slow_logistic_convergence(spark, sample_folder):
    duplicates = [
        Tweet(index, "Negative", "the game is bad, never again")
        for index in range(4000)
    ]
    tweets_df = read_tweets(spark, sample_folder).union(make_df(spark, duplicates))
    assert not logistic.logistic_word_weights(tweets_df, max_passes=12).isEmpty()


def test_models_raise_when_not_converged(spark, sample_folder, planted):
    tweets_df = read_tweets(spark, sample_folder)
    with pytest.raises(ConvergenceError):
        logistic.logistic_word_weights(tweets_df, max_passes=1)
    with pytest.raises(ConvergenceError):
        clusters.complaint_clusters(tweets_df, max_iterations=1)
    with pytest.raises(ConvergenceError):
        themes.sentiment_themes(planted, k=2, max_iterations=1)


def test_logistic_weights_are_finite_with_single_label(spark):
    tweets_df = make_df(spark, [Tweet(index, "Positive", "good") for index in range(6)])
    rows = sorted(logistic.logistic_word_weights(tweets_df).collect())
    assert [row[:2] for row in rows] == [(logistic.INTERCEPT, 6), ("good", 6)]
    assert all(math.isfinite(row.weight) for row in rows)


def assert_valid_clusters(rows, tweets):
    tokens = {
        t.tweet_id: reference_words(t.text)
        for t in tweets
        if plain_label(t) == "negative"
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (k, len(v)) for k, v in tokens.items() if v
    )
    word_ids = {word: index for index, word in enumerate(set().union(*tokens.values()))}
    vectors = np.zeros((len(rows), len(word_ids)))
    for vector, row in zip(vectors, rows):
        np.add.at(vector, [word_ids[word] for word in tokens[row.tweet_id]], 1)
        vector /= np.linalg.norm(vector)
    ids, assignments = np.unique([row.cluster_id for row in rows], return_inverse=True)
    centroids = np.array(
        [vectors[assignments == index].mean(axis=0) for index in range(len(ids))]
    )
    distances = 1 - 2 * vectors @ centroids.T + np.square(centroids).sum(axis=1)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert set(ids) <= set(range(20))
    assert np.allclose(
        assigned_distances, [row.distance for row in rows], rtol=0, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95

    unique_assignments = {
        (hash(vector.round(9).tobytes()), cluster)
        for vector, cluster in zip(vectors, assignments)
    }
    assert len(unique_assignments) == len(dict(unique_assignments))
    if len(unique_assignments) >= 1000:
        assert len(ids) >= 15
        assert max(
            Counter(cluster for _, cluster in unique_assignments).values()
        ) <= 0.6 * len(unique_assignments)


def test_clustering_converges_and_is_deterministic(spark, folder, configure):
    rows = models.complaint_clusters(spark, folder).collect()
    assert_valid_clusters(rows, load_tweets(folder))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows(
        clusters.complaint_clusters(read_tweets(spark, folder).repartition(3)), rows
    )


def test_near_duplicates_do_not_form_a_dominant_cluster(spark):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("bcdfghjk", k=7)) for _ in range(1200)]
    texts = [f"refund refund {word}" for word in vocabulary]
    texts += [" ".join(rng.choices(vocabulary[:60], k=5)) for _ in range(300)]
    tweets = [Tweet(index, "Negative", text) for index, text in enumerate(texts)]
    assert_valid_clusters(
        clusters.complaint_clusters(make_df(spark, tweets)).collect(), tweets
    )


def test_clustering_converges_with_large_vocabulary(spark):
    n_tweets = 150_000
    digits_to_letters = str.maketrans("0123456789", "bcdfghjkpq")
    word_ids = np.random.default_rng(0).integers(
        52_000, size=(n_tweets, 6)
    ) * 6 + np.arange(6)
    texts = [
        " ".join(f"z{word_id}" for word_id in row).translate(digits_to_letters)
        for row in word_ids.tolist()
    ]
    tweets = pa.table(
        {
            "tweet_id": range(n_tweets),
            "sentiment": ["Negative"] * n_tweets,
            "text": texts,
        }
    )
    result = (
        clusters.complaint_clusters(spark.createDataFrame(tweets))
        .toArrow()
        .sort_by("tweet_id")
    )
    assignments = result["cluster_id"].to_numpy()
    centroids = np.zeros((word_ids.max() + 1, 20))
    np.add.at(
        centroids,
        (word_ids, assignments[:, None]),
        6**-0.5 / np.bincount(assignments)[assignments, None],
    )
    distances = (
        1
        - 2 * 6**-0.5 * centroids[word_ids].sum(axis=1)
        + np.square(centroids).sum(axis=0)
    )
    assigned_distances = distances[np.arange(n_tweets), assignments]
    assert len(np.unique(word_ids)) > 290_000 and np.allclose(
        assigned_distances, result["distance"]
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95


def test_themes_recover_synthetic_vocabularies(planted):
    rows = themes.sentiment_themes(planted, k=3, n_words=8).collect()
    themes_by_label = {
        label: row
        for row in rows
        for label, vocabulary in WORDS_BY_LABEL.items()
        if set(row.top_words) <= set(vocabulary)
    }
    assert len(rows) == len(themes_by_label) == 3
    assert themes_by_label["Positive"].positive_pct > 90
    assert themes_by_label["Negative"].positive_pct < 10
    assert sum(row.n_tweets for row in rows) == pytest.approx(901)


@pytest.mark.parametrize("size", ["small", "large"])
def test_neighbours_come_from_same_synthetic_vocabulary(spark, planted, request, size):
    if size == "large":
        request.getfixturevalue("tables_too_large_to_broadcast")
    terms = [" JOYA", "joya", "woeb", "solo", "unknown", "", None]
    requests_df = make_df(
        spark,
        [(index, term, START_TIME) for index, term in enumerate(terms)],
        REQUESTS_SCHEMA,
    )
    rows = embeddings.word_embedding_neighbours(
        planted, requests_df, dimensions=3
    ).collect()
    expected_ranks = [(word, rank) for word in ("joya", "woeb") for rank in range(1, 6)]
    assert sorted(row[:2] for row in rows) == expected_ranks
    for row in rows:
        assert row.neighbour != row.word and row.neighbour[:3] == row.word[:3]
        assert row.positive_pct == (100 if row.word == "joya" else 0)


@pytest.mark.parametrize("block", [7, 1000])
def test_neighbour_search_is_exact_for_any_block_size(spark, block):
    matrix = np.random.default_rng(0).normal(size=(60, 5))
    matrix[1] = matrix[2]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    words = [f"w{index:02d}" for index in range(60)]
    vectors_df = spark.createDataFrame(
        pa.table({"word": words, "vector": matrix.tolist()})
    )
    result_df = neighbours.find_nearest_words(
        vectors_df.where("word < 'w20'"), vectors_df, 4, block
    )
    expected = []
    for word, cosines in zip(words[:20], (matrix @ matrix.T).round(9).tolist()):
        ranked = sorted(
            (-cosine, other) for cosine, other in zip(cosines, words) if other != word
        )
        expected += [
            (word, other, -key, rank) for rank, (key, other) in enumerate(ranked[:4], 1)
        ]
    assert_rows(result_df, expected)


def test_neighbour_search_probes_few_cells_with_high_recall(spark):
    rng = np.random.default_rng(0)
    matrix = rng.choice(rng.normal(size=(30, 12)), 8000) + 0.6 * rng.normal(
        size=(8000, 12)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    words = [f"{index:04d}" for index in range(8000)]
    vectors_df = spark.createDataFrame(
        pa.table({"word": words, "vector": matrix.tolist()})
    )
    queries_df = vectors_df.where("word < '2000'")
    actual_pairs = {
        (int(a), int(b))
        for a, b, *_ in neighbours.find_nearest_words(
            queries_df, vectors_df, 5, 90
        ).collect()
    }
    exact_top_k = np.argsort(-matrix[:2000] @ matrix.T)[:, 1:6].tolist()
    assert (
        np.mean(
            [
                (a, b) in actual_pairs
                for a, top_k in enumerate(exact_top_k)
                for b in top_k
            ]
        )
        >= 0.95
    )
    centroids, n_probes = neighbours.fit_cells(queries_df, vectors_df, 5, recall=0.98)
    assert n_probes <= len(centroids) / 8


def test_word_in_single_tweet_has_neighbours(spark, planted):
    tweets_df = planted.union(
        make_df(spark, [Tweet(-4, "Positive", "rarity joya joyb joyc joyd")])
    )
    result_df = embeddings.word_embedding_neighbours(
        tweets_df, make_df(spark, [(1, "rarity", START_TIME)], REQUESTS_SCHEMA)
    )
    assert [row.neighbour[:3] for row in result_df.collect()] == ["joy"] * 5


@pytest.mark.parametrize("cells_per_tile", [1_000, 1_000_000])
def test_topic_similarity_is_independent_of_tile_size(
    spark, sample_folder, cells_per_tile
):
    tweets_df = read_tweets(spark, sample_folder)
    result_df = topic_similarity(
        tweets_df, topics_per_block=20, cells_per_tile=cells_per_tile
    )
    assert_matches_sql(result_df, sample_folder, get_reference_sql("topic_similarity"))
