"""Test the reports on synthetic tweets, with examples small enough to verify by hand."""

from datetime import timedelta

from tests.support import START_TIME, Tweet, assert_rows, make_df
from wordlean.analytics import (
    associations,
    coverage,
    lookups,
    networks,
    phrases,
    trends,
    words,
)
from wordlean.sources.tables import REQUESTS_SCHEMA

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def make_tweets_df(spark, positive=(), negative=(), neutral=()):
    texts_by_label = {"Positive": positive, "Negative": negative, "Neutral": neutral}
    rows = [(label, text) for label, texts in texts_by_label.items() for text in texts]
    return make_df(spark, [Tweet(index, *row) for index, row in enumerate(rows)])


def make_requests_df(spark, *terms):
    return make_df(
        spark,
        [(index, term, START_TIME) for index, term in enumerate(terms)],
        REQUESTS_SCHEMA,
    )


def test_doubling_a_class_leaves_balanced_polarity_unchanged(spark):
    expected = [("good", 100.0), ("game", 200 / 3), ("bad", 0.0)]
    for n_copies in (1, 2):
        tweets_df = make_tweets_df(
            spark, ["good game"] * n_copies, ["bad bad bad game"]
        )
        assert_rows(
            words.balanced_polarity(tweets_df).select("word", "balanced_pct"), expected
        )


def test_single_occurrence_word_is_not_ranked_most_polar(spark):
    tweets_df = make_tweets_df(spark, ["fluke", "great " * 95], ["great " * 5])
    top_words_df = words.most_polar_words(tweets_df, k=1).select("label", "word")
    assert_rows(top_words_df, [("positive", "great"), ("negative", "great")])


def test_word_in_every_row_is_independent_of_label(spark):
    result_df = words.word_label_dependence(
        make_tweets_df(spark, ["game good"] * 2, ["game"] * 2)
    )
    assert_rows(result_df, [("game", 4, 0.0, "negative"), ("good", 2, 4.0, "positive")])


def test_negation_scope_is_two_tokens_and_double_negation_does_not_cancel(spark):
    tweets_df = make_tweets_df(
        spark, ["good", "not not good"], ["don't feel good today"]
    )
    assert_rows(
        phrases.negated_word_polarity(tweets_df),
        [("good", 1, 0, 1, 1), ("feel", 0, 0, 0, 1)],
    )


def test_tags_are_not_matched_mid_word(spark):
    result_df = phrases.tag_polarity(make_tweets_df(spark, ["a@b #A#b @x_1"], ["(#a)"]))
    assert_rows(
        result_df, [("#a", "hashtag", 1, 1, 50.0), ("@x_1", "mention", 1, 0, 100.0)]
    )


def test_phrase_lookup_counts_rows_and_matches_whole_tokens(spark):
    duplicate = Tweet(1, "Negative", "Not good, not good")
    tweets_df = make_df(
        spark, [duplicate, duplicate, Tweet(2, "Positive", "knot good; not goods")]
    )
    result_df = lookups.lookup_phrases(
        tweets_df, make_requests_df(spark, "NOT good!", "not-good", "a b", "x")
    )
    assert_rows(result_df, [("not good", 2, 0, 2), ("a b", 1, 0, 0)])


def test_suggestions_count_distinct_candidates_at_edit_distance_one(spark):
    index = [
        ("good", 5, 4),
        ("god", 9, 0),
        ("goooz", 1, 0),
        ("gooood", 1, 0),
        ("goood", 1, -1),
    ]
    index = make_df(spark, index, "word string, positive bigint, negative bigint")
    result_df = lookups.lookup_suggestions(
        index, make_requests_df(spark, "goood", "gocd", "ogod", "good")
    )
    assert_rows(
        result_df,
        [("goood", 1, 3, "good"), ("gocd", 1, 2, "god"), ("ogod", 1, 1, "god")],
    )


def test_as_of_lookup_includes_all_tweets_with_tied_timestamps(spark):
    timestamps = (
        [START_TIME - MICROSECOND] * 3
        + [START_TIME] * 300
        + [START_TIME + MICROSECOND] * 5
    )
    tweets = [
        Tweet(index, "Positive", "hot", received_at=ts)
        for index, ts in enumerate(timestamps)
    ]
    requests = [
        (index, "hot", ts) for index, ts in enumerate([START_TIME - DAY, *timestamps])
    ]
    result_df = lookups.lookup_as_of(
        make_df(spark, tweets), make_df(spark, requests, REQUESTS_SCHEMA)
    )
    expected = [0] + [3] * 3 + [303] * 300 + [308] * 5
    assert_rows(result_df.select("request_id", "positive"), enumerate(expected))


def test_date_gaps_do_not_extend_weekly_window(spark):
    posts = [("Positive", 0), ("Negative", 6), ("Negative", 7)]
    tweets = [
        Tweet(day, label, "", posted_at=START_TIME + day * DAY) for label, day in posts
    ]
    rows = (
        trends.daily_topic_sentiment(make_df(spark, tweets))
        .orderBy("posted_day")
        .collect()
    )
    assert [row.week_positive_pct for row in rows] == [100, 50, 0]


def test_transitively_connected_words_form_one_community(spark):
    tweets_df = make_tweets_df(spark, ["xb xc"] * 3, ["xc xa"] * 3 + ["xa alone"] * 2)
    positive_pct = 6 / 14 * 100
    expected = [(word, "xa", 3, positive_pct) for word in ("xa", "xb", "xc")]
    assert_rows(associations.word_communities(tweets_df), expected)


def test_polarity_propagates_to_words_in_unlabelled_tweets(spark):
    tweets_df = make_tweets_df(spark, ["good"], neutral=["good new", "apart"])
    result_df = networks.polarity_propagation(tweets_df, iterations=2)
    assert_rows(
        result_df, [("good", 2, 1, 0.8125), ("new", 1, 0, 0.625), ("apart", 1, 0, 0.5)]
    )


def test_set_cover_continues_after_first_pick_exhausts_candidates(spark):
    repeated_text = " ".join(f"x{letter}" for letter in "abcdefghijklmnopqrstuvwxyz")
    result_df = coverage.covering_words(
        make_tweets_df(spark, [repeated_text] * 5 + ["rare"] * 4 + [None])
    )
    assert_rows(
        result_df, [("positive", 1, "xa", 5, 50.0), ("positive", 2, "rare", 4, 90.0)]
    )
