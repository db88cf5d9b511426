"""Test named queries against DuckDB SQL and Python references on sample and edge-case tables."""

import pytest

from tests.plain_results import REFERENCE_QUERIES
from tests.support import assert_matches_sql, assert_rows, get_reference_sql
from wordlean.plans.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Queries that join or assign row numbers, so their physical plans differ on large tables.
SIZE_DEPENDENT = """
    load_export_table word_counts word_counts_per_file csv_to_txt format_parity_check
    upsert_word_index lookup_words lookup_suggestions lookup_examples lookup_phrases lookup_as_of
    custom_stop_word_counts vocabulary_coverage topic_similarity word_associations word_communities
    word_centrality polarity_propagation score_tweets_with_index naive_bayes_sentiment
    cross_topic_evaluation stream_lookup_answers stream_weekly_top_words
""".split()


def assert_query_matches_reference(spark, folder, name):
    result = QUERIES[name](spark, folder).toArrow()
    assert_matches_sql(result, folder, get_reference_sql(name))
    if name in REFERENCE_QUERIES:
        assert_rows(result, REFERENCE_QUERIES[name](folder))


def test_all_python_references_are_covered():
    assert set(REFERENCE_QUERIES) <= set(QUERIES_WITH_SQL)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(spark, sample_folder, name):
    assert_query_matches_reference(spark, sample_folder, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables_in_non_utc_time_zone(spark, awkward_folder, configure, name):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_query_matches_reference(spark, awkward_folder, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
@pytest.mark.usefixtures("tables_too_large_to_broadcast")
def test_edge_case_tables_above_broadcast_threshold(spark, awkward_folder, name):
    assert_query_matches_reference(spark, awkward_folder, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_folder, name):
    non_empty_queries = {"topic_sentiment_rollup", "logistic_word_weights"}
    assert len(QUERIES[name](spark, empty_folder).collect()) == (
        name in non_empty_queries
    )
