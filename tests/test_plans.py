"""Test physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from wordlean.analytics import networks
from wordlean.analytics.sketches import CountMinSketch
from wordlean.models.naive_bayes import train_multiclass
from wordlean.operators.cleaning import clean_lines
from wordlean.operators.tweets import filter_labelled_tweets
from wordlean.plans.catalog import QUERIES
from wordlean.session import pin
from wordlean.sources.tables import read_table, read_tweets

SINGLE_SCAN_QUERIES = """
    count_words raw_to_polarity raw_to_top_words top_words most_polar_words word_spread
    custom_stop_word_counts stop_word_review word_label_dependence phrase_polarity
    negated_word_polarity topic_sentiment_rollup topic_top_words topic_word_polarity group_sentiment
    trending_words lookup_phrases score_tweets_with_index approx_vocabulary_size
    approx_frequent_words approx_length_quantiles sampled_word_polarity format_parity_check
    naive_bayes_sentiment cross_topic_evaluation
""".split()


@pytest.fixture
def plan_of(spark, awkward_folder, capsys, configure):
    """Return a function that captures the physical plan of a DataFrame or named query."""
    configure("spark.sql.maxMetadataStringLength", "1000")
    configure("spark.sql.debug.maxToStringFields", "1000")

    def explain(query, mode="simple"):
        (
            QUERIES[query](spark, awkward_folder) if isinstance(query, str) else query
        ).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
@pytest.mark.parametrize("size", ["small", "large"])
def test_tokenizes_once_without_python_udfs_cross_joins_or_single_partition(
    plan_of, request, name, size
):
    if size == "large":
        request.getfixturevalue("tables_too_large_to_broadcast")
    plan = plan_of(name, "formatted")
    assert plan.count("[a-z]+") == 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_cleaning_does_not_shuffle(spark, awkward_folder, plan_of):
    plan = plan_of(clean_lines(read_table(spark, awkward_folder, "export_lines")))
    assert "Exchange" not in plan
    assert plan.count("array_join") == 1


def test_raw_to_polarity_shuffles_once_after_partial_aggregation(plan_of):
    post_shuffle, pre_shuffle = plan_of("raw_to_polarity").split("Exchange")
    assert "partial_" in pre_shuffle and "partial_" not in post_shuffle


def test_top_words_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_of("top_words"))


def test_preview_avoids_global_sort(plan_of):
    plan = plan_of("preview_counts")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_word_count_queries_deduplicate_without_sorting(spark, awkward_folder, plan_of):
    assert "Sort" not in plan_of("sampled_word_polarity")
    assert "Sort" not in plan_of(train_multiclass(read_tweets(spark, awkward_folder)))


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "ReadSchema: struct<sentiment:string,text:string>" in plan_of("top_words")
    plan = plan_of("daily_topic_sentiment")
    assert (
        "ReadSchema: struct<topic_name:string,sentiment:string,posted_at:timestamp>"
        in plan
    )
    assert re.search(r"PushedFilters: \[.*IsNotNull\(posted_at\)", plan)


@pytest.mark.parametrize(
    "loop", [networks.word_centrality, networks.polarity_propagation]
)
@pytest.mark.usefixtures("tables_too_large_to_broadcast")
def test_iterative_join_does_not_shuffle_or_sort_cached_side(
    spark, awkward_folder, plan_of, monkeypatch, loop
):
    plans = []
    monkeypatch.setattr(
        networks, "pin", lambda df: plans.append(plan_of(df)) or pin(df)
    )
    loop(read_tweets(spark, awkward_folder), iterations=2)
    join_to_scan = re.search(
        r"SortMergeJoin [^\n]*join_salt(.*?)InMemoryTableScan", plans[-1], re.DOTALL
    )
    assert not re.search("Exchange|Sort ", join_to_scan[1])


def test_count_min_sketch_shuffles_only_by_cell(spark, awkward_folder, plan_of):
    plan = plan_of(
        CountMinSketch().summarize_records(
            filter_labelled_tweets(read_tweets(spark, awkward_folder))
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["cell"]
