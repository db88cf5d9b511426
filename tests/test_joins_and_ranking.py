"""Tests for the skew-handling operators that spread hot keys and large groups across tasks."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df
from wordlean.operators.graphs import connected_components
from wordlean.operators.joins import BROADCAST_LIMIT_CONF_KEY, LookupTable, join_lookup
from wordlean.operators.ranking import (
    make_quantile_bucketizer,
    add_global_row_number,
    renumber_within_groups,
    top_k,
)

LIMIT = 2_000


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with matched, unmatched and null hot keys, and its lookup table."""
    rare_keys = [f"word{index}" for index in range(600)]
    keys = ["hot"] * 1000 + ["unknown"] * 700 + [None] * 700 + rare_keys
    lookup_rows = [(word, len(word)) for word in ["hot", "unused", *rare_keys[:400]]]
    return (
        make_df(spark, enumerate(keys), "id bigint, word string"),
        make_df(spark, lookup_rows, "word string, size bigint"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, LIMIT, 10**6])
def test_lookup_join_matches_builtin_join(skewed, configure, how, limit):
    df, lookup_df = skewed
    configure(BROADCAST_LIMIT_CONF_KEY, limit)
    assert_rows(
        join_lookup(df, lookup_df, ["word"], how),
        df.join(lookup_df, "word", how).collect(),
    )


def test_large_lookup_table_salts_only_hot_keys(skewed, configure):
    df, lookup_df = skewed
    configure(BROADCAST_LIMIT_CONF_KEY, LIMIT)
    lookup = LookupTable.of(lookup_df)
    assert not lookup.fits_broadcast
    assert lookup.route(df, ["word"]).hot_keys.count() == 3

    counts_lookup = LookupTable.of(df.groupBy("word").count())
    assert counts_lookup.route_by(F.col("count"), ["word"]).hot_keys.count() == 3


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_rows_are_spread_across_partitions(skewed, configure):
    df, lookup_df = skewed
    configure(BROADCAST_LIMIT_CONF_KEY, LIMIT)
    configure("spark.sql.shuffle.partitions", "16")
    joined_df = join_lookup(df.repartition(8, "id"), lookup_df, ["word"], "left")
    partition_sizes = dict(joined_df.groupBy(F.spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 400


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(0)
    rows = [(rng.choice("aaaabc"), value) for value in rng.sample(range(10**6), 900)]
    df = make_df(spark, rows, "key string, value bigint")
    numbered_df = add_global_row_number(df.orderBy("key", F.desc("value")), "place")
    expected = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8
    assert numbered_df.collect() == [
        (*row, row_num) for row_num, row in enumerate(expected, start=1)
    ]

    group_counts = Counter()
    expected_within_groups = []
    for key, value in expected:
        group_counts[key] += 1
        expected_within_groups.append((key, value, group_counts[key]))
    assert_rows(
        renumber_within_groups(numbered_df, ["key"], "place"), expected_within_groups
    )


@pytest.mark.parametrize("k", [1, 3, 1200])
def test_top_k_handles_small_and_large_k(spark, k):
    df = spark.range(2000).select((F.col("id") < 1500).alias("key"), "id")
    expected = [(True, value, value + 1) for value in range(1500)][:k]
    expected += [(False, value, value - 1499) for value in range(1500, 2000)][:k]
    result_df = top_k(df, ["key"], ["id"], k, "place")
    assert dict(result_df.dtypes)["place"] == "int"
    assert_rows(result_df, expected)


def test_top_k_rejects_zero_k(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(spark.range(1), ["id"], ["id"], 0, "place")


def test_quantile_buckets_are_ordered_and_balanced_for_skewed_values(spark):
    df = spark.range(6400).select((F.col("id") ** 4).cast("bigint").alias("value"))
    bucketize = make_quantile_bucketizer(df, "value")
    bucketed_rows = (
        df.withColumn("slice", bucketize(F.col("value"))).orderBy("value").collect()
    )
    assert all(prev.slice <= curr.slice for prev, curr in pairwise(bucketed_rows))
    assert max(Counter(row.slice for row in bucketed_rows).values()) <= 400


@pytest.mark.parametrize("edges_per_chunk", [50, 10_000])
@pytest.mark.usefixtures("tables_too_large_to_broadcast")
def test_connected_components_of_chain_star_and_cycle(spark, edges_per_chunk):
    node_ids = random.Random(0).sample(range(-(10**12), 10**12), 705)
    chain = node_ids[:400]
    star = node_ids[400:700]
    cycle = node_ids[700:]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star if node != max(star)],
    ]
    edges += [*pairwise(cycle + cycle[:1]), (cycle[1], cycle[0])]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    result_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), edges_per_chunk
    )
    assert_rows(result_df, expected)
