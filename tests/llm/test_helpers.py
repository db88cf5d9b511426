"""Tests for the shared column expressions and batch helpers."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm import plain
from wordlean.llm.batches import size_bounded_slices, rebatch_by_key
from wordlean.llm.columns import merge_spans, prefix_sums
from wordlean.session import create_small_dataframe


def test_prefix_sums(spark):
    df = create_small_dataframe(
        spark, [(list(range(n)),) for n in range(70)], "numbers array<int>"
    )
    for numbers, totals in df.select(
        "numbers", prefix_sums(F.col("numbers"))
    ).collect():
        assert totals == list(accumulate(numbers))


def test_merge_spans(spark):
    rng = random.Random(12)
    starts_per_row = [rng.choices(range(40), k=n % 9) for n in range(200)]
    rows = [
        ([(start, start + rng.randint(1, 9)) for start in starts],)
        for starts in starts_per_row
    ]
    df = create_small_dataframe(
        spark, rows, "spans array<struct<start: int, end: int>>"
    )
    for spans, merged in df.select("spans", merge_spans(F.col("spans"))).collect():
        assert list(map(tuple, merged)) == plain.consecutive_spans(
            {position for span in spans for position in range(*span)}
        )


def test_oversized_item_gets_its_own_slice():
    assert list(size_bounded_slices(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [3], [3, 4, 4], [5])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1], [2, 2, 2], [3, 3], [4, 4], [5]]
