"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wordlean.session import create_small_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id version result result_ block words entry seed position tag label count group start end
    serial symbols host rule listed overlaps pii ids score kept toxicity repeats n_words segments
""".split()


def random_text(seed: object, n_words: int) -> str:
    """Generate synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = [a + b for a in "bdfgkmnprtvz" for b in "aeou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{tag}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with columns ``doc_id, text``."""
    return create_small_dataframe(spark, rows, DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant ``'mine'`` column for each conflicting name and for one dotted name."""
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]]
    )


def assert_other_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    """Assert that the conflicting columns are unchanged, except for ``replaced_columns``."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert {
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if row[name] != "mine"
    } == set(replaced_columns)


def load(folder: str | Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
