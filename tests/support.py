"""Helpers for building test data and comparing results against DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
import math
import re
from collections import namedtuple
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wordlean.functions.stop_words import STOP_WORDS
from wordlean.plans.catalog import QUERIES
from wordlean.sources.tables import LINES_SCHEMA, SCHEMAS, TWEETS_SCHEMA

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)

Tweet = namedtuple(
    "Tweet",
    "tweet_id sentiment text topic_name group_id posted_at received_at",
    defaults=["Game", 1, START_TIME, START_TIME],
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from ``Tweet`` rows or plain tuples in ``schema`` column order."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [
        row._asdict() if isinstance(row, Tweet) else dict(zip(fields, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TWEETS_SCHEMA
) -> DataFrame:
    """Create a small DataFrame from in-memory rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_line_rows(**files: Iterable[str]) -> list[tuple]:
    """Build ``(line_id, file_name, line)`` rows. Keywords are file names, with ``_`` for ``.``."""
    rows = [
        (name.replace("_", "."), line)
        for name, lines in files.items()
        for line in lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=1)]


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a DataFrame of numbered lines for a single file."""
    return make_df(spark, make_line_rows(only_csv=lines), LINES_SCHEMA)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a text file, creating parent directories, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_text(folder: Path) -> list[str]:
    """Read the lines of all part files in ``folder``, in file name order."""
    content = b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
    return content.decode().split("\n")[:-1]


def load_tweets(folder: str) -> list[Tweet]:
    """Load the ``tweet_feed`` table in ``folder`` as ``Tweet`` rows."""
    return [
        Tweet(**row)
        for row in pq.read_table(f"{folder}/tweet_feed.parquet").to_pylist()
    ]


def plain_label(tweet: Tweet) -> str:
    """Return a tweet's trimmed, lowercase sentiment label without using Spark."""
    return (tweet.sentiment or "").strip("".join(map(chr, range(33)))).lower()


def reference_words(text: str | None) -> list[str]:
    """Tokenize text and remove stop words without using Spark."""
    return [
        word
        for word in re.findall("[a-z]+", (text or "").lower())
        if word not in STOP_WORDS
    ]


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB SQL from a query's sibling ``_sql`` module, or ``None`` if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``folder`` registered as views."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with timestamps converted to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Iterable]) -> None:
    """Assert that the rows match in any order, including duplicates, within float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, folder: str | Path, sql: str
) -> None:
    """Assert that a result has the same column names and rows as a DuckDB query."""
    expected = run_sql(folder, sql)
    assert actual.schema.names == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))
