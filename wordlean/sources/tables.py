"""Schemas, readers and writers for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.sources.paths import (
    as_glob,
    literal,
    require_input,
    require_safe_to_overwrite,
)

TWEETS_SCHEMA = (
    "tweet_id bigint, group_id bigint, topic_name string, sentiment string, text string, "
    "posted_at timestamp, received_at timestamp"
)
LINES_SCHEMA = "line_id bigint, file_name string, line string"
REQUESTS_SCHEMA = "request_id bigint, term string, requested_at timestamp"
STOP_WORDS_SCHEMA = "word string, topic_name string"

SCHEMAS = {
    "tweet_feed": TWEETS_SCHEMA,
    "export_lines": LINES_SCHEMA,
    "corpus_lines": LINES_SCHEMA,
    "count_lines": LINES_SCHEMA,
    "lookup_requests": REQUESTS_SCHEMA,
    "custom_stop_words": STOP_WORDS_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema. Raise if the path is missing."""
    require_input(spark, path)
    return spark.read.schema(schema).parquet(as_glob(spark, path))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``tweet_feed`` table from ``data_dir``."""
    return read_table(spark, data_dir, "tweet_feed")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``lookup_requests`` table from ``data_dir``."""
    return read_table(spark, data_dir, "lookup_requests")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the written table."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))
