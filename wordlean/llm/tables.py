"""Schemas and a reader for the training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its schema in ``SCHEMAS``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
