"""Maintain running word counts per sentiment from a stream of cleaned lines.

Counts are kept in Spark's state store, and each micro-batch writes only the updated counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordlean.operators.counts import count_words
from wordlean.operators.records import split_label_and_text
from wordlean.sources.batch_table import BatchTable
from wordlean.streaming.runner import start_query

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_by_default(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, since the vocabulary can outgrow the heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per sentiment and word, which is the max as counts only increase."""
    return counts.groupBy("sentiment", "word").agg(F.max("n").alias("n"))


def _counts_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{output}/counts",
        "sentiment string, word string, n bigint",
        _get_latest_counts,
    )


def start(lines: DataFrame, output: str, interval: str | None = None) -> StreamingQuery:
    """Start a query that counts words in cleaned lines and writes the counts under ``output``."""
    table = _counts_table(lines.sparkSession, output)

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch is already committed, but must still run to update the state store.
            updated_counts.write.format("noop").mode("append").save()
        else:
            table.commit(batch_id, updated_counts)

    counts = count_words(split_label_and_text(lines))
    writer = counts.writeStream.outputMode("update").foreachBatch(process_batch)
    with _use_rocksdb_by_default(lines.sparkSession):
        return start_query(writer, output, interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts as ``sentiment, word, n``."""
    return _counts_table(spark, output).read()
