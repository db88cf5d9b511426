"""Answer a stream of lookup requests from a static word index, exactly once per request.

The answers table also serves as the deduplication state, so duplicate requests are detected no
matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordlean.operators.joins import LookupTable
from wordlean.operators.polarity import label_shares, lookup_words
from wordlean.sources.batch_table import BatchTable
from wordlean.streaming.runner import start_query

_SCHEMA = (
    "request_id bigint, word string, is_found boolean, positive bigint, negative bigint, "
    "positive_pct double"
)


def _answers_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/answers", _SCHEMA, sorted_by="request_id")


def start(
    requests: DataFrame, index: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends answers for new requests to the table under ``output``."""
    shares_lookup = LookupTable.of(label_shares(index))
    table = _answers_table(requests.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            new_requests = table.unseen(batch.distinct(), batch_id)
            table.commit(
                batch_id, lookup_words(new_requests, shares_lookup).drop("negative_pct")
            )

    writer = requests.select("request_id", "term").writeStream.foreachBatch(
        process_batch
    )
    return start_query(writer, output, interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed answers."""
    return _answers_table(spark, output).read()
