"""A restartable pipeline with three stages (clean, count, look up) that pass data through files.

After writing all of its output, a stage creates a completion marker named after a fingerprint of
its input. A stage is skipped only if that marker exists. If a stage was interrupted or its input
has changed, it reruns along with all downstream stages.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlean.jobs.corpora import count_corpus
from wordlean.jobs.exports import clean_corpus
from wordlean.jobs.saved_counts import as_requests, word_polarity
from wordlean.operators.counts import order_counts
from wordlean.operators.joins import LookupTable
from wordlean.operators.polarity import lookup_words
from wordlean.sources.corpora import write_counts
from wordlean.sources.paths import (
    as_glob,
    exists,
    require_disjoint_paths,
    require_input,
    touch,
)
from wordlean.sources.tables import read_parquet, write_table

log = logging.getLogger(__name__)

_ANSWERS = "request_id bigint, word string, positive bigint, negative bigint, positive_pct double"


def _row_hashes(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.xxhash64(*rows.columns).cast("decimal(20,0)").alias("row_hash")
    )


def _file_hashes(spark: SparkSession, path: str) -> DataFrame:
    """Hash the path, size and mtime of each file under ``path`` without reading its content."""
    files = spark.read.format("binaryFile").load(
        as_glob(spark, path), recursiveFileLookup=True
    )
    return _row_hashes(files.select("path", "length", "modificationTime"))


def _run_stage(
    output: str, input_hashes: DataFrame, write: Callable[[], object]
) -> None:
    [(fingerprint,)] = input_hashes.agg(F.sum("row_hash")).collect()
    marker = f"{output}/_FINISHED_{int(fingerprint or 0) % 2**64:016x}"
    if exists(input_hashes.sparkSession, marker):
        log.info("%s is up to date", output)
        return
    log.info("writing %s", output)
    write()
    touch(input_hashes.sparkSession, marker)


def staged_run(
    spark: SparkSession, source: str, output: str, terms: DataFrame | Sequence[str]
) -> DataFrame:
    """Process raw exports and return the matched lookups, resuming at the first incomplete stage.

    The stages write to ``cleaned``, ``counts`` and ``answers`` under ``output``.
    """
    require_input(spark, source)
    require_disjoint_paths(spark, source, output)
    requests = as_requests(spark, terms).select("request_id", "term")
    cleaned, counts, answers = (
        f"{output}/{stage}" for stage in ("cleaned", "counts", "answers")
    )

    def count_words() -> None:
        write_counts(order_counts(count_corpus(spark, cleaned)), counts)

    def answer_lookups() -> None:
        shares = LookupTable.of(word_polarity(spark, counts))
        matched = lookup_words(requests, shares).where("is_found")
        write_table(matched.drop("is_found", "negative_pct"), answers)

    _run_stage(
        cleaned,
        _file_hashes(spark, source),
        lambda: clean_corpus(spark, source, cleaned),
    )
    _run_stage(counts, _file_hashes(spark, cleaned), count_words)
    _run_stage(
        answers,
        _file_hashes(spark, counts).union(_row_hashes(requests)),
        answer_lookups,
    )
    return read_parquet(spark, answers, _ANSWERS)
