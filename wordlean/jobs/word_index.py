"""A persistent word index that ingests new cleaned files incrementally.

The index consists of a Parquet table with one row per word and a log of processed files, keyed by
full path. Each batch is written to the file log first and takes effect only when the word table
commits. After a failure at any point, a batch is therefore either fully committed or reprocessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlean.functions.labels import POLAR_LABELS
from wordlean.functions.text import normalize_key
from wordlean.operators.joins import LookupTable
from wordlean.operators.polarity import build_word_index, pivot_labels
from wordlean.operators.records import split_label_and_text
from wordlean.sources.batch_table import BatchTable, SnapshotTable
from wordlean.sources.corpora import read_counts
from wordlean.sources.lines import is_line_table, get_file_name_root, read_lines
from wordlean.sources.paths import qualify_path, require_disjoint_paths


def _sum_counts_by_word(index: DataFrame) -> DataFrame:
    return index.groupBy("word").agg(
        *[F.try_sum(label).alias(label) for label in POLAR_LABELS]
    )


class WordIndex:
    """A word index stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "word string, positive bigint, negative bigint"
        self._words = SnapshotTable(spark, f"{path}/words", schema, _sum_counts_by_word)
        self._files = BatchTable(spark, f"{path}/files", "file_name string")

    def _commit(self, batch_id: int, files: DataFrame, index: DataFrame) -> None:
        self._files.commit(batch_id, files)
        self._words.commit(batch_id, index)

    def start_from(self, index: DataFrame) -> None:
        """Seed the index with initial counts. This is a no-op if it is already initialized."""
        if not self._words.has(0):
            self._commit(0, self._files.read(before=0), index)

    def add_files(self, lines: DataFrame) -> int:
        """Index the unprocessed files in ``lines`` and return the number of files added."""
        batch_id = self._words.next_id()
        input_files = lines.select("file_name").distinct()
        new_files = LookupTable.of(
            input_files.join(
                self._files.read(before=batch_id), "file_name", "left_anti"
            ),
            n_files=F.count("*"),
        )
        if new_files.totals.n_files:
            records = split_label_and_text(
                new_files.join(lines, ["file_name"], "left_semi")
            )
            self._commit(batch_id, new_files.entries, build_word_index(records))
        return new_files.totals.n_files

    def read(self) -> DataFrame:
        """Return the stored ``word, positive, negative`` rows, one per word."""
        return self._words.read()


def upsert_word_index(
    spark: SparkSession, source: str, output: str, saved_counts: str | None = None
) -> DataFrame:
    """Add new cleaned files to a stored word index, optionally seeding it from saved counts."""
    require_disjoint_paths(spark, source, output)
    lines = read_lines(spark, source)
    if not is_line_table(source):
        root = qualify_path(spark, f"{get_file_name_root(spark, source)}/").rstrip("/")
        lines = lines.withColumn("file_name", F.concat(F.lit(f"{root}/"), "file_name"))
    index = WordIndex(spark, output)
    if saved_counts:
        is_polar = normalize_key("sentiment").isin(*POLAR_LABELS)
        index.start_from(pivot_labels(read_counts(spark, saved_counts).where(is_polar)))
    index.add_files(lines)
    return index.read()
