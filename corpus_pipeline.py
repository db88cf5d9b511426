"""From raw documents to token ids: drop toxic, duplicate and contaminated ones, redact, and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents``, ``labels`` and ``benchmark``. Each stage reads
the full output of the previous one and materializes its result, so losing an executor never forces
a whole stage to be recomputed.

Every stage passes through null values and extra columns, keeps null and empty texts, processes
texts of any length without truncation, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlean.llm.decontamination import drop_contaminated
from wordlean.llm.near_duplicates import drop_near_duplicates
from wordlean.llm.pieces import encode_texts, load_piece_model
from wordlean.llm.pii import fit_pii_model, redact_pii
from wordlean.llm.queries import fit_lexicon_from_labels
from wordlean.llm.tables import read_corpus_table
from wordlean.llm.toxicity import drop_toxic
from wordlean.session import build_session, store
from wordlean.sources.paths import exists


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a lexicon fitted on the labels. Duplicate rows get the same result."""
    return drop_toxic(docs, fit_lexicon_from_labels(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Duplicate rows get the same result."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every row and recompute ``n_chars``."""
    redacted = redact_pii(docs, fit_pii_model(docs))
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``encode_texts`` output columns, overwriting any columns with the same names."""
    return encode_texts(docs, load_piece_model(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and rereading it."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    spark = build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
