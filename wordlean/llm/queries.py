"""Queries that run each operator on a full table with its standard parameters.

Queries read from a directory containing ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``, each stored as ``<name>.parquet``. Large outputs are summarized as counts and
SHA-256 digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlean.llm.chat import (
    INSTRUCTION_TEMPLATE,
    TURNS_PER_PART,
    format_parts,
    loss_text,
    parse_chat,
    validate_turns,
)
from wordlean.llm.columns import in_fold, null_to_empty
from wordlean.llm.decontamination import find_contamination
from wordlean.llm.language_model import (
    count_vocabulary,
    fit_language_model,
    score_texts,
    tokenize_texts,
)
from wordlean.llm.near_duplicates import find_near_duplicates
from wordlean.llm.pieces import encode_texts, load_piece_model
from wordlean.llm.pii import find_pii, fit_pii_model
from wordlean.llm.quality import (
    apply_quality_rules,
    fit_quality_rules,
    compute_quality_metrics,
)
from wordlean.llm.repeats import remove_repeated_spans
from wordlean.llm.tables import read_corpus_table
from wordlean.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from wordlean.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from wordlean.session import store

# (number of folds, fold held out from training). Folds are assigned by the checksum of the id.
TOXICITY_TEST_FOLD = (5, 0)
LIKELIHOOD_TEST_FOLD = (7, 2)

SITE_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and overlapping spans."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    n_items = (
        F.size(F.array_distinct("overlaps.item_id")).cast("bigint").alias("n_items")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", n_items, "overlaps"
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Evaluate each page's URL against ``SITE_RULES`` and a blocklist."""
    flagged_df = apply_url_rules(pages, blocklist, SITE_RULES)
    return flagged_df.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def chat_digests(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Format each conversation, then hash the turns and loss text extracted from the result.

    Conversations are processed in parts. Only the two strings to hash are collected per conversation.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def hash_parts(col_name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", col_name)))
        return F.sha2(F.array_join(sorted_parts[col_name], ""), 256)

    parts = (
        format_parts(turns, turns_per_part=turns_per_part)
        .withColumn("turns", parse_chat(F.col("text")))
        .select(
            "conv_id",
            "part",
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("turns", serialize_turn), "").alias("listed"),
            loss_text(F.col("segments")).alias("loss"),
            F.length("text").alias("n_chars"),
        )
    )
    digests = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        hash_parts("listed").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_parts("loss").alias("loss_sha256"),
        (F.sum("n_chars") + len(INSTRUCTION_TEMPLATE.preamble)).alias(
            "formatted_chars"
        ),
    )
    validation_df = validate_turns(turns, turns_per_part=turns_per_part)
    validation_df = validation_df.select(
        F.col("conv_id").alias("judged"), "valid"
    ).hint("merge")
    return digests.join(
        validation_df, F.col("conv_id").eqNullSafe(F.col("judged"))
    ).drop("judged")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def serialize_spans(col_name: str) -> Column:
        span_strings = F.transform(
            col_name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_certain_spans(pii_type: str) -> Column:
        matching_spans = F.filter("certain", lambda span: span["kind"] == pii_type)
        return F.size(matching_spans).cast("bigint").alias(f"n_{pii_type}")

    docs = read_corpus_table(spark, sf_dir, "documents")
    pii_df = find_pii(docs, fit_pii_model(docs))
    return pii_df.withColumn(
        "certain", F.filter("pii", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_certain_spans, ["email", "ip", "card", "phone"]),
        F.sha2(serialize_spans("certain"), 256).alias("base_sha256"),
        serialize_spans("pii").alias("spans"),
    )


def piece_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's top four subword segmentations and whether the best one round-trips."""
    encoded_df = encode_texts(
        read_corpus_table(spark, sf_dir, "documents"), load_piece_model(spark)
    )
    n_pieces = F.size("ids").cast("bigint").alias("n_pieces")
    return encoded_df.select(
        "doc_id", n_pieces, "ids", "score", "alternatives", "round_trip"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return find_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's counts and filter result."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    metrics_df = store(
        compute_quality_metrics(docs.select("doc_id", "text")).drop("text")
    )
    flagged_df = apply_quality_rules(metrics_df, fit_quality_rules(metrics_df, labels))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on all but the test fold."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(*LIKELIHOOD_TEST_FOLD)
    tokenized_df = tokenize_texts(docs, count_vocabulary(docs.where(~held_out)))
    model = fit_language_model(tokenized_df.where(~held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    score_cols = ["n_tokens", "n_known", train_tokens, "base_score", "score"]
    return score_texts(tokenized_df, model).select(
        "doc_id", held_out.alias("held_out"), *score_cols
    )


def fit_lexicon_from_labels(docs: DataFrame, sf_dir: str) -> Lexicon:
    """Fit a toxicity lexicon on ``docs``, excluding the labels in the test fold."""
    labels = read_corpus_table(docs.sparkSession, sf_dir, "labels")
    return fit_lexicon(docs, labels.where(~in_fold(*TOXICITY_TEST_FOLD)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return score_toxicity(docs, fit_lexicon_from_labels(docs, sf_dir)).select(
        "doc_id",
        in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "n_hits",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of the remaining bytes."""
    n_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    return remove_repeated_spans(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
