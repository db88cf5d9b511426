"""Command-line interface with one subcommand per job, plus ``query`` for the named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from wordlean.functions.labels import POLAR_LABELS
from wordlean.jobs import (
    corpora,
    exports,
    saved_counts,
    staged,
    streams,
    tweets,
    word_index,
)
from wordlean.plans.catalog import QUERIES
from wordlean.session import build_session
from wordlean.sources.paths import require_disjoint_paths
from wordlean.sources.tables import REQUESTS_SCHEMA, read_parquet, write_table

# Each subcommand's arguments are derived from its job's signature, in parameter order.
JOBS: dict[str, Callable] = {
    "clean": exports.clean_corpus,
    "count": corpora.word_counts,
    "lookup": saved_counts.lookup_words,
    "polarity": saved_counts.word_polarity,
    "run-stages": staged.staged_run,
    "raw-polarity": exports.raw_to_polarity,
    "raw-top-words": exports.raw_to_top_words,
    "load-exports": exports.load_export_table,
    "check-layout": exports.validate_export_layout,
    "audit-cleaning": exports.cleaning_audit,
    "blocklist-losses": exports.blocklist_losses,
    "count-per-file": corpora.word_counts_per_file,
    "parse-records": corpora.parse_labelled_records,
    "audit-corpus": corpora.corpus_file_audit,
    "csv-to-txt": corpora.csv_to_txt,
    "check-parity": corpora.format_parity_check,
    "merge-counts": saved_counts.merge_counts,
    "validate-counts": saved_counts.validate_counts,
    "drift": saved_counts.polarity_drift,
    "update-index": word_index.upsert_word_index,
    "tokenize": tweets.tokenize_tweets,
    "summarize": tweets.summarize_words,
    "estimate": tweets.estimate_counts,
    "train": tweets.train_classifier,
    "classify": tweets.classify,
    "stream-clean": streams.clean_corpus,
    "stream-count": streams.count_words,
    "stream-index": streams.update_index,
    "stream-lookup": streams.answer_lookups,
    "stream-hourly": streams.count_hourly,
    "stream-weekly": streams.rank_weekly,
}

_PARAMETERS = {
    "source": {"help": "the input file, folder or glob"},
    "corpus": {"help": "the cleaned datasets to count afresh"},
    "counts": {"help": "the saved count files to answer from"},
    "summary": {"help": "the folder that 'summarize' wrote"},
    "model": {"help": "the model folder that 'train' wrote"},
    "folder": {"help": "the folder of Parquet tables"},
    "output": {"help": "the folder to write"},
    "quarantine": {"help": "the folder for lines that are set aside"},
    "saved_counts": {"help": "count files that a new index starts from"},
    "root": {
        "help": "the folder below which files are named; by default, that of the source"
    },
    "k": {"help": "the length of each list", "type": int},
    "interval": {"help": "keep running, with a batch this often, such as '30 seconds'"},
    "files_per_batch": {"help": "the most files that one batch takes", "type": int},
}
_PATH_PARAMETERS = (
    "source",
    "corpus",
    "counts",
    "summary",
    "model",
    "folder",
    "output",
    "quarantine",
)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")


def _add_command(subparsers, name: str, job: Callable) -> None:
    parser = subparsers.add_parser(
        name, help=_docstring_summary(job), description=_docstring_summary(job)
    )
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.name == "terms":
            parser.add_argument("terms", nargs="*", help="the words to look up")
            parser.add_argument(
                "--requests", help="a Parquet table to take the words from"
            )
        elif parameter.name in _PATH_PARAMETERS:
            extra_kwargs = (
                {} if parameter.default is parameter.empty else {"nargs": "?"}
            )
            parser.add_argument(
                parameter.name, **_PARAMETERS[parameter.name], **extra_kwargs
            )
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, **_PARAMETERS[parameter.name]
            )
    if inspect.signature(job).return_annotation == "DataFrame":
        parser.add_argument(
            "--save", metavar="FOLDER", help="store the whole result as Parquet"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "wordlean", description="Word statistics of labelled tweets."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the progress of jobs"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, plan in QUERIES.items():
        _add_command(query_subparsers, name, plan)
    return parser


def format_answer(row: Row) -> str:
    """Format a lookup result for terminal output."""
    if not row.is_found:
        return "word not found"
    label_lines = [
        f"{label.title()}: {row[f'{label}_pct']}% ({row[label]} occurrences)"
        for label in POLAR_LABELS
    ]
    return "\n".join([row.word, *label_lines])


def _run_job(
    spark: SparkSession,
    job: Callable,
    requests: str | None = None,
    save: str | None = None,
    show: int = 0,
    **job_kwargs,
) -> None:
    if save:
        for path in filter(
            None, [requests, *map(job_kwargs.get, (*_PATH_PARAMETERS, "saved_counts"))]
        ):
            require_disjoint_paths(spark, path, save)
    if requests:
        job_kwargs["terms"] = read_parquet(spark, requests, REQUESTS_SCHEMA)
    result = job(spark, **job_kwargs)
    if not isinstance(result, DataFrame):
        print(result)
    elif save:
        write_table(result, save)
    elif job is saved_counts.lookup_words and not requests:
        for row in sorted(result.collect()):
            print(format_answer(row))
    elif show:
        result.show(show, truncate=80)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    if "terms" in args and bool(args["terms"]) == bool(args["requests"]):
        parser.error("give either words or --requests")
    if args.pop("verbose"):
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _run_job(build_session(), **args)
    except (FileNotFoundError, ValueError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0
