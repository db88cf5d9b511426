"""Parse raw export lines into typed tweets, preserving the data that line-by-line cleaning loses.

A line beginning with a group id and a comma starts a record; any other line continues the latest
record in its file. Unlike CSV quoting, this rule recovers immediately from a stray quote.

Records are validated line by line, so rejected records are never assembled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlean.functions.csv_fields import QUOTED_FIELD, unquote
from wordlean.operators.evaluation import with_columns_no_pushdown
from wordlean.operators.export_audits import EXPORT_COLUMNS
from wordlean.operators.joins import LookupTable, join_lookup
from wordlean.operators.ranking import make_quantile_bucketizer
from wordlean.session import pin

_HEADER_PATTERN = r"(?i)^\x{feff}?group_id,"
_RECORD_PREFIX_PATTERN = "^([0-9]{0,18}+),"
_FIELD_PATTERN = f'({QUOTED_FIELD}|[^,"]*+),'
_RECORD_START_PATTERN = _RECORD_PREFIX_PATTERN + _FIELD_PATTERN + _FIELD_PATTERN
_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+\z'
_PARTIAL_FIELD_PATTERN = r'[^,"]*+\z'

# Parser state of the topic and sentiment fields at the end of a line. Each pattern maps to the
# shortest text that leaves the parser in the same state. No match gives null, meaning rejected.
_ACCEPTED_STATE = ",,"
_PARSER_STATES = {
    _FIELD_PATTERN + _FIELD_PATTERN: _ACCEPTED_STATE,
    _FIELD_PATTERN + _UNCLOSED_QUOTE_PATTERN: ',"',
    _FIELD_PATTERN + _PARTIAL_FIELD_PATTERN: ",\n",
    _UNCLOSED_QUOTE_PATTERN: '"',
    _PARTIAL_FIELD_PATTERN: "\n",
}
_RECORD_KEYS = ["file_name", "record_id"]

MAX_RECORD_BYTES = 256 << 20


def _parser_state_after(text: Column) -> Column:
    return F.coalesce(
        *[
            F.when(text.rlike(f"^{pattern}"), state)
            for pattern, state in _PARSER_STATES.items()
        ]
    )


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add the ``record_id`` and ``state`` of each line's latest record start, plus ``is_whole``.

    Files are split into quantile buckets by ``line_id``, and the last record start before each
    bucket is carried forward into it. ``is_whole`` is true when both a line and the next line in
    its bucket start a record.
    """
    line = F.col("line")
    data_lines = lines.where((line != "") & ~line.rlike(_HEADER_PATTERN))
    state = _parser_state_after(F.substr(line, F.instr(line, ",") + 1)).alias("state")
    record_start = F.when(
        line.rlike(_RECORD_PREFIX_PATTERN),
        F.struct(F.col("line_id").alias("record_id"), state),
    )
    bucketize = make_quantile_bucketizer(lines, "line_id")
    bucketed_lines = with_columns_no_pushdown(
        data_lines, opening=record_start, slice=bucketize(F.col("line_id"))
    )
    preceding_window = Window.partitionBy("file_name").orderBy("slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_starts = (
        bucketed_lines.groupBy("file_name", "slice")
        .agg(F.max("opening").alias("last"))
        .select(
            "file_name", "slice", F.max("last").over(preceding_window).alias("carried")
        )
    )
    bucket_window = Window.partitionBy("file_name", "slice").orderBy("line_id")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_single_line = (
        F.col("opening").isNotNull() & F.lead("opening").over(bucket_window).isNotNull()
    )
    latest_start = F.coalesce(F.max("opening").over(running_window), "carried")
    return (
        join_lookup(bucketed_lines, carried_starts, ["file_name", "slice"])
        .withColumns({"latest": latest_start, "is_whole": is_single_line})
        .select(*lines.columns, "latest.*", "is_whole")
    )


def _find_accepted_multiline_records(record_lines: DataFrame) -> DataFrame:
    """Return the valid records whose topic or sentiment extends past their first line.

    Parser states only advance, so the first two transitions determine whether a record is valid.
    """
    line_id, state = F.col("line_id"), F.col("state")
    pending_lines = record_lines.where(state != _ACCEPTED_STATE).withColumn(
        "after", F.col("record_id")
    )
    next_state = _parser_state_after(F.concat(state, "line"))
    transition = F.min(
        F.struct(line_id.alias("after"), next_state.alias("state"))
    ).alias("move")

    def find_next_transitions(df: DataFrame) -> DataFrame:
        transition_lines = df.where(
            (line_id > F.col("after")) & ~next_state.eqNullSafe(state)
        )
        return (
            transition_lines.groupBy(*_RECORD_KEYS)
            .agg(transition)
            .select(*_RECORD_KEYS, "move.*")
        )

    first_transitions = LookupTable.of(find_next_transitions(pending_lines))
    second_transitions = find_next_transitions(
        first_transitions.join(pending_lines.drop("after", "state"), _RECORD_KEYS)
    )
    return (
        first_transitions.entries.union(second_transitions)
        .where(state == _ACCEPTED_STATE)
        .select(*_RECORD_KEYS, "after")
    )


def assign_records(lines: DataFrame) -> DataFrame:
    """Add ``record_id`` and the record's ``is_accepted`` flag to each numbered line.

    Empty lines and headers are dropped. Lines before a file's first record start are rejected.
    """
    record_lines = pin(_with_record_starts(lines))
    is_accepted = (
        F.col("state").eqNullSafe(_ACCEPTED_STATE) | F.col("after").isNotNull()
    )
    return (
        join_lookup(
            record_lines,
            _find_accepted_multiline_records(record_lines),
            _RECORD_KEYS,
            "left",
        )
        .withColumn("is_accepted", is_accepted)
        .drop("state", "after")
    )


def _assemble_records(assigned_lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Build the text of each accepted ``record``, shuffling only those that may be multiline."""
    grouped_lines = assigned_lines.where("is_accepted AND NOT is_whole").groupBy(
        *_RECORD_KEYS
    )
    record_sizes = grouped_lines.agg(F.sum(F.octet_length("line") + 1).alias("n_bytes"))
    if oversized := record_sizes.where(F.col("n_bytes") > max_record_bytes).first():
        raise ValueError(
            f"the record at line {oversized.record_id} of {oversized.file_name} has {oversized.n_bytes} bytes, "
            "too many for one row"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
    single_line_records = assigned_lines.where("is_accepted AND is_whole").select(
        *_RECORD_KEYS, "line"
    )
    return grouped_lines.agg(F.array_join(sorted_lines, "\n").alias("record")).union(
        single_line_records
    )


def parse_accepted_tweets(
    assigned_lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse accepted records into typed columns, unquoting fields and setting empty ones to null.

    A record too large for one row raises ``ValueError`` instead of being truncated or dropped.
    """
    leading_fields = [
        F.regexp_extract("record", _RECORD_START_PATTERN, group).alias(name)
        for group, name in enumerate(EXPORT_COLUMNS[:-1], start=1)
    ]
    text = F.regexp_replace("record", _RECORD_START_PATTERN, "").alias("text")
    return (
        _assemble_records(assigned_lines, max_record_bytes)
        .select(F.col("record_id").alias("line_id"), "file_name", *leading_fields, text)
        .withColumns({name: unquote(F.col(name)) for name in EXPORT_COLUMNS})
        .withColumns({name: F.nullif(name, F.lit("")) for name in EXPORT_COLUMNS})
        .withColumn("group_id", F.col("group_id").cast("bigint"))
    )


def get_rejected_lines(assigned_lines: DataFrame) -> DataFrame:
    """Return the raw lines of rejected records as ``file_name, line_id, line``."""
    return assigned_lines.where("NOT is_accepted").select(
        "file_name", "line_id", "line"
    )
