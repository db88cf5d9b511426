"""Exact substring deduplication using suffix arrays.

A window is a fixed-length byte string. A byte is removed if it is covered by a window that also
occurs earlier in the corpus. Merging all pairs of shards would take quadratic time, so the text is
first partitioned by content:

1. Identical texts are deduplicated; all but the first are removed entirely.
2. Each run of windows is assigned an anchor, which identical windows share. A run whose anchor is
   unique in the corpus cannot have duplicates, so its bytes are never shuffled.
3. The other runs are bucketed by anchor and deduplicated within each bucket, which makes more
   anchors unique. The remainder is sharded in corpus order. Each shard gets a suffix array and a
   longest common prefix (LCP) array, and is merged into the earlier shards by binary search.
4. Hot anchors, which are too frequent for one bucket, are salted across several. The first
   occurrences within each of those buckets are then compared across buckets.

Hashes are only used to partition the windows. Matches are determined by exact byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlean.llm.anchors import MIN_WINDOW_LENGTH, anchored_runs, windows_per_run
from wordlean.llm.batches import (
    WIDE_SLICE_BYTES,
    to_binary_array,
    size_bounded_slices,
    byte_lengths,
    concatenated_bytes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from wordlean.llm.columns import let, merge_spans, null_to_empty
from wordlean.llm.frames import (
    ROW_KEY_COLUMNS,
    join_results,
    row_key,
    with_join_hint,
    deduplicate_docs,
)
from wordlean.llm.suffix_arrays import sliding_byte_view, first_occurrences
from wordlean.session import get_shuffle_partitions, store

_SHARD_BYTES = 1 << 17
_BUCKET_BYTES = 2 << 20
_BUCKETS_PER_PARTITION = 8
_RUNS_PER_PART = (500, 50_000)
_RUNS_PER_GROUP = 1 << 19

_RUN = np.dtype(
    [
        ("anchor", "<i8"),
        ("tag", "<i8"),
        ("weight", "<i4"),
        ("start", "<i4"),
        ("count", "<i4"),
    ]
)
_SEGMENTS = "anchor bigint, recurs boolean, id bigint, version bigint, start int, content binary"
_MATCHED = "id bigint, version bigint, start int, end int, undecided binary"


def _doc_fingerprint() -> Column:
    """Return a compact hash of the document key. Collisions add work but do not affect results."""
    return F.xxhash64(*ROW_KEY_COLUMNS).alias("tag")


def _compute_digests(texts: DataFrame) -> DataFrame:
    """Compute each text's SHA-256 ``digest`` and ``end`` offset (its length in bytes)."""
    digest = F.unhex(F.sha2("text", 256))
    size = F.octet_length("text")
    return store(
        texts.select(*ROW_KEY_COLUMNS, digest.alias("digest"), size.alias("end"))
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return one full-text span for each document that exactly duplicates an earlier one."""
    first_docs = digests.groupBy("digest").agg(
        F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first"), F.count("*").alias("n")
    )
    return store(
        digests.join(
            with_join_hint(store(first_docs.where("n > 1").drop("n"))), "digest"
        )
        .where(F.struct(*ROW_KEY_COLUMNS) != F.col("first"))
        .select(*ROW_KEY_COLUMNS, F.lit(0).alias("start"), "end")
    )


def _find_shared_runs(texts: DataFrame, n_bytes: int, length: int) -> DataFrame:
    """Find runs with a non-unique anchor. At least one row per anchor carries its ``total`` count.

    Anchors are counted in groups of bounded size. Each slice packs its runs into one row per group.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_groups = max(
        n_partitions * _BUCKETS_PER_PARTITION,
        math.ceil(n_bytes / windows_per_run(length) / _RUNS_PER_GROUP),
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = concatenated_bytes(batch["text"])
            sizes = byte_lengths(batch["text"])
            for runs in anchored_runs(data, sizes, length, WIDE_SLICE_BYTES):
                # An anchor's first run carries its count for the whole slice. Later runs are
                # known to be shared, so they get their own keys to avoid partition skew.
                fingerprints = batch["tag"].to_numpy()[runs.owners]
                anchor_ids = pd.factorize(runs.anchors)[0]
                is_duplicate = pd.Index(anchor_ids).duplicated()
                run_keys = mix64((fingerprints + runs.starts).view(np.uint64)).view(
                    np.int64
                )
                weights = np.where(
                    is_duplicate, 2, np.bincount(anchor_ids)[anchor_ids] + runs.recurs
                )
                keys = np.where(is_duplicate, run_keys, runs.anchors)
                records = np.rec.fromarrays(
                    [keys, fingerprints, weights, runs.starts, runs.counts], _RUN
                )
                group_ids = (keys % n_groups).astype(np.min_scalar_type(n_groups))
                records = records.take(group_ids.argsort(kind="stable"))
                n_runs = np.bincount(group_ids)
                nonempty_groups = np.flatnonzero(n_runs)
                packed = to_binary_array(
                    records.view(np.uint8), n_runs[nonempty_groups] * _RUN.itemsize
                )
                yield pa.record_batch({"group": nonempty_groups, "runs": packed})

    def filter_shared_runs(group: pa.Table) -> pa.Table:
        runs = concatenated_bytes(group["runs"].combine_chunks()).view(_RUN)
        anchor_ids = pd.factorize(runs["anchor"].copy())[0]
        totals = np.bincount(anchor_ids, runs["weight"]).astype(np.int64)[anchor_ids]
        runs, totals = runs[totals > 1], totals[totals > 1]
        frequent_anchors = pa.array(
            runs["anchor"].copy(), mask=totals <= _RUNS_PER_PART[0]
        )
        location_cols = {name: runs[name].copy() for name in ("tag", "start", "count")}
        return pa.table({**location_cols, "anchor": frequent_anchors, "total": totals})

    packed_runs = texts.select(_doc_fingerprint(), "text").mapInArrow(
        pack_runs, "group bigint, runs binary"
    )
    groups = packed_runs.repartition(n_partitions, "group").groupBy("group")
    schema = "tag bigint, start int, count int, anchor bigint, total bigint"
    return store(groups.applyInArrow(filter_shared_runs, schema))


def _extract_segments(
    texts: DataFrame, shared_runs: DataFrame, length: int
) -> DataFrame:
    """Extract the anchor, position and bytes of each shared run."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_bytes, offsets = concatenated_bytes(batch["text"]), counts_to_offsets(
                byte_lengths(batch["text"])
            )
            region_rows = pc.list_parent_indices(batch["regions"]).to_numpy()
            starts, stops = (
                field.to_numpy() for field in batch["regions"].flatten().flatten()
            )
            sizes = stops - starts + length - 1
            data = np.concatenate(
                [
                    text_bytes[pos : pos + n]
                    for pos, n in zip(offsets[region_rows] + starts, sizes)
                ]
            )
            for runs in anchored_runs(data, sizes, length, _SHARD_BYTES):
                run_sizes, run_rows = runs.counts + length - 1, region_rows[runs.owners]
                content = data[
                    concat_ranges(
                        counts_to_offsets(sizes)[runs.owners] + runs.starts, run_sizes
                    )
                ]
                yield pa.record_batch(
                    {
                        "anchor": runs.anchors,
                        "recurs": runs.recurs,
                        **{
                            name: batch[name].take(run_rows) for name in ROW_KEY_COLUMNS
                        },
                        "start": np.int32(starts[runs.owners] + runs.starts),
                        "content": to_binary_array(content, run_sizes),
                    }
                )

    span = F.struct("start", (F.col("start") + F.col("count")).alias("end"))
    spans = shared_runs.groupBy("tag").agg(F.collect_list(span).alias("spans"))
    regions = store(spans.select("tag", merge_spans(F.col("spans")).alias("regions")))
    candidate_texts = texts.select("*", _doc_fingerprint()).join(
        with_join_hint(regions), "tag"
    )
    return candidate_texts.mapInArrow(slice_segments, _SEGMENTS)


def _assign_buckets(
    segments: DataFrame, shared_runs: DataFrame, length: int
) -> DataFrame:
    """Assign each segment to a size-bounded ``bucket`` by anchor, salting and flagging hot anchors."""
    n_partitions = get_shuffle_partitions(shared_runs.sparkSession)
    n_runs, n_windows = shared_runs.agg(F.count("*"), F.sum("count")).first()
    n_bytes = (n_windows or 0) + n_runs * (length - 1)
    n_buckets = max(
        n_partitions * _BUCKETS_PER_PARTITION, math.ceil(n_bytes / _BUCKET_BYTES)
    )
    runs_per_part = int(np.clip(n_runs // n_partitions, *_RUNS_PER_PART))
    n_parts = F.ceil(F.col("total") / runs_per_part).alias("n_parts")
    hot_anchors = store(
        shared_runs.where(F.col("total") > runs_per_part)
        .select("anchor", n_parts)
        .distinct()
    )
    salt = F.pmod(F.xxhash64(*ROW_KEY_COLUMNS, "start"), F.col("n_parts"))
    return segments.join(with_join_hint(hot_anchors), "anchor", "left").select(
        F.pmod(F.xxhash64("anchor", salt), F.lit(n_buckets)).alias("bucket"),
        F.col("n_parts").isNotNull().alias("is_split"),
        "anchor",
        "recurs",
        *ROW_KEY_COLUMNS,
        "start",
        "content",
    )


def _match_bucket(bucket: pa.Table, length: int) -> pa.Table:
    """Return a bucket's repeated spans, plus first-seen windows of salted anchors as ``undecided``."""
    bucket = bucket.combine_chunks().sort_by(
        [(name, "ascending") for name in [*ROW_KEY_COLUMNS, "start"]]
    )
    content_ids = pc.dictionary_encode(bucket["content"].combine_chunks()).indices
    is_duplicate = pd.Index(content_ids.to_numpy()).duplicated()
    duplicates = bucket.filter(is_duplicate)
    distinct_segments = bucket.filter(~is_duplicate)
    duplicate_spans = (
        duplicates.select([*ROW_KEY_COLUMNS, "start"])
        .append_column(
            "end",
            pc.add(duplicates["start"], np.int32(byte_lengths(duplicates["content"]))),
        )
        .append_column("undecided", pa.nulls(len(duplicates), pa.binary()))
    )
    may_match = pd.Index(distinct_segments["anchor"].to_numpy()).duplicated(keep=False)
    may_match |= (
        distinct_segments["recurs"].to_numpy()
        | distinct_segments["is_split"].to_numpy()
    )
    if not may_match.any():
        return duplicate_spans
    return pa.concat_tables(
        [duplicate_spans, _match_windows(distinct_segments.filter(may_match), length)]
    )


def _match_windows(bucket: pa.Table, length: int) -> pa.Table:
    """Match like ``_match_bucket``, but on individual windows. Segments must be in corpus order."""
    content = bucket["content"].combine_chunks().cast(pa.binary())
    # A unique separator after each segment stops matches there, bounding the number of sort passes.
    separators = to_binary_array(
        np.arange(len(bucket), dtype="<u4"), np.full(len(bucket), 4)
    )
    text = concatenated_bytes(pc.binary_join_element_wise(content, separators, b""))
    sizes = byte_lengths(content) + 4
    offsets = counts_to_offsets(sizes)
    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(offsets[:-1], byte_lengths(content) - length + 1)] = True
    shards = [
        slice(offsets[row_slice.start], offsets[row_slice.stop])
        for row_slice in size_bounded_slices(sizes, _SHARD_BYTES)
    ]
    first_starts = first_occurrences(text, is_window, length, shards)

    def build_span_table(
        starts: np.ndarray, ends: np.ndarray, undecided: pa.Array
    ) -> pa.Table:
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = bucket["start"].to_numpy()[row_indices] - offsets[row_indices]
        span_cols = {"start": np.int32(starts + shift), "end": np.int32(ends + shift)}
        key_cols = {name: bucket[name].take(row_indices) for name in ROW_KEY_COLUMNS}
        return pa.table({**key_cols, **span_cols, "undecided": undecided})

    is_window[first_starts] = False
    starts, stops = np.flatnonzero(np.diff(is_window, prepend=False)).reshape(-1, 2).T
    repeated_spans = build_span_table(
        starts, stops + length - 1, pa.nulls(len(starts), pa.binary())
    )
    pending_starts = first_starts[
        np.repeat(bucket["is_split"].to_numpy(), sizes)[first_starts]
    ]
    windows = to_binary_array(
        sliding_byte_view(text, f"S{length}")[pending_starts],
        np.full(len(pending_starts), length),
    )
    return pa.concat_tables(
        [
            repeated_spans,
            build_span_table(pending_starts, pending_starts + length, windows),
        ]
    )


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return the maximal repeated spans as ``repeats``, omitting documents that have none."""
    texts = deduplicate_docs(docs.select("doc_id", "text")).select(*row_key(), "text")
    texts = texts.where(F.octet_length("text") >= length)
    digests = _compute_digests(texts)
    duplicates = _find_exact_duplicates(digests)
    distinct_texts = texts.join(
        with_join_hint(duplicates.select(ROW_KEY_COLUMNS)), ROW_KEY_COLUMNS, "left_anti"
    )
    shared_runs = _find_shared_runs(
        distinct_texts, digests.agg(F.sum("end")).first()[0] or 0, length
    )

    def match(bucket: pa.Table) -> pa.Table:
        return _match_bucket(bucket, length)

    buckets = _assign_buckets(
        _extract_segments(texts, shared_runs, length), shared_runs, length
    )
    # Segments compress well but are expensive to match, so partitions must not be coalesced by size.
    buckets = buckets.repartition(get_shuffle_partitions(docs.sparkSession), "bucket")
    matches = store(buckets.groupBy("bucket").applyInArrow(match, _MATCHED))
    row_num = F.row_number().over(
        Window.partitionBy("undecided").orderBy(*ROW_KEY_COLUMNS, "start")
    )
    cross_bucket_spans = (
        matches.dropna().withColumn("place", row_num).where("place > 1")
    )
    within_bucket_spans = matches.where(F.isnull("undecided"))
    return (
        duplicates.union(within_bucket_spans.select(duplicates.columns))
        .union(cross_bucket_spans.select(duplicates.columns))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .select(*ROW_KEY_COLUMNS, merge_spans(F.col("spans")).alias("repeats"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    retained_chunks = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(retained_chunks, "").cast("binary")


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Deduplicate substrings across the corpus, adding ``repeats``, ``kept_bytes`` and ``kept_text``.

    A byte of the UTF-8 text is removed if it is covered by a window of ``length`` bytes that also
    occurs earlier, either in a document with a smaller id or in the same document. Windows never
    cross documents, may overlap, and are matched against the original input. ``repeats`` lists the
    maximal removed spans as ``start, end``. A span boundary can split a multi-byte character, whose
    remaining bytes become U+FFFD in ``kept_text``.

    Null texts are treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and all get its result.
    """
    if not MIN_WINDOW_LENGTH <= length <= _SHARD_BYTES:
        raise ValueError(f"length must be from {MIN_WINDOW_LENGTH} to {_SHARD_BYTES}")
    joined_df = join_results(docs, _find_repeated_spans(docs, length))
    kept_bytes = let(
        null_to_empty("text").cast("binary"),
        lambda content: _remove_spans(content, F.col("repeats")),
    )
    return (
        joined_df.withColumn("repeats", F.coalesce("repeats", F.array()))
        .withColumn("kept_bytes", kept_bytes)
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )
