"""Parquet tables with exactly-once commits of numbered batches.

Each batch is written to a directory and becomes visible once its commit marker exists. Directories
are reused after compaction, so storage stays proportional to the live data.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlean.session import create_small_dataframe
from wordlean.sources.paths import literal, list_matching_names, touch

_FAN_IN = 8
_MOST_APPENDS_MERGED = _FAN_IN**2
_MARKER = "_COMMITTED_"


@dataclass(frozen=True)
class BatchTable:
    """A single-writer, merge-on-read table for many small batches, numbered sequentially from 0.

    Write cost scales with batch size rather than table size. To keep reads fast, every 8th commit
    compacts the last 8 batches, and every 64th the last 64. ``merge`` combines rows that share a
    key across batches and must be associative. With it, compaction continues to larger spans.
    Without it, the table is append-only and compaction stops at 64 batches.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None

    def _span(self, batch_id: int) -> int:
        """Return how many batches, ending with ``batch_id``, are stored in its directory."""
        span = 1
        while (batch_id + 1) % (span * _FAN_IN) == 0 and not self._is_final(span):
            span *= _FAN_IN
        return span

    def _is_final(self, span: int) -> bool:
        return self.merge is None and span == _MOST_APPENDS_MERGED

    def _folder(self, batch_id: int) -> str:
        span = self._span(batch_id)
        slot = batch_id // span if self._is_final(span) else batch_id // span % _FAN_IN
        return f"{self.path}/span-{span}-slot-{slot}"

    def next_id(self) -> int:
        """Return the ID of the first uncommitted batch."""
        markers = list_matching_names(self.spark, f"{literal(self.path)}/*/{_MARKER}*")
        return (
            max((int(name.removeprefix(_MARKER)) for name in markers), default=-1) + 1
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_id < self.next_id()

    def folders(self, before: int, since: int = 0) -> list[str]:
        """Return the fewest directories that cover the batch IDs in ``[since, before)``."""
        paths = []
        while before > since:
            paths.append(self._folder(before - 1))
            before -= self._span(before - 1)
        return paths

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(literal, paths))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``.

        If given, ``before`` must be the latest committed batch ID or the next one.
        """
        paths = self.folders(self.next_id() if before is None else before)
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self._scan(paths)
        return self.merge(df) if self.merge and len(paths) > 1 else df

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Write and commit a batch, overwriting any partial output from a failed attempt."""
        paths_to_compact = self.folders(
            batch_id, since=batch_id + 1 - self._span(batch_id)
        )
        if paths_to_compact:
            changes = changes.unionByName(self._scan(paths_to_compact))
            changes = self.merge(changes) if self.merge else changes
        changes = changes.orderBy(self.sorted_by) if self.sorted_by else changes
        changes.write.mode("overwrite").parquet(self._folder(batch_id))
        touch(self.spark, f"{self._folder(batch_id)}/{_MARKER}{batch_id}")

    def unseen(self, rows: DataFrame, before: int) -> DataFrame:
        """Return the ``rows`` whose numeric ``sorted_by`` key is in no batch prior to ``before``.

        Incoming keys are bucketed into a few tight ranges by the base-4 logarithm of their distance
        from the maximum key. Predicate pushdown skips Parquet pages outside those ranges, so a
        single very old key costs one page read instead of a full table scan.
        """
        key = F.col(self.sorted_by)
        max_key = rows.agg(F.max(key)).first()[0] if before else None
        if max_key is None:
            return rows
        bucket = F.floor(F.log(4.0, F.lit(float(max_key)) - key + 1))
        key_ranges = rows.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        range_filter = reduce(
            operator.or_, [key.between(low, high) for _, low, high in key_ranges]
        )
        return rows.join(
            self.read(before).where(range_filter), self.sorted_by, "left_anti"
        )


class SnapshotTable(BatchTable):
    """A table for a few large batches, where each commit writes a full snapshot.

    Snapshots alternate between two directories. The one with the higher commit marker is a plain
    Parquet table that any tool can read.
    """

    def _span(self, batch_id: int) -> int:
        return batch_id + 1

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/snapshot-{batch_id % 2}"
