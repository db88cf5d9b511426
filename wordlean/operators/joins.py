"""Skew-tolerant joins of a large DataFrame to a lookup table with one row per key.

Word frequencies are so skewed that a plain shuffle join on word sends much of the data to one task,
while a vocabulary keeps growing and cannot always be broadcast. The lookup table's size therefore
determines the join strategy:

* within the broadcast limit, the table is broadcast and the large side is not shuffled;
* above it, a single sort-merge join is used, in which the rows of each hot key are salted and that
  key's lookup row is replicated for every salt.

Hot keys are detected from counts in the lookup table, or else by sampling the first input rows.
This avoids a full scan, and a wrong estimate only causes partition skew, which adaptive query
execution then corrects.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from wordlean.session import cached, pin, get_shuffle_partitions, create_small_dataframe

BROADCAST_LIMIT_CONF_KEY = "spark.wordlean.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SALT_COLUMN = "join_salt"
# Expected upper bound on the rows per (key, salt) pair, as a fraction of an average partition.
_HOT_KEY_PARTITION_FRACTION = 1 / 16
_SAMPLE_ROWS = 20_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum bytes of row data that one join may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on a value's size within a row, including its eight-byte slot."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value) + 8
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(8),
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value).cast("bigint") * 9 + 16
    elif isinstance(data_type, ArrayType):
        header_bytes = F.lit(16).cast("bigint")
        element_type = data_type.elementType
        payload_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, element_type) + 1,
        )
    else:
        return F.lit(8).cast("bigint")
    return F.coalesce(payload_bytes.cast("bigint"), F.lit(0)) + 8


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(8),
    )


@dataclass(frozen=True)
class JoinStrategy:
    """A broadcast join if ``hot_keys`` is ``None``, otherwise a salted sort-merge join.

    ``hot_keys`` holds ``hot_key_hash, n_salts`` for at most 16 keys per shuffle partition.
    Iterative jobs choose the strategy once, pre-partition their input, and join it to each new
    version of a lookup table.
    """

    keys: list[str]
    hot_keys: DataFrame | None

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``; ``how`` is inner, left, left_semi or left_anti."""
        if self.hot_keys is None:
            return df.join(F.broadcast(lookup_df), self.keys, how)
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("n_salts", F.lit(1)) - 1))
        replicated_df = self._with_salt(lookup_df, all_salts).hint("merge")
        return (
            self._salted(df)
            .join(replicated_df, [*self.keys, _SALT_COLUMN], how)
            .drop(_SALT_COLUMN)
        )

    @contextmanager
    def laid_out(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` prepared so that ``join`` need not shuffle or sort it within the context."""
        if self.hot_keys is None:
            yield df
            return
        n_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned_df = self._salted(df).repartition(
            n_partitions, *self.keys, _SALT_COLUMN
        )
        with cached(
            partitioned_df.sortWithinPartitions(*self.keys, _SALT_COLUMN)
        ) as cached_df:
            # The planner only sees a cache's partitioning and ordering once it is materialized.
            cached_df.count()
            yield cached_df

    def _salted(self, df: DataFrame) -> DataFrame:
        if _SALT_COLUMN in df.columns:
            return df
        numeric_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        salt_hash = F.hash(
            F.spark_partition_id(),
            *[name for name in numeric_columns if name not in self.keys][:1],
        )
        # Null keys never match, so their rows can go to any partition.
        has_null_key = F.greatest(F.lit(False), *map(F.isnull, self.keys))
        salt = F.when(has_null_key, salt_hash).otherwise(
            F.pmod(salt_hash, F.coalesce("n_salts", F.lit(1)))
        )
        return self._with_salt(df, salt)

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        is_hot_key = F.xxhash64(*self.keys) == F.col("hot_key_hash")
        joined_df = df.join(F.broadcast(self.hot_keys), is_hot_key, "left")
        return joined_df.withColumn(_SALT_COLUMN, salt).drop(*self.hot_keys.columns)


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key and an estimated size."""

    entries: DataFrame
    fits_broadcast: bool
    totals: Row

    @classmethod
    def of(cls, df: DataFrame, **totals: Column) -> LookupTable:
        """Checkpoint ``df`` and estimate its size, computing named aggregates in the same pass."""
        return cls.stored(pin(df), **totals)

    @classmethod
    def stored(cls, df: DataFrame, **totals: Column) -> LookupTable:
        """Like ``of``, for a table that is already on disk."""
        aggregates = {"n_bytes": F.sum(_estimate_row_bytes(df)), **totals}
        [stats] = df.agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        ).collect()
        return cls(
            df, (stats.n_bytes or 0) <= get_broadcast_limit(df.sparkSession), stats
        )

    def select(self, *columns: Column | str) -> LookupTable:
        """Project the entries. The size estimate is reused, so rows must not get wider."""
        return replace(self, entries=self.entries.select(*columns))

    def where(self, condition: Column | str) -> LookupTable:
        """Filter the entries by ``condition``."""
        return replace(self, entries=self.entries.where(condition))

    def route(self, df: DataFrame, keys: Sequence[str]) -> JoinStrategy:
        """Choose a join strategy for ``df`` or similar data, sampling its first rows for skew."""
        if self.fits_broadcast:
            return JoinStrategy(list(keys), None)
        key_counts = Counter(
            key_hash for (key_hash,) in df.select(F.xxhash64(*keys)).take(_SAMPLE_ROWS)
        )
        rows_per_salt = max(2, key_counts.total() * self._share_per_salt())
        hot_keys = [
            (key_hash, math.ceil(n / rows_per_salt))
            for key_hash, n in key_counts.items()
            if n > rows_per_salt
        ]
        schema = "hot_key_hash bigint, n_salts int"
        return JoinStrategy(
            list(keys), create_small_dataframe(df.sparkSession, hot_keys, schema)
        )

    def route_by(self, key_rows: Column, keys: Sequence[str]) -> JoinStrategy:
        """Like ``route``, using approximate per-key row counts stored in the lookup table."""
        if self.fits_broadcast:
            return JoinStrategy(list(keys), None)
        key_counts = self.entries.select(
            F.xxhash64(*keys).alias("hot_key_hash"),
            key_rows.cast("double").alias("key_rows"),
        )
        rows_per_salt = max(
            1,
            (key_counts.agg(F.sum("key_rows")).first()[0] or 0)
            * self._share_per_salt(),
        )
        salt_counts = key_counts.withColumn(
            "n_salts", F.ceil(F.col("key_rows") / rows_per_salt).cast("int")
        )
        return JoinStrategy(
            list(keys), pin(salt_counts.where("n_salts > 1").drop("key_rows"))
        )

    def _share_per_salt(self) -> float:
        return _HOT_KEY_PARTITION_FRACTION / get_shuffle_partitions(
            self.entries.sparkSession
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        key_rows: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to the entries. Join keys must have the same names and types on both sides.

        ``key_rows`` names the table's row count column for ``route_by``. It is dropped from the result.
        """
        if key_rows is None:
            return self.route(df, keys).join(df, self.entries, how)
        return self.route_by(F.col(key_rows), keys).join(
            df, self.entries.drop(key_rows), how
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_rows: str | None = None,
) -> DataFrame:
    """Like ``df.join(lookup_df, keys, how)``, but safe for hot keys and any lookup table size."""
    return LookupTable.of(lookup_df).join(df, keys, how, key_rows)
