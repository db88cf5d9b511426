"""Ranking and ordering operators that avoid processing an entire group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlean.functions.vectors import constant_vector
from wordlean.operators.joins import join_lookup
from wordlean.session import pin, get_shuffle_partitions

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33
_SLICES_PER_TASK = 4
_MAX_SLICES = 20_000


def position_in_partition() -> Column:
    """Return a row's zero-based position within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)


def add_global_row_number(df: DataFrame, rank_column: str) -> DataFrame:
    """Add one-based row numbers as ``rank_column``. ``df`` must be totally ordered by ``orderBy``.

    The sort is range partitioned and only one count per partition is collected. The result stays
    in order, so writing it needs no second sort.
    """
    row_id = F.col(rank_column)
    partition_id = F.shiftright(row_id, _POSITION_BITS).cast("int")
    ordered_df = pin(df.withColumn(rank_column, F.monotonically_increasing_id()))
    partition_sizes = dict(ordered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = constant_vector(offsets, "bigint")[partition_id]
    return ordered_df.withColumn(
        rank_column, offset + row_id.bitwiseAND((1 << _POSITION_BITS) - 1)
    )


def renumber_within_groups(
    ranked_df: DataFrame, keys: Sequence[str], rank_column: str
) -> DataFrame:
    """Restart ``add_global_row_number`` numbering at 1 for each value of the leading sort keys."""
    group_starts = ranked_df.groupBy(*keys).agg(
        F.min(rank_column).alias("group_start"), F.count("*").alias("size")
    )
    return (
        join_lookup(ranked_df, group_starts, keys, key_rows="size")
        .withColumn(rank_column, F.col(rank_column) - F.col("group_start") + 1)
        .select(*ranked_df.columns)
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows per non-null value of ``keys``, ranked from 1 in ``rank_column``.

    Spark limits each partition to ``k`` rows per group before the shuffle, but only for small
    ``k``. Larger values use a range-partitioned sort instead.
    """
    if k < 1:
        raise ValueError(f"the list length must be at least 1, not {k}")
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= k)
    ranked_df = renumber_within_groups(
        add_global_row_number(df.orderBy(*keys, *order_by), rank_column),
        keys,
        rank_column,
    )
    return ranked_df.where(F.col(rank_column) <= k).withColumn(
        rank_column, F.col(rank_column).cast("int")
    )


def make_quantile_bucketizer(df: DataFrame, column: str) -> Callable[[Column], Column]:
    """Return a function that maps a value to its approximate quantile bucket in a ``bigint`` column.

    A window partitioned by key and bucket stays small even if one key dominates the table. A second
    window over each key's few buckets can then carry running totals from one bucket to the next.
    """
    n_buckets = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    probabilities = constant_vector(index / n_buckets for index in range(1, n_buckets))
    [(quantiles,)] = df.agg(
        F.percentile_approx(column, probabilities, 4 * n_buckets)
    ).collect()
    bounds = constant_vector(quantiles or [], "bigint")
    step_sizes = constant_vector(
        (1 << bit for bit in reversed(range(n_buckets.bit_length()))), "int"
    )

    def binary_search(value: Column) -> Column:
        def advance(position: Column, step: Column) -> Column:
            return position + F.when(
                F.get(bounds, position + step - 1) <= value, step
            ).otherwise(0)

        return F.aggregate(step_sizes, F.lit(0), advance)

    return binary_search
