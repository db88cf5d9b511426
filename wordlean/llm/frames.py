"""Helpers for adding results to document DataFrames, tolerating extra columns, nulls and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.operators.joins import LookupTable
from wordlean.session import store

ROW_KEY_COLUMNS = ["id", "version"]

_NULL_ID_SENTINEL = 2**63 - 1


def row_key() -> list[Column]:
    """Return the composite key ``id, version`` (document id and text hash). Null ids sort last."""
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return [non_null_id.alias("id"), F.xxhash64("text").alias("version")]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add each of its fields as a column."""
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_join_hint(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is within the broadcast limit.

    Larger tables get a sort-merge join hint. Because the table is read from storage, both sides are
    then shuffled for this join alone, which lets adaptive query execution split skewed partitions.
    """
    return stored_df.hint(
        "broadcast" if LookupTable.stored(stored_df).fits_broadcast else "merge"
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to ``results``, which must have at most one row per ``row_key()``."""
    join_keys = [unique_column_name(docs, name) for name in ROW_KEY_COLUMNS]
    result_columns = [name for name in results.columns if name not in ROW_KEY_COLUMNS]
    keyed_docs = docs.withColumns(dict(zip(join_keys, row_key()))).drop(*result_columns)
    stored_results = store(
        results.withColumnsRenamed(dict(zip(ROW_KEY_COLUMNS, join_keys)))
    )
    return keyed_docs.join(with_join_hint(stored_results), join_keys, how).drop(
        *join_keys
    )


def deduplicate_docs(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``. Texts are shuffled only if duplicate ids exist."""
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1")
    return docs if duplicate_ids.isEmpty() else docs.dropDuplicates(["doc_id", "text"])


def with_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner-join the 0/1 values of ``labels[label_col]`` on ``doc_id`` as a ``label`` column.

    Null labels and ids with conflicting labels are excluded.
    """
    consistent_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .where("label = highest")
    )
    return df.drop("label").join(
        with_join_hint(store(consistent_labels.drop("highest"))), "doc_id"
    )


def bounded_sample(stored_df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key_cols``, or return all rows if they fit."""
    n_rows = stored_df.count()
    if n_rows <= max_rows:
        return stored_df
    hash_bucket = F.pmod(F.xxhash64(*key_cols), F.lit(n_rows))
    return stored_df.where(hash_bucket < max_rows).orderBy(hash_bucket).limit(max_rows)
