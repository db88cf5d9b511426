"""SparkSession setup for the CLI, plus checkpointing, caching and partitioning helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MIN_ROWS_PER_PARTITION = 250_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, leaving master and memory settings to the deployment.

    In local mode, partition counts default to a multiple of the core count.
    """
    defaults = {
        "spark.app.name": "wordlean",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column makes plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()
    if _is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        local_defaults = {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.files.minPartitionNum": 2 * cores,
            "spark.sql.files.openCostInBytes": "512k",
        }
        for key, value in local_defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="wordlean-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that the optimizer gets accurate size statistics.

    A checkpoint (see ``pin``) inherits its plan's size estimate, which grows without bound in
    iterative self-joins.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_cache_partitions(rows: DataFrame) -> int:
    """Estimate a partition count for caching ``rows``, as Spark does not adapt it to data size."""
    limit = get_shuffle_partitions(rows.sparkSession)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        limit
        if limit <= cores
        else min(limit, max(cores, rows.count() // _MIN_ROWS_PER_PARTITION))
    )
