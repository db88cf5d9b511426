"""Test checkpoint directory resolution, cache partition sizing and cache cleanup."""

from unittest.mock import Mock

import pytest

from wordlean.session import (
    CHECKPOINT_DIR_KEY,
    estimate_cache_partitions,
    cached,
    pin,
    new_scratch_path,
    get_shared_dir,
)


def session_without_checkpoints(master, **conf):
    spark_context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return Mock(sparkContext=spark_context, conf=conf)


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    assert pin(spark.range(3)).count() == 3
    assert spark.conf.get(CHECKPOINT_DIR_KEY, "") in get_shared_dir(spark)
    assert new_scratch_path(spark, "test").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "test") != new_scratch_path(spark, "test")


def test_shared_dir_is_read_from_session_config():
    spark = session_without_checkpoints(
        "yarn", **{CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(session_without_checkpoints(master))


def test_cached_unpersists_on_error(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_cache_partitions_scale_with_row_count_up_to_shuffle_partitions(
    spark, configure
):
    parallelism = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", parallelism + 5)
    assert estimate_cache_partitions(spark.range(10)) == parallelism
    assert (
        estimate_cache_partitions(spark.range((parallelism + 5) * 10**6))
        == parallelism + 5
    )
