"""Test that multi-step queries stay correct when all executor state is lost between steps."""

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from wordlean.plans.catalog import QUERIES

MULTI_STEP_QUERIES = """
    word_counts lookup_suggestions word_communities word_centrality polarity_propagation
    covering_words
""".split()


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop all cached blocks and shuffle output after each checkpoint, and list the checkpoints."""
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    checkpoints = []
    spark_env = spark._jsc.sc().env()

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", checkpoint_and_simulate_executor_loss
    )
    return checkpoints


@pytest.mark.parametrize("name", MULTI_STEP_QUERIES)
def test_queries_recover_from_executor_loss(spark, awkward_folder, losses, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), awkward_folder, get_reference_sql(name)
    )
    assert losses
