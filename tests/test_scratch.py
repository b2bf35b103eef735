"""Tests that scratch files go to shared storage and concurrent steps propagate their failures."""

from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tripdepot.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpoint_with_metrics,
    create_scratch_dir,
    scoped_scratch_dir,
)
from tripdepot.threads import run_concurrently


def make_mock_session(master: str) -> Mock:
    """Return a mock SparkSession with no checkpoint directory configured."""
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = Path(create_scratch_dir(spark))
    second = Path(create_scratch_dir(spark))
    assert first != second
    assert first.is_dir() and first.parent == Path(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_scoped_scratch_dir_removes_only_itself_on_failure(spark):
    sibling_dir = Path(create_scratch_dir(spark))
    with pytest.raises(KeyError), scoped_scratch_dir(spark) as scratch_dir:
        Path(scratch_dir, "dump.csv").touch()
        raise KeyError
    assert not Path(scratch_dir).exists() and sibling_dir.exists()


def test_checkpoint_writes_to_checkpoint_dir_and_returns_metrics(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert (checkpointed_df.count(), metrics) == (5, {"total": 10})
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def wait_and_return(result: str) -> str:
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_step_failure_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
