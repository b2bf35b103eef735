"""Fault injection helpers that simulate a job failure at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.schema import FARE_COL
from tripdepot.sources.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def killed_before_publishing(table: Table, write_number: int = 1):
    """Crash the given write to ``table`` after its files are staged but before they are committed."""
    original_stage = table.stage
    write_counter = count(1)

    def stage_then_crash(df: DataFrame) -> list[str]:
        staged_dirs = original_stage(df)
        if next(write_counter) == write_number:
            raise SimulatedCrash
        return staged_dirs

    with patch.object(table, "stage", stage_then_crash):
        yield


def inject_failure_at_fare(trips_df: DataFrame, fare: int) -> DataFrame:
    """Return the same trips, but fail any task that processes a row with the given ``fare``."""
    fare_or_error = F.when(
        F.col(FARE_COL) == fare, F.raise_error("disk on fire")
    ).otherwise(F.col(FARE_COL))
    return trips_df.repartition(2).withColumn(FARE_COL, fare_or_error)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)
