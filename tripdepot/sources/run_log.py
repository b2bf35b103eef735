"""Tables for per-run output: audit records, extracts and quarantined rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tripdepot.schema import build_schema
from tripdepot.sources.table import TableLayout, Table

RUN_COLUMN = "run"


class RunLog(Table):
    """A table partitioned by run ID. A rerun overwrites its partition, so writes are idempotent.

    The input usually has a few rows in each of many tasks, so it is rebalanced before the write.
    Disable ``gather`` for input that has just been shuffled.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, gather: bool = True
    ) -> None:
        super().__init__(
            spark,
            path,
            build_schema(*schema, run=StringType()),
            TableLayout(part=RUN_COLUMN),
        )
        self.gather = gather

    def stage(self, df: DataFrame) -> list[str]:
        return super().stage(df.hint("rebalance") if self.gather else df)

    def record(self, run_id: str, df: DataFrame) -> None:
        """Overwrite the partition for ``run_id`` with ``df``."""
        self.create().replace([run_id], df.withColumn(RUN_COLUMN, F.lit(run_id)))

    def has(self, run_id: str) -> bool:
        """Return whether any rows have been recorded for ``run_id``."""
        return self.exists() and bool(self.version().folders_of([run_id]))

    def rows(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Return the rows recorded by the given runs, or by all runs by default."""
        return self.read(run_ids).drop(RUN_COLUMN)
