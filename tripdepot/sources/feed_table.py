"""The trip feed table, laid out so that daily and date range extracts scan only relevant data."""

from pyspark.sql import DataFrame, SparkSession

from tripdepot.schema import CHANGED_ON_COL, FEED_SCHEMA, PICKUP_COL, PICKUP_DATE_COL
from tripdepot.sources.table import TableLayout, Table

# Daily partitions are too small to split by pickup month, so pickup filters use column statistics.
_CHANGE_DATE_LAYOUT = TableLayout(
    part="CAST(changed_at AS DATE)", time=PICKUP_COL, dated="false", order=(PICKUP_COL,)
)


class FeedTable(Table):
    """Feed versions partitioned by change date and sorted by pickup time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, FEED_SCHEMA, _CHANGE_DATE_LAYOUT)

    def add(self, batch_df: DataFrame) -> None:
        """Append the versions not yet in the table, dropping duplicates however late they arrive.

        Deduplicating against the table itself avoids unbounded streaming state. A redelivery has
        the same ``changed_at`` as the original, so only that date's partition needs to be checked.
        """
        snapshot = self.create().version()
        partition_counts = self.count_by_part(batch_df)
        existing_df = self.read(partition_counts, snapshot)
        new_df = batch_df.dropDuplicates(["change_id"]).join(
            existing_df, "change_id", "anti"
        )
        self.swap(snapshot, [], self.rebalanced(new_df))

    def dated(self) -> DataFrame:
        """Return the feed with the change and pickup date columns that extracts use to skip data."""
        return self.scan(self.version().folders).selectExpr(
            *FEED_SCHEMA.names,
            f"try_cast(part AS DATE) AS {CHANGED_ON_COL}",
            f"day AS {PICKUP_DATE_COL}",
        )
