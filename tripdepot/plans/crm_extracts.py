"""Trip feed extracts for bulk uploads: a combined backfill extract, or numbered batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tripdepot.functions.times import day_of
from tripdepot.operators.joins import skew_join_groups
from tripdepot.operators.numbering import add_row_numbers
from tripdepot.operators.versions import get_latest_versions
from tripdepot.schema import EXTERNAL_ID_COL, FEED_SCHEMA, PICKUP_COL, build_schema
from tripdepot.scratch import checkpoint, checkpoint_with_metrics
from tripdepot.sources.table import TableLayout, Table

BACKFILL_EXTRACT_SCHEMA = build_schema(*FEED_SCHEMA, backfill_id=LongType())
BATCHED_TRIP_SCHEMA = build_schema(
    *FEED_SCHEMA, batch_no=LongType(), batch_position=IntegerType()
)

BATCH_SIZE = 2000
# One partition per batch would create millions of small files. Batches are sorted within a partition.
_BATCHES_PER_PARTITION = 10_000


def process_backfill_requests(
    requests: DataFrame, feed: DataFrame, records: DataFrame, extract_path: str
) -> DataFrame:
    """Write a single extract for possibly overlapping date ranges and return counts per request.

    Each trip is assigned to the lowest ``backfill_id`` that covers it. Ranges are joined to days
    rather than trips, so overlapping requests do not duplicate trips.

    Returns:
        One row per request: ``is_valid``, the trips it covers (``trip_count``), the trips assigned
        to it (``sent_count``), and the assigned trips missing from ``records`` (``new_count``).
    """
    requests = requests.withColumn(
        "is_valid", F.expr("(start_date < end_date) IS TRUE")
    )
    trips, date_bounds = checkpoint_with_metrics(
        get_latest_versions(feed).withColumn("day", day_of(PICKUP_COL)),
        first=F.min("day"),
        last=F.max("day"),
    )
    daily_counts = trips.groupBy("day").agg(F.count("*").alias("trips"))
    request_days = checkpoint(
        _explode_request_days(requests.filter("is_valid"), **date_bounds).join(
            daily_counts, "day"
        )
    )

    day_assignments = request_days.groupBy("day", "trips").agg(
        F.min("backfill_id").alias("backfill_id")
    )
    extract = Table(feed.sparkSession, extract_path, BACKFILL_EXTRACT_SCHEMA).create()
    extract.overwrite(skew_join_groups(trips, day_assignments, ["day"], size="trips"))

    requested_counts = request_days.groupBy("backfill_id").agg(
        F.sum("trips").alias("trip_count")
    )
    sent_counts = (
        extract.read()
        .join(
            records.selectExpr(EXTERNAL_ID_COL, "true AS is_known"),
            EXTERNAL_ID_COL,
            "left",
        )
        .groupBy("backfill_id")
        .agg(
            F.count("*").alias("sent_count"),
            F.count_if(F.isnull("is_known")).alias("new_count"),
        )
    )
    return (
        requests.select("backfill_id", "is_valid")
        .join(requested_counts, "backfill_id", "left")
        .join(sent_counts, "backfill_id", "left")
        .fillna(0, ["trip_count", "sent_count", "new_count"])
    )


def _explode_request_days(
    requests: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Explode requests into days, clamped to [``first``, ``last``] since a range could span centuries."""
    start_day = F.greatest("start_date", F.lit(first))
    end_day = F.least(F.date_sub("end_date", 1), F.lit(last))
    overlaps = (F.col("start_date") <= F.lit(last)) & (F.col("end_date") > F.lit(first))
    day = F.explode(F.sequence(start_day, end_day))
    return requests.filter(overlaps).select("backfill_id", day.alias("day"))


class UploadBatches(Table):
    """Latest trip versions in numbered batches, so an interrupted bulk upload can resume by batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        layout = TableLayout(
            part=f"batch_no DIV {_BATCHES_PER_PARTITION}", order=(EXTERNAL_ID_COL,)
        )
        super().__init__(spark, path, BATCHED_TRIP_SCHEMA, layout)

    def fill(self, feed: DataFrame, batch_size: int = BATCH_SIZE) -> None:
        """Overwrite the table with the latest versions, batched by ID. Batches and positions are 1-based."""
        if batch_size < 1:
            raise ValueError(f"A batch holds at least one record, not {batch_size}.")
        numbered = add_row_numbers(get_latest_versions(feed), EXTERNAL_ID_COL, "place")
        self.create().overwrite(
            numbered.selectExpr(
                "*",
                f"place DIV {batch_size:d} + 1 AS batch_no",
                f"CAST(place % {batch_size:d} + 1 AS INT) AS batch_position",
            )
        )

    def batch(self, batch_no: int) -> DataFrame:
        return self.read([str(batch_no // _BATCHES_PER_PARTITION)]).filter(
            F.col("batch_no") == batch_no
        )
