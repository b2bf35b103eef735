"""Streaming jobs run against historical data.

Each job replays a full table in several batches. The query is stopped between batches and restarted
from its checkpoint, as it would be under a scheduler. Each job returns its final output table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripdepot.operators.long_trips import LONG_TRIP_QUANTILE
from tripdepot.operators.percentiles import Fraction, cutoff
from tripdepot.operators.rollup import ROLLUP_INPUT_SCHEMA
from tripdepot.queries.inputs import (
    create_empty_warehouse,
    loaded_trips,
    read_source_rows,
    create_seeded_crm,
    trip_feed,
)
from tripdepot.schema import (
    DISTANCE_COL,
    FEED_SCHEMA,
    PUBLISHED_TRIP_SCHEMA,
    SOURCE_FILE_COL,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
)
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources.feed_table import FeedTable
from tripdepot.streaming.feed import (
    upsert_feed_to_crm,
    append_deduplicated_versions,
    maintain_rollup_from_feed,
)
from tripdepot.streaming.inbox import append_to_parquet_sink, create_small_state_session
from tripdepot.streaming.ingest import (
    TRIP_SUMMARY_SCHEMA,
    ingest_files,
    filter_long_trips,
)
from tripdepot.streaming.replay import StreamReplayer
from tripdepot.streaming.rollups import (
    FinalizedDailyRollup,
    maintain_windowed_rollup,
    maintain_rollup_from_trips,
)

# Pickup times on or after this date can only come from a meter with an incorrect clock.
INVALID_PICKUPS_FROM = date(2024, 1, 1)


def _run_append_stream(replayer: StreamReplayer, stream_df: DataFrame) -> DataFrame:
    """Run the replay, appending ``stream_df`` to a new Parquet sink, and return the output."""
    output_dir = create_scratch_dir(replayer.spark)
    replayer.play(append_to_parquet_sink(stream_df, output_dir, replayer.progress))
    return replayer.spark.read.schema(stream_df.schema).parquet(output_dir)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly files as they arrive and return the trip table."""
    replayer = StreamReplayer.by_file(
        read_source_rows(spark, data_dir), PUBLISHED_TRIP_SCHEMA, SOURCE_FILE_COL
    )
    trip_table = create_empty_warehouse(spark).trips
    replayer.play(ingest_files(trip_table, replayer.inbox, replayer.progress))
    return trip_table.read()


def stream_long_trips(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Return incoming trips at or above a distance percentile of the trips already loaded."""
    min_distance = cutoff(loaded_trips(spark, data_dir), DISTANCE_COL, fraction)
    replayer = StreamReplayer.by_file(
        read_source_rows(spark, data_dir), TRIP_SUMMARY_SCHEMA, SOURCE_FILE_COL
    )
    return _run_append_stream(
        replayer, filter_long_trips(replayer.stream(), min_distance)
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily rollup from a stream, including trips that arrive arbitrarily late."""
    replayer = StreamReplayer.by_file(
        loaded_trips(spark, data_dir), ROLLUP_INPUT_SCHEMA, TAG_COL
    )
    rollup = create_empty_warehouse(spark).rollup
    trips_df = replayer.stream(create_small_state_session(spark))
    replayer.play(maintain_rollup_from_trips(trips_df, rollup, replayer.progress))
    return rollup.read()


def stream_closed_days(
    spark: SparkSession, data_dir: str, invalid_from: date = INVALID_PICKUPS_FROM
) -> DataFrame:
    """Return the finalized daily aggregates, using a two-day watermark.

    Intended for consumers that cannot handle corrections. Trips that arrive after their day is
    finalized are stored separately.
    """
    replayer = StreamReplayer.by_file(
        loaded_trips(spark, data_dir), TAGGED_TRIP_SCHEMA, TAG_COL
    )
    finalized_rollup = FinalizedDailyRollup(
        spark, create_scratch_dir(spark), invalid_from
    )
    replayer.play(finalized_rollup.follow(replayer.stream(), replayer.progress))
    return finalized_rollup.published()


def stream_windowed_rollup(
    spark: SparkSession, data_dir: str, width: str = "1 day", runs: int = 3
) -> DataFrame:
    """Aggregate trips per location and tumbling window with a stateless streaming query."""
    replayer = StreamReplayer.by_file(
        loaded_trips(spark, data_dir), ROLLUP_INPUT_SCHEMA, TAG_COL
    )
    rollup = create_empty_warehouse(spark).rollup
    replayer.play(
        maintain_windowed_rollup(replayer.stream(), rollup, replayer.progress, width),
        runs,
    )
    return rollup.read()


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's versions, regardless of how late a redelivery arrives."""
    replayer = StreamReplayer.interleaved(trip_feed(spark, data_dir), FEED_SCHEMA)
    feed_table = FeedTable(spark, create_scratch_dir(spark))
    replayer.play(
        append_deduplicated_versions(replayer.stream(), feed_table, replayer.progress)
    )
    return feed_table.read()


def stream_crm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into the CRM table and return its records."""
    replayer = StreamReplayer.interleaved(trip_feed(spark, data_dir), FEED_SCHEMA)
    crm = create_seeded_crm(spark, data_dir)
    replayer.play(upsert_feed_to_crm(replayer.stream(), crm, replayer.progress))
    return crm.table.records()


def stream_rollup_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily rollup of the feed's latest versions as corrections arrive."""
    replayer = StreamReplayer.interleaved(trip_feed(spark, data_dir), FEED_SCHEMA)
    rollup = create_empty_warehouse(spark).rollup
    replayer.play(
        maintain_rollup_from_feed(
            replayer.stream(), create_scratch_dir(spark), rollup, replayer.progress
        )
    )
    return rollup.read()
