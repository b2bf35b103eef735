"""Run ad hoc SQL against the trip table and its rollup."""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tripdepot.errors import SPARK_ERRORS, StatementError, summarize_error

# Temporary view names available to SQL statements.
TRIPS_VIEW = "yellow_taxi_trips"
ROLLUP_VIEW = "yellow_taxi_trips_pickup_loc"

# Fixed-width time buckets. The origin is a Monday so that weekly buckets start on Mondays.
_TIME_BUCKET_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width INTERVAL DAY TO SECOND, moment TIMESTAMP_NTZ)
RETURNS TIMESTAMP_NTZ
RETURN moment - INTERVAL '0.000001' SECOND * pmod(
    (moment - TIMESTAMP_NTZ '2000-01-03') DIV INTERVAL '0.000001' SECOND,
    width DIV INTERVAL '0.000001' SECOND
)"""


def run_sql(
    statement: str,
    trips: DataFrame,
    rollup: DataFrame,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run one Spark SQL query, or an EXPLAIN, DESCRIBE or SHOW. The result is evaluated lazily.

    The statement can use the views ``yellow_taxi_trips`` and ``yellow_taxi_trips_pickup_loc``,
    ``time_bucket(width, time)``, and ``:name`` markers for the values in ``parameters``.
    """
    spark = trips.sparkSession
    trips.createOrReplaceTempView(TRIPS_VIEW)
    rollup.createOrReplaceTempView(ROLLUP_VIEW)
    spark.sql(_TIME_BUCKET_DDL)
    try:
        _validate_read_only(spark, statement)
        return spark.sql(statement, args=dict(parameters or {}))
    except SPARK_ERRORS as error:
        raise StatementError(summarize_error(error)) from error


def _validate_read_only(spark: SparkSession, statement: str) -> None:
    """Check with Spark's parser that ``statement`` is read-only. Writes would bypass atomic commits."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    if (
        not parser.parsePlan(statement)
        .nodeName()
        .startswith(("Explain", "Describe", "Show"))
    ):
        try:
            parser.parseQuery(statement)
        except ParseException:
            hint = "Use load, delete or truncate to change the trip table."
            raise StatementError(f"Only queries can be run here. {hint}") from None
