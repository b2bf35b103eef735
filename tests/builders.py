"""Test data builders. Each row builder returns a default row with the given overrides applied."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, DoubleType, StructType

from tripdepot.schema import (
    CRM_RECORD_SCHEMA,
    FEED_SCHEMA,
    PUBLISHED_TRIP_SCHEMA,
    TAGGED_TRIP_SCHEMA,
    TIMESTAMP_TYPE,
)


def month_file_name(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def make_trip(
    pickup="2022-01-15 12:00",
    tag="22-01",
    miles="2.5",
    fare="10",
    location=7,
    **overrides,
):
    dropoff = pickup and datetime.fromisoformat(pickup) + timedelta(minutes=12)
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": 1,
        "trip_distance": miles,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": location,
        "dolocationid": 9,
        "payment_type": 1,
        "fare_amount": fare,
        "total_amount": fare,
        "filename": tag,
        **overrides,
    }


def version(
    change_id,
    external_id,
    changed_at="2023-03-15 10:00",
    pickup="2023-01-20 09:00",
    **values,
):
    change_metadata = {
        "change_id": change_id,
        "external_id": external_id,
        "changed_at": changed_at,
    }
    return {**make_trip(pickup, **values), **change_metadata}


def record(external_id, note=None, **values):
    return {**version(None, external_id, **values), "staff_note": note}


def _coerce_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DoubleType):
        return float(value)
    return (
        datetime.fromisoformat(value)
        if data_type == TIMESTAMP_TYPE and isinstance(value, str)
        else value
    )


def make_arrow_table(rows: list[dict], schema: StructType) -> pyarrow.Table:
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.dataType) for f in schema}
        for row in rows
    ]
    return pyarrow.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: list[dict], schema: StructType = TAGGED_TRIP_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_feed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, FEED_SCHEMA)


def make_crm_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, CRM_RECORD_SCHEMA)


def write_parquet(
    path: Path, rows: list[dict], schema: StructType = PUBLISHED_TRIP_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(make_arrow_table(rows, schema), path)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows, or just ``columns``, as a multiset. Selecting one column gives scalars."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)
