"""Column names and types shared by every job."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DECIMAL_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
# Meters record wall-clock time. TIMESTAMP_NTZ prevents the session time zone from shifting it.
TIMESTAMP_TYPE = TimestampNTZType()

PICKUP_COL = "tpep_pickup_datetime"
DROPOFF_COL = "tpep_dropoff_datetime"
DISTANCE_COL = "trip_distance"
FARE_COL = "fare_amount"
FLAG_COL = "store_and_fwd_flag"
LOCATION_COL = "pulocationid"
TAG_COL = "filename"
SOURCE_FILE_COL = "source_file"
EXTERNAL_ID_COL = "external_id"
# A trip's pickup date and a version's change date, in tables that expose them as DATE columns.
PICKUP_DATE_COL = "pickup_date"
CHANGED_ON_COL = "changed_on"

# Maximum length, in characters, of each string column in the trip table.
MAX_STRING_LENGTHS = {FLAG_COL: 1, TAG_COL: 5}


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


# Trip columns, in the same order as in the published files.
TRIP_SCHEMA = build_schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TIMESTAMP_TYPE,
    tpep_dropoff_datetime=TIMESTAMP_TYPE,
    passenger_count=DECIMAL_TYPE,
    trip_distance=DECIMAL_TYPE,
    ratecodeid=DECIMAL_TYPE,
    store_and_fwd_flag=StringType(),
    pulocationid=IntegerType(),
    dolocationid=IntegerType(),
    payment_type=IntegerType(),
    fare_amount=DECIMAL_TYPE,
    extra=DECIMAL_TYPE,
    mta_tax=DECIMAL_TYPE,
    tip_amount=DECIMAL_TYPE,
    tolls_amount=DECIMAL_TYPE,
    improvement_surcharge=DECIMAL_TYPE,
    total_amount=DECIMAL_TYPE,
    congestion_surcharge=DECIMAL_TYPE,
    airport_fee=DECIMAL_TYPE,
)

TAGGED_TRIP_SCHEMA = build_schema(*TRIP_SCHEMA, filename=StringType())

# Monthly files use doubles where the trip table uses decimals.
PUBLISHED_TRIP_SCHEMA = build_schema(
    **{
        field.name: DoubleType() if field.dataType == DECIMAL_TYPE else field.dataType
        for field in TRIP_SCHEMA
    }
)
SOURCE_ROW_SCHEMA = build_schema(
    StructField(SOURCE_FILE_COL, StringType()), *PUBLISHED_TRIP_SCHEMA
)

ROLLUP_KEY = (LOCATION_COL, "bucket")
ROLLUP_SCHEMA = build_schema(
    pulocationid=IntegerType(),
    bucket=TIMESTAMP_TYPE,
    sum_pax=TOTAL_TYPE,
    high_pax=DECIMAL_TYPE,
    sum_fare=TOTAL_TYPE,
    max_fare=DECIMAL_TYPE,
    low_fare=DECIMAL_TYPE,
)

# The subset of trip columns stored in the CRM.
CRM_TRIP_SCHEMA = select_fields(
    TRIP_SCHEMA,
    PICKUP_COL,
    LOCATION_COL,
    "passenger_count",
    DISTANCE_COL,
    FARE_COL,
    "total_amount",
)

FEED_SCHEMA = build_schema(
    *build_schema(
        change_id=LongType(), external_id=LongType(), changed_at=TIMESTAMP_TYPE
    ),
    *CRM_TRIP_SCHEMA
)

CRM_RECORD_SCHEMA = build_schema(
    FEED_SCHEMA[EXTERNAL_ID_COL],
    FEED_SCHEMA["changed_at"],
    *CRM_TRIP_SCHEMA,
    staff_note=StringType()
)
