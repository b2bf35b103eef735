"""A complete set of input tables populated with edge cases.

All data, including the malformed CSV lines and the staff notes, is synthetic.
"""

from datetime import date
from math import inf, nan
from pathlib import Path

from pyspark.sql.types import StructType

from tests.builders import month_file_name, record, make_trip, version, write_parquet
from tripdepot.schema import (
    CRM_RECORD_SCHEMA,
    FEED_SCHEMA,
    SOURCE_ROW_SCHEMA,
    TAGGED_TRIP_SCHEMA,
    TRIP_SCHEMA,
)

MAX_DECIMAL_AMOUNT = "9999999999999999.99"
DST_GAP_TIMESTAMP = "2022-03-13 02:30:00.000001"
DST_OVERLAP_TIMESTAMP = "2022-11-06 01:55:00.999999"
ONE_CHARACTER_FLAGS = ["", " ", ",", '"', "\\", "\n", "\r", "y", "é", "😀", None]


def _loaded_trips() -> list[dict]:
    null_fields = dict.fromkeys(set(TRIP_SCHEMA.names) - {"tpep_pickup_datetime"})
    return [
        *(
            make_trip(f"2022-01-{day:02d} 08:00", miles=day, fare=day * 3)
            for day in range(5, 25)
        ),
        *(
            make_trip(store_and_fwd_flag=flag)
            for flag in [*ONE_CHARACTER_FLAGS, 'a,"b"\r\nc']
        ),
        *(
            make_trip(tag=tag, miles="0.01")
            for tag in ["", "22-7", " 22-07", "a/b=c", "é" * 200, "007"]
        ),
        *[make_trip("2022-07-04 23:59:59.999999", "22-07", miles=10)] * 3,
        make_trip("2022-07-04 23:59:59.999999", "22-08", miles=10),
        make_trip("2022-07-04 00:00", "22-08", miles=20, fare=500, passenger_count=6),
        make_trip("2022-08-10 10:00", "22-08", location=None),
        make_trip("2022-08-10 11:00", "22-08", location=None, miles=None, fare=None),
        make_trip("2022-08-11 11:00", "22-08", **null_fields),
        make_trip("2022-01-10 00:00", "21-12", miles="19.99"),
        make_trip("2021-12-27 10:00", "21-12", miles=None),
        make_trip("2021-06-01 10:00", "21-06", miles=None, location=3),
        make_trip(
            "2022-02-10 00:00",
            "22-02",
            miles=MAX_DECIMAL_AMOUNT,
            fare=MAX_DECIMAL_AMOUNT,
        ),
        make_trip(
            "2022-02-09 23:59:59.999999",
            "22-02",
            miles=f"-{MAX_DECIMAL_AMOUNT}",
            fare="-0.5",
        ),
        make_trip(DST_GAP_TIMESTAMP, "22-03", miles=0),
        make_trip("2022-03-13 01:55", "22-03"),
        make_trip(
            "2022-04-02 10:00", "22-04", tpep_dropoff_datetime="2022-04-02 10:00"
        ),
        make_trip("2022-05-01 10:00", "22-05"),
        make_trip("2022-05-02 10:00", "22-05", fare=None, passenger_count=None),
        make_trip("2022-05-03 10:00", "22-05", location=None),
        make_trip("2022-01-06 09:00", "22-05", fare=900),
        make_trip(
            DST_OVERLAP_TIMESTAMP, "22-11", vendorid=-(2**63), location=2**31 - 1
        ),
        make_trip("1969-12-31 23:59:59.5", "22-11"),
        make_trip("2037-03-09 00:00", "22-11"),
        make_trip("2023-12-31 23:00", "23-12"),
        make_trip("2024-01-01 00:00", "23-12"),
    ]


def _monthly_trips() -> list[dict]:
    doubles = [
        1.005,
        2.675,
        -0.005,
        0.004,
        -0.0,
        0.0,
        0.1 + 0.2,
        1e-7,
        1e9,
        9999999999999998.0,
    ]
    trips_by_month = {
        "1922-01": [make_trip("2022-01-20 10:00", fare=1)],
        "2021-12": [make_trip("2021-12-01 10:00"), make_trip("2022-01-10 00:00")],
        "2022-01": [make_trip(miles=value, fare=value) for value in doubles]
        + [make_trip()] * 3,
        "2022-02": [
            make_trip("2022-02-01 10:00"),
            make_trip("2022-02-02 10:00", extra=nan),
        ]
        * 2,
        "2022-03": [
            make_trip(DST_GAP_TIMESTAMP, miles=0),
            make_trip("2022-03-13 01:55"),
        ],
        "2022-05": [
            make_trip("2022-05-01 10:00"),
            make_trip("2022-05-03 10:00", location=None, fare=11),
            make_trip("2022-05-04 10:00", fare=None, passenger_count=None),
        ],
        "2022-06": [make_trip("2022-06-01 10:00")],
        "2022-13": [make_trip(vendorid=-(2**63), location=-1)],
        "2023-01": [
            make_trip(DST_OVERLAP_TIMESTAMP, store_and_fwd_flag=flag)
            for flag in ONE_CHARACTER_FLAGS
        ],
        "2023-02": [
            make_trip("2023-02-01 10:00"),
            make_trip("2022-01-06 10:00", fare=-4, miles=None),
        ],
        "2023-03": [make_trip(), make_trip(None, store_and_fwd_flag="NO", miles=inf)],
        "2023-04": [
            make_trip(store_and_fwd_flag="N "),
            make_trip(store_and_fwd_flag="é", fare=nan),
        ],
        "2023-05": [make_trip(airport_fee=1e16)],
        "2023-06": [make_trip(miles=-inf)],
    }
    invalid_names = [
        "",
        "_hidden",
        f"old/{month_file_name('2022-01')}",
        month_file_name("2022-01") + "\n",
    ]
    invalid_names += [
        month_file_name("2022-01").upper(),
        month_file_name("２０２２-01"),
    ]
    return [
        *(
            {**row, "source_file": month_file_name(month)}
            for month in trips_by_month
            for row in trips_by_month[month]
        ),
        *(make_trip(miles=50, source_file=name) for name in invalid_names),
    ]


def _month_files() -> list[dict]:
    months = [
        "2021-12",
        *(f"2022-0{n}" for n in range(1, 6)),
        *(f"2023-0{n}" for n in range(1, 8)),
    ]
    columns_by_file = {
        month_file_name(month): TRIP_SCHEMA.names for month in months
    } | {
        "upper case": [name.upper() for name in TAGGED_TRIP_SCHEMA.names],
        "gaps and repeats": [
            None,
            "VendorID",
            "vendorid",
            " extra",
            "İd",
            "É",
            *TRIP_SCHEMA.names[6:],
        ],
        "tag first": ["filename", *TRIP_SCHEMA.names],
        "no columns": [],
        month_file_name("2022-06") + " ": None,
    }
    return [
        {"file_name": name, "published_at": "2023-12-01", "column_names": columns}
        for name, columns in columns_by_file.items()
    ]


def _archive_trips() -> list[dict]:
    payment_types = [
        "1",
        "007",
        "",
        " 1",
        "-1",
        "1.0",
        "cash",
        "1234567890",
        "１",
        "1\n",
        None,
    ]
    rows = [
        make_trip(payment_type=payment_type, passenger_count=2)
        for payment_type in payment_types
    ]
    rows += [
        make_trip(None, tag, payment_type="2", miles=nan)
        for tag in [None, "", "a long tag"]
    ]
    rows += [make_trip(payment_type="2", passenger_count=10**16, store_and_fwd_flag="")]
    return [
        {**row, "source_file": "archive/old.parquet", "meter_remark": "ok"}
        for row in rows
    ]


def make_csv_line(**overrides: str) -> str:
    default_line = "1,2022-01-15 12:00:00,2022-01-15T12:10:00.5,1.0,2.5,1,N,7,9,1,10,0,0,0,0,0,10,,,22-01"
    return ",".join(
        {
            **dict(zip(TAGGED_TRIP_SCHEMA.names, default_line.split(","))),
            **overrides,
        }.values()
    )


VALID_CSV_LINES = [
    make_csv_line(),
    make_csv_line(store_and_fwd_flag='","', filename='"a""b"'),
    make_csv_line(store_and_fwd_flag='""""', extra='""', filename=""),
    make_csv_line(store_and_fwd_flag=" ", filename="😀😀😀😀😀"),
    make_csv_line(store_and_fwd_flag='"\n"', vendorid='"2"', tpep_dropoff_datetime=""),
    make_csv_line(
        fare_amount="1.005", extra="-1.005", mta_tax="0.004999", tip_amount="-0"
    ),
    make_csv_line(
        fare_amount=MAX_DECIMAL_AMOUNT + "4",
        vendorid=str(-(2**63)),
        pulocationid=str(2**31 - 1),
    ),
    make_csv_line(vendorid="0" * 30 + "1", extra="0" * 50 + "1." + "1" * 50),
    make_csv_line(tpep_pickup_datetime="2020-02-29T23:59:59.999999"),
    make_csv_line(tpep_pickup_datetime=DST_GAP_TIMESTAMP),
]

MALFORMED_CSV_LINES = {
    "": 0,
    make_csv_line() + ",": 0,
    make_csv_line()[:40]: 0,
    make_csv_line(store_and_fwd_flag='"'): 0,
    make_csv_line(store_and_fwd_flag='"N" '): 0,
    make_csv_line(filename='2"2"'): 0,
    ",".join(TAGGED_TRIP_SCHEMA.names): 1,
    make_csv_line(vendorid=str(2**63)): 1,
    make_csv_line(vendorid="+1"): 1,
    make_csv_line(vendorid="1.0", extra="x"): 1,
    make_csv_line(tpep_pickup_datetime='""'): 2,
    make_csv_line(tpep_pickup_datetime="2022-02-29 10:00:00"): 2,
    make_csv_line(tpep_pickup_datetime="2022-02-30 10:00:00"): 2,
    make_csv_line(tpep_pickup_datetime="2022-04-31 10:00:00"): 2,
    make_csv_line(tpep_pickup_datetime="0000-01-01 10:00:00"): 2,
    make_csv_line(tpep_dropoff_datetime="2022-01-15 24:00:00"): 3,
    make_csv_line(tpep_dropoff_datetime="2022-01-15 10:00:60"): 3,
    make_csv_line(tpep_dropoff_datetime="2022-01-15 10:00:00.1234567"): 3,
    make_csv_line(tpep_dropoff_datetime="2022-01-15 10:00:00Z"): 3,
    make_csv_line(tpep_dropoff_datetime="2022-01-15"): 3,
    make_csv_line(passenger_count=" 1"): 4,
    make_csv_line(trip_distance="1e3"): 5,
    make_csv_line(trip_distance=".5"): 5,
    make_csv_line(ratecodeid="1."): 6,
    make_csv_line(store_and_fwd_flag='"' + '""' * 20_000 + '"'): 7,
    make_csv_line(pulocationid=str(2**31)): 8,
    make_csv_line(payment_type="１"): 10,
    make_csv_line(fare_amount=MAX_DECIMAL_AMOUNT + "5"): 11,
    make_csv_line(airport_fee="1\n"): 19,
    make_csv_line(filename="22-01\n"): 20,
}


def _csv_lines() -> list[dict]:
    lines = [("good.csv", line) for line in VALID_CSV_LINES * 2]
    for file_index, line in enumerate(MALFORMED_CSV_LINES):
        lines += [
            (f"bad-{file_index}.csv", make_csv_line()),
            (f"bad-{file_index}.csv", line),
        ]
    return [
        {"line_id": line_id, "csv_file": name, "line_text": text}
        for line_id, (name, text) in enumerate(lines)
    ]


def _trip_feed() -> list[dict]:
    return [
        *[version(1, 10, fare=1)] * 3,
        version(2, 10, fare=2),
        version(3, 10, "2023-03-14 23:59:59.999999", fare=3),
        version(4, 11, "2023-03-15 00:00", "2023-01-10 00:00", fare=99),
        version(
            5, 11, "2023-03-16 00:00", "2023-02-10 00:00", fare=None, location=None
        ),
        *[version(6, None)] * 2,
        version(7, -(2**63), "2023-03-17 10:00", "2023-02-09 23:59:59.999999"),
        version(8, 2**63 - 1, "2023-03-17 10:00", "2010-12-31 01:00"),
        version(9, 2**63 - 1, "2023-03-21 23:00", "2023-01-21 01:00"),
        version(10, 12, "2023-01-01 10:00", miles=None),
        version(11, 13, "2023-03-22 00:00", "2023-03-12 02:30"),
        version(12, 14, "2023-01-01 10:00", fare=None),
    ]


def _crm_trips() -> list[dict]:
    return [
        record(10, 'said "thanks",\nleft', changed_at="2030-01-01"),
        record(12, changed_at=None),
        record(14, fare=None),
        *(
            record(external_id, "typed in", fare=None, location=None)
            for external_id in (22, 20, 21)
        ),
        *(record(external_id, pickup=None) for external_id in (30, 31)),
    ]


def _upload_results() -> list[dict]:
    def make_error(code):
        return {"error_code": code, "error_text": "refused"}

    attempts = [
        (
            10,
            "2023-03-01 01:00",
            False,
            [make_error("LOCK"), make_error("LOCK"), make_error("lock")],
        ),
        (10, "2023-03-01 01:00", True, [make_error("IGNORED")]),
        (11, "2023-03-04 01:00", True, None),
        (11, "2023-03-04 01:00", None, []),
        (11, "2023-03-01 23:59:59.999999", False, [None, make_error(None)]),
        (11, "2023-03-05 00:00", False, None),
        (99, "2023-03-04 02:00", False, [make_error("LOCK")]),
        (99, "2023-03-04 03:00", False, [make_error("LOCK")]),
        (None, "2023-03-06 02:00", False, [make_error("")]),
        *((external_id, "2023-03-06 02:00", True, []) for external_id in range(40, 49)),
    ]
    columns = ("external_id", "attempted_at", "success", "error_list")
    return [
        {
            "result_id": result_id,
            "upload_id": result_id // 4,
            **dict(zip(columns, attempt)),
        }
        for result_id, attempt in enumerate(attempts)
    ]


def _load_requests() -> list[dict]:
    params_by_id = {
        9: ("2022", "2022", None),
        -1: ("2021", "2022", "Replace"),
        3: ("2022\n", "2023", "Skip"),
        4: ("２０２２", "2023", "Skip"),
        5: ("2023", "2022", "Skip"),
        10: ("2022", "2023", "replace"),
    }
    columns = ("start_year", "end_year", "write_db_method")
    return [
        {
            "request_id": request_id,
            "requested_at": "2023-12-01",
            **dict(zip(columns, params)),
        }
        for request_id, params in params_by_id.items()
    ]


def _backfill_requests() -> list[dict]:
    date_ranges = [
        (date(2023, 1, 20), date(2023, 1, 21)),
        (date(2023, 1, 20), date(2023, 1, 21)),
        (date(2022, 12, 1), date(2023, 2, 10)),
        (date(2023, 1, 20), date(2023, 1, 20)),
        (date(2024, 1, 1), date(2022, 1, 1)),
        (None, date(2024, 1, 1)),
        (date(1900, 1, 1), date.max),
    ]
    return [
        {"backfill_id": backfill_id, "start_date": start, "end_date": end}
        for backfill_id, (start, end) in enumerate(date_ranges)
    ]


def _trip_links() -> list[dict]:
    """Link each CRM ID to all trips with one month tag. The remaining trips get a null ID."""
    tags = sorted(
        {row["filename"] for row in _loaded_trips() if len(row["filename"]) == 5}
    )
    external_id_by_tag = dict(zip(tags, (row["external_id"] for row in _crm_trips())))
    return [
        {**row, "external_id": external_id_by_tag.get(row["filename"])}
        for row in _loaded_trips()
    ]


_ARCHIVE_COLUMNS = """
    source_file string, filename string, tpep_dropoff_datetime timestamp_ntz,
    tpep_pickup_datetime timestamp_ntz, dolocationid int, pulocationid int, vendorid long,
    ratecodeid long, passenger_count long, store_and_fwd_flag string, payment_type string,
    trip_distance double, total_amount double, fare_amount double, tip_amount double,
    tolls_amount double, extra double, mta_tax double, improvement_surcharge double,
    meter_remark string"""

_TABLES = {
    "loaded_trips": (_loaded_trips, TAGGED_TRIP_SCHEMA),
    "monthly_trips": (_monthly_trips, SOURCE_ROW_SCHEMA),
    "month_files": (
        _month_files,
        "file_name string, published_at timestamp_ntz, column_names array<string>",
    ),
    "archive_trips": (_archive_trips, _ARCHIVE_COLUMNS),
    "trip_csv_lines": (_csv_lines, "line_id long, csv_file string, line_text string"),
    "trip_feed": (_trip_feed, FEED_SCHEMA),
    "crm_trips": (_crm_trips, CRM_RECORD_SCHEMA),
    "trip_links": (_trip_links, StructType([FEED_SCHEMA["external_id"], *TRIP_SCHEMA])),
    "upload_results": (
        _upload_results,
        """result_id long, upload_id long, external_id long, attempted_at timestamp_ntz,
        success boolean, error_list array<struct<error_code: string, error_text: string>>""",
    ),
    "load_requests": (
        _load_requests,
        """request_id long, requested_at timestamp_ntz, start_year string, end_year string,
        write_db_method string""",
    ),
    "backfill_requests": (
        _backfill_requests,
        "backfill_id long, start_date date, end_date date, team string",
    ),
}


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Write ``rows`` as the input table ``name``."""
    _, schema = _TABLES[name]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    write_parquet(data_dir / f"{name}.parquet", rows, schema)


def write_tables(data_dir: Path, with_rows: bool = True) -> None:
    """Write every input table to ``data_dir``, either with the edge-case rows or empty."""
    for name, (build_rows, _) in _TABLES.items():
        write_table(data_dir, name, build_rows() if with_rows else [])
