"""Pre-load data quality checks and reconciliation of stored months against their source files."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripdepot.frames import from_rows
from tripdepot.operators.conform import build_reject_conditions
from tripdepot.operators.ledger import compute_checksums
from tripdepot.schema import SOURCE_FILE_COL, TAG_COL, TAGGED_TRIP_SCHEMA
from tripdepot.threads import run_concurrently


def build_quality_report(df: DataFrame) -> DataFrame:
    """Report violations per check, duplicate rows and pass/fail status for each ``source_file``."""
    reject_conditions = build_reject_conditions(df.schema)
    checks = {
        "null_pickups": reject_conditions["null_pickup"],
        "long_flags": reject_conditions["long_flag"],
        "bad_numbers": reject_conditions["bad_number"],
        "bad_rows": " OR ".join(reject_conditions.values()),
    }
    row_counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        row_counts_df.groupBy(SOURCE_FILE_COL)
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                F.expr(f"sum(IF({condition}, copies, 0)) AS {name}")
                for name, condition in checks.items()
            ),
            F.expr("sum(copies - 1) AS repeated_rows"),
        )
        .withColumn("passed", F.col("bad_rows") == 0)
    )


def detect_schema_drift(
    listing_df: DataFrame, expected_cols: Sequence[str] = TAGGED_TRIP_SCHEMA.names
) -> DataFrame:
    """Report the columns that are 'missing', 'extra' or 'moved' in each file of a listing.

    ``listing_df`` has ``file_name`` and the array ``column_names``, which is null for an unreadable
    file. Names are compared case-insensitively (ASCII only), and a duplicate name uses its first
    position. The tag column is optional because it is added during the load.
    """

    def index_columns(names: Column, is_found: bool) -> Column:
        def to_struct(name: Column, index: Column) -> Column:
            lowercase_name = F.translate(name, ascii_uppercase, ascii_lowercase)
            return F.struct(lowercase_name, index + 1, F.lit(is_found))

        return F.transform(names, to_struct)

    column_positions = F.concat(
        index_columns(F.col("column_names"), True),
        index_columns(F.lit(list(expected_cols)), False),
    )
    drift_type_sql = f"""CASE
        WHEN expected_position IS NULL THEN 'extra'
        WHEN found_position <> expected_position THEN 'moved'
        WHEN found_position IS NULL AND column_name <> '{TAG_COL}' THEN 'missing'
    END AS problem"""
    return (
        listing_df.select(
            "file_name",
            F.inline(column_positions).alias("column_name", "place", "is_found"),
        )
        .filter("column_name IS NOT NULL")
        .groupBy("file_name", "column_name")
        .agg(
            F.expr("min(place) FILTER (WHERE NOT is_found) AS expected_position"),
            F.expr("min(place) FILTER (WHERE is_found) AS found_position"),
        )
        .selectExpr(
            "file_name",
            "column_name",
            drift_type_sql,
            "expected_position",
            "found_position",
        )
        .filter("problem IS NOT NULL")
    )


def find_unchanged_months(
    stored_df: DataFrame, published_df: DataFrame, tags: Sequence[str]
) -> dict[str, int]:
    """Return the row count for each of ``tags`` whose stored and published trips match.

    The comparison uses checksums, which need one scan of each side and no shuffle of trip rows.
    """

    def collect_checksums(trips_df: DataFrame) -> set[Row]:
        return set(
            compute_checksums(
                trips_df.filter(F.col(TAG_COL).isin(list(tags)))
            ).collect()
        )

    stored_checksums, published_checksums = run_concurrently(
        stored_df.sparkSession,
        lambda: collect_checksums(stored_df),
        lambda: collect_checksums(published_df),
    )
    return {
        row[TAG_COL]: row.trip_count for row in stored_checksums & published_checksums
    }


def count_month_differences(
    stored_df: DataFrame, published_df: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """For each of ``tags``, count the rows found only in the table or only in the source file.

    Both inputs must be tagged trips with the table's column types. Most months never change, so
    only those with mismatched checksums are compared row by row.
    """
    unchanged_counts = find_unchanged_months(stored_df, published_df, tags)
    diff_df = _count_unmatched_rows(
        stored_df, published_df, [tag for tag in tags if tag not in unchanged_counts]
    )
    unchanged_rows = [
        (tag, row_count, row_count, 0, 0, False)
        for tag, row_count in unchanged_counts.items()
    ]
    return diff_df.unionByName(
        from_rows(stored_df.sparkSession, unchanged_rows, diff_df.schema)
    )


def _count_unmatched_rows(
    stored_df: DataFrame, published_df: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Count unmatched rows, pairing duplicates one to one. Aggregating avoids join fan-out."""

    def label_side(trips_df: DataFrame, in_table: int, in_file: int) -> DataFrame:
        indicator_exprs = (f"{in_table} AS in_table", f"{in_file} AS in_file")
        return trips_df.filter(F.col(TAG_COL).isin(list(tags))).selectExpr(
            *TAGGED_TRIP_SCHEMA.names, *indicator_exprs
        )

    row_counts_df = (
        label_side(stored_df, 1, 0)
        .unionByName(label_side(published_df, 0, 1))
        .groupBy(*TAGGED_TRIP_SCHEMA.names)
        .agg(F.sum("in_table").alias("in_table"), F.sum("in_file").alias("in_file"))
        .select(TAG_COL, "in_table", "in_file")
    )
    zero_counts_df = from_rows(
        stored_df.sparkSession, [(tag, 0, 0) for tag in tags], row_counts_df.schema
    )
    return (
        row_counts_df.unionByName(zero_counts_df)
        .groupBy(TAG_COL)
        .agg(
            F.expr("sum(in_table) AS table_rows"),
            F.expr("sum(in_file) AS file_rows"),
            F.expr("sum(greatest(in_table - in_file, 0)) AS only_in_table"),
            F.expr("sum(greatest(in_file - in_table, 0)) AS only_in_file"),
            F.expr("bool_or(in_table <> in_file) AS needs_replace"),
        )
    )
