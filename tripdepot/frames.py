"""Convert small collections, such as months, days or run results, to and from DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripdepot.functions.times import day_of


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``.

    Converting through Arrow produces a local relation, so the optimizer knows its size and reading
    it starts no Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def collect_distinct_days(df: DataFrame, timestamp_col: str) -> set[date]:
    """Collect the distinct non-null dates in a timestamp column.

    The result has at most one entry per calendar day, so it is safe to collect to the driver.
    """
    return {
        row[0] for row in df.select(day_of(timestamp_col)).dropna().distinct().collect()
    }


def collect_distinct_files(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct tags or monthly file names in a column, sorted with null first.

    There are only twelve per year, so the result is safe to collect to the driver.
    """
    names = [row[0] for row in df.select(column).distinct().collect()]
    return sorted(names, key=lambda name: (name is not None, name))
