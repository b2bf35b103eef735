"""Date ranges and calendar months used as job parameters."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.functions.tags import FILE_PREFIX, FILE_SUFFIX
from tripdepot.schema import TIMESTAMP_TYPE


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if type(self.start) is not date or type(self.end) is not date:
            raise ValueError(
                f"A period needs two dates, not {self.start!r} and {self.end!r}."
            )
        if self.start >= self.end:
            raise ValueError(
                f"The start {self.start} is not before the end {self.end}."
            )

    @classmethod
    def of_day(cls, day: date) -> Self:
        return cls(day, day + timedelta(days=1))

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> Self:
        """Return the period covering ``first_year`` through ``last_year``, inclusive."""
        return cls(date(first_year, 1, 1), date(last_year + 1, 1, 1))

    def __len__(self) -> int:
        return (self.end - self.start).days

    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(len(self))]

    def calendar(self, spark: SparkSession, date_col: str) -> DataFrame:
        """Return a DataFrame with one row per day, in a column named ``date_col``."""
        day = F.date_add(F.lit(self.start), F.col("id").cast("int"))
        return spark.range(0, len(self), numPartitions=1).select(day.alias(date_col))

    def holds(self, timestamp_col: str) -> Column:
        """Return a predicate that is true when ``timestamp_col`` falls within the period."""
        start, end = (F.lit(day).cast(TIMESTAMP_TYPE) for day in (self.start, self.end))
        return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, which may have a published source file."""

    year: int
    number: int

    @property
    def file_name(self) -> str:
        return f"{FILE_PREFIX}{self.year:04d}-{self.number:02d}{FILE_SUFFIX}"

    @property
    def tag(self) -> str:
        return f"{self.year % 100:02d}-{self.number:02d}"


def list_months(first_year: int, last_year: int) -> list[Month]:
    """Return every month from ``first_year`` through ``last_year``, inclusive."""
    if first_year > last_year:
        raise ValueError(
            f"The first year {first_year} is after the last year {last_year}."
        )
    if last_year - first_year >= 100:
        raise ValueError(
            "Tags hold two digits of the year, so a load spans 100 years at most."
        )
    years = range(first_year, last_year + 1)
    return [Month(year, month) for year in years for month in range(1, 13)]
