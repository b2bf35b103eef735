"""Validate source files before loading. A file is rejected if any of its rows is invalid."""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.errors import SPARK_ERRORS, summarize_error
from tripdepot.functions.tags import extract_tag
from tripdepot.operators.conform import REJECT_REASON_COL
from tripdepot.schema import SOURCE_FILE_COL, TAG_COL
from tripdepot.sources.month_files import MonthlySource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileValidationResult:
    """The validation result for one file.

    Attributes:
        counts: Row counts by reject reason. Valid rows are counted under None.
        error: The read error, if any, in which case the row counts are unknown.
    """

    counts: Counter = field(default_factory=Counter)
    error: str | None = None

    @property
    def rows(self) -> int | None:
        return None if self.error else self.counts.total()

    @property
    def bad_rows(self) -> int | None:
        return None if self.error else self.counts.total() - self.counts[None]

    @property
    def reason(self) -> str | None:
        """The reason the file was rejected, or None if it passed."""
        failures = sorted(
            f"{reason}: {count}" for reason, count in self.counts.items() if reason
        )
        return self.error or ", ".join(failures) or None

    @property
    def passed(self) -> bool:
        return self.reason is None


def validate_files(checked_df: DataFrame) -> dict[str, FileValidationResult]:
    """Return the result for each non-empty ``source_file``, collecting only a few counts per file."""
    results = defaultdict(FileValidationResult)
    for name, reason, count in (
        checked_df.groupBy(SOURCE_FILE_COL, REJECT_REASON_COL).count().collect()
    ):
        results[name].counts[reason] = count
    return dict(results)


def read_and_validate(
    source: MonthlySource, file_names: set[str]
) -> tuple[DataFrame, dict[str, FileValidationResult]]:
    """Read the given monthly files and return their rows and a validation result for each file."""
    read_result = source.read(file_names)
    try:
        results = validate_files(_flag_mismatched_tags(read_result.rows))
    except SPARK_ERRORS as error:
        # A file can have a valid footer and still contain corrupt data.
        message = summarize_error(error)
        corrupt_files = {
            name
            for name in file_names
            if "FAILED_READ_FILE" in message and name in message
        }
        if not corrupt_files:
            raise
        df, results = read_and_validate(source, file_names - corrupt_files)
        return df, results | dict.fromkeys(
            corrupt_files, FileValidationResult(error=message)
        )
    if unexpected := results.keys() - file_names:
        raise ValueError(
            f"The source returned rows of files that were not asked for: {unexpected}"
        )
    default_results = {
        name: FileValidationResult(error=read_result.unreadable.get(name))
        for name in file_names
    }
    return read_result.rows, default_results | results


def get_valid_files(results: Mapping[str, FileValidationResult]) -> list[str]:
    """Return the names of the files that passed validation, logging a warning for each rejected file."""
    for name, result in sorted(results.items()):
        if not result.passed:
            log.warning("%s: rejected (%s)", name, result.reason)
    return [name for name, result in results.items() if result.passed]


def filter_by_files(
    checked_df: DataFrame, file_names: Collection[str]
) -> DataFrame | None:
    """Return the rows from ``file_names``, or None if no files are given so that no data is written."""
    return (
        checked_df.filter(F.col(SOURCE_FILE_COL).isin(sorted(file_names)))
        if file_names
        else None
    )


def _flag_mismatched_tags(checked_df: DataFrame) -> DataFrame:
    """Flag rows as invalid if their tag differs from their source file's tag.

    Months are skipped and replaced by tag, so every load would duplicate such rows.
    """
    is_mismatch = ~F.col(TAG_COL).eqNullSafe(extract_tag(SOURCE_FILE_COL))
    return checked_df.withColumn(
        REJECT_REASON_COL,
        F.coalesce(REJECT_REASON_COL, F.when(is_mismatch, "foreign_tag")),
    )
