"""Load monthly files into the trip table. Each file is loaded atomically.

A load makes two passes regardless of the number of months: one to validate all files, and one to
write those that passed. Neither pass shuffles trip rows.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from itertools import batched

from pyspark.sql import DataFrame

from tripdepot.periods import Month
from tripdepot.plans.file_checks import (
    FileValidationResult,
    validate_files,
    get_valid_files,
    read_and_validate,
    filter_by_files,
)
from tripdepot.sources.month_files import MonthlySource
from tripdepot.sources.table import CommitMetadata
from tripdepot.sources.trip_table import TripTable

log = logging.getLogger(__name__)

_PROGRESS_KEY = "load_progress"


class Mode(StrEnum):
    """How to handle a month that is already loaded."""

    SKIP = "Skip"
    REPLACE = "Replace"


class Status(StrEnum):
    """The load status of a month, or of a request that specifies no valid months."""

    SKIPPED = "skipped"
    MISSING = "missing"
    REJECTED = "rejected"
    FAILED = "failed"
    REPLACED = "replaced"
    LOADED = "loaded"
    INVALID = "invalid"


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading one month. Durations are measured per batch, not per month."""

    filename: str | None
    status: str
    file_rows: int | None = None
    bad_rows: int | None = None
    reason: str | None = None
    check_seconds: float | None = None
    write_seconds: float | None = None

    @property
    def is_written(self) -> bool:
        return self.status in (Status.LOADED, Status.REPLACED)


def append_valid_files(
    table: TripTable, checked_df: DataFrame, metadata: CommitMetadata | None = None
) -> dict[str, FileValidationResult]:
    """Append each file in ``checked_df`` that has no invalid rows, even if its tag is already loaded."""
    results = validate_files(checked_df)
    table.create().append(
        filter_by_files(checked_df, get_valid_files(results)), metadata
    )
    return results


def load_months(
    table: TripTable,
    source: MonthlySource,
    months: Sequence[Month],
    mode: Mode | str = Mode.SKIP,
    run: str | None = None,
    months_per_write: int | None = None,
    finish: bool = True,
) -> list[LoadOutcome]:
    """Load ``months`` into ``table``, skipping missing or invalid files.

    In Replace mode a valid file, even an empty one, overwrites all rows with its tag. A missing or
    invalid file leaves them unchanged.

    Args:
        run: Run ID that makes the load resumable. Progress is committed under this ID together with
            the data. After an interruption, a load with the same ID handles only the remaining months,
            unless a run with another ID has written since. Progress is cleared when the load finishes.
        months_per_write: Number of months per commit, which bounds the work lost to an
            interruption. Defaults to all months.
        finish: Set to False to keep the run resumable when the caller has further steps to complete.
    """
    mode = Mode(mode)
    progress = table.create().version().notes.get(_PROGRESS_KEY, {}).get(run, [])
    outcomes = {entry["filename"]: LoadOutcome(**entry) for entry in progress}
    pending = [month for month in months if month.tag not in outcomes]
    for batch in batched(pending, months_per_write or len(pending) or 1):
        for outcome in _load_month_batch(table, source, batch, mode, run):
            outcomes[outcome.filename] = outcome
    if finish and run in table.version().notes.get(_PROGRESS_KEY, {}):
        table.append(None, {_PROGRESS_KEY: {}})
    return [outcomes[month.tag] for month in months]


def _load_month_batch(
    table: TripTable,
    source: MonthlySource,
    months: Sequence[Month],
    mode: Mode,
    run: str | None,
) -> list[LoadOutcome]:
    snapshot = table.version()
    df, outcomes = plan_month_loads(source, months, mode, loaded=snapshot.parts)
    to_write = {
        month: outcome for month, outcome in outcomes.items() if outcome.is_written
    }
    if to_write:
        start_time = time.monotonic()
        progress = snapshot.notes.get(_PROGRESS_KEY, {}).get(run, [])
        metadata = (
            {_PROGRESS_KEY: {run: [*progress, *map(asdict, to_write.values())]}}
            if run
            else None
        )
        df = filter_by_files(
            df, [month.file_name for month in to_write if to_write[month].file_rows]
        )
        table.swap(
            snapshot, snapshot.folders_of(month.tag for month in to_write), df, metadata
        )
        elapsed = time.monotonic() - start_time
        outcomes |= {
            month: replace(to_write[month], write_seconds=elapsed) for month in to_write
        }
    return log_outcomes(outcomes)


def log_outcomes(outcomes: Mapping[Month, LoadOutcome]) -> list[LoadOutcome]:
    """Log and return the outcomes. Missing, rejected and failed months are logged as warnings."""
    for month, outcome in outcomes.items():
        is_failure = outcome.status in (Status.MISSING, Status.REJECTED, Status.FAILED)
        level = logging.WARNING if is_failure else logging.INFO
        reason = f" ({outcome.reason})" if outcome.reason else ""
        log.log(level, "%s: %s%s", month.file_name, outcome.status, reason)
    return list(outcomes.values())


def plan_month_loads(
    source: MonthlySource, months: Sequence[Month], mode: Mode, loaded: set[str]
) -> tuple[DataFrame, dict[Month, LoadOutcome]]:
    """Read and validate the required files, and return their rows and each month's planned outcome."""
    start_time = time.monotonic()
    required_files = {
        m.file_name for m in months if mode is Mode.REPLACE or m.tag not in loaded
    }
    df, results = read_and_validate(source, source.available(required_files))
    elapsed = time.monotonic() - start_time

    def get_outcome(month: Month) -> LoadOutcome:
        if month.file_name not in required_files:
            return LoadOutcome(month.tag, Status.SKIPPED)
        if (result := results.get(month.file_name)) is None:
            return LoadOutcome(month.tag, Status.MISSING)
        success_status = Status.REPLACED if month.tag in loaded else Status.LOADED
        status = success_status if result.passed else Status.REJECTED
        return LoadOutcome(
            month.tag, status, result.rows, result.bad_rows, result.reason, elapsed
        )

    return df, {month: get_outcome(month) for month in months}
