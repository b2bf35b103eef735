"""End-to-end ETL job: load a range of years, then refresh the reports."""

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import astuple, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.frames import from_rows
from tripdepot.operators.ledger import summarize_by_file
from tripdepot.operators.long_trips import take_long_trips
from tripdepot.periods import Month, list_months
from tripdepot.plans.load import Mode, LoadOutcome, Status, load_months
from tripdepot.schema import TAG_COL, build_schema
from tripdepot.sources.month_files import MonthlySource
from tripdepot.sources.run_log import RUN_COLUMN
from tripdepot.sources.warehouse import AUDIT_SCHEMA, Warehouse
from tripdepot.threads import run_concurrently

log = logging.getLogger(__name__)

# The years that the load form accepts.
FORM_YEARS = range(2013, 2024)

_REQUEST_RUN_PREFIX = "request-"


def run_etl(
    warehouse: Warehouse,
    source: MonthlySource,
    first_year: int,
    last_year: int,
    mode: Mode | str = Mode.SKIP,
    run_id: str | None = None,
    months_per_write: int | None = None,
) -> list[LoadOutcome]:
    """Load a range of years, write the audit log, and refresh the long-trip report and the rollup.

    ``run_id`` and ``months_per_write`` are passed to :func:`~tripdepot.plans.load.load_months`.
    """
    months = list_months(first_year, last_year)
    outcomes = load_months(
        warehouse.trips, source, months, mode, run_id, months_per_write
    )
    run_concurrently(
        warehouse.spark,
        lambda: record_audit(warehouse, outcomes, run_id),
        lambda: write_long_trip_report(warehouse),
        lambda: warehouse.rollup.refresh(warehouse.trips),
    )
    return outcomes


def write_long_trip_report(warehouse: Warehouse) -> None:
    """Write up to 1000 long trips. Collect them first, since only then does the limit stop the scan early."""
    rows = take_long_trips(warehouse.trips.read()).collect()
    report = warehouse.long_trips
    report.create().overwrite(from_rows(warehouse.spark, rows, report.schema))


def record_audit(
    warehouse: Warehouse, outcomes: Sequence[LoadOutcome], run_id: str | None = None
) -> str:
    """Write one audit row per month with its outcome and current table statistics. Return the run ID."""
    run_id = run_id or uuid.uuid4().hex
    schema = build_schema(*(AUDIT_SCHEMA[field.name] for field in fields(LoadOutcome)))
    outcomes_df = from_rows(warehouse.spark, map(astuple, outcomes), schema)
    # Small enough to broadcast: at most one row per month of the run.
    file_stats = summarize_by_file(
        warehouse.trips.read(outcome.filename for outcome in outcomes)
    )
    audit = outcomes_df.join(F.broadcast(file_stats), TAG_COL, "left").withColumns(
        {
            "table_rows": F.expr(
                f"IF({TAG_COL} IS NULL, NULL, coalesce(trip_count, 0))"
            ),
            "recorded_at": F.current_timestamp(),
        }
    )
    warehouse.audit.record(run_id, audit)
    return run_id


def parse_requested_months(
    start_year: str | None, end_year: str | None, allowed_years: range = FORM_YEARS
) -> list[Month]:
    """Return the months requested by a form submission. Raise ValueError if the input is invalid."""
    for raw_year in (start_year, end_year):
        if (
            not re.fullmatch("[0-9]{4}", raw_year or "")
            or int(raw_year) not in allowed_years
        ):
            raise ValueError(
                f"{raw_year!r} is not a year from {allowed_years[0]} to {allowed_years[-1]}."
            )
    return list_months(int(start_year), int(end_year))


def process_load_requests(
    warehouse: Warehouse,
    source: MonthlySource,
    requests: DataFrame,
    allowed_years: range = FORM_YEARS,
) -> DataFrame:
    """Process load form submissions in order and return each month's outcome per request.

    Requests already in the audit table are skipped. Months are replaced only if the method is
    exactly 'Replace', so a typo cannot cause data loss.
    """
    warehouse.trips.create()
    warehouse.audit.create()
    # Safe to collect: forms are submitted manually, so there are few regardless of data volume.
    forms = requests.select(
        "request_id", "start_year", "end_year", "write_db_method"
    ).collect()
    forms_by_run = {
        f"{_REQUEST_RUN_PREFIX}{form.request_id}": form
        for form in sorted(forms, key=lambda f: f[0])
    }
    for run_id, form in forms_by_run.items():
        if warehouse.audit.has(run_id):
            continue
        try:
            months = parse_requested_months(
                form.start_year, form.end_year, allowed_years
            )
        except ValueError as error:
            log.warning("%s: invalid (%s)", run_id, error)
            outcomes = [LoadOutcome(None, Status.INVALID, reason=str(error))]
        else:
            mode = Mode.REPLACE if form.write_db_method == Mode.REPLACE else Mode.SKIP
            # Keep the run resumable: a request is complete only once audited, and is never rerun after that.
            outcomes = load_months(
                warehouse.trips, source, months, mode, run_id, finish=False
            )
        record_audit(warehouse, outcomes, run_id)
    request_id = F.expr(
        f"CAST(substring({RUN_COLUMN}, {len(_REQUEST_RUN_PREFIX) + 1}) AS BIGINT) AS request_id"
    )
    return warehouse.audit.read(forms_by_run).select(
        request_id, TAG_COL, "status", "table_rows"
    )
