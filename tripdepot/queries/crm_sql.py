"""Reference SQL for the expected output of the jobs in ``crm``."""

from tripdepot.queries.common_sql import (
    CRM_COLUMNS,
    TRIP_COLUMNS,
    TRIP_ID,
    latest_versions_sql,
)
from tripdepot.queries.loading_sql import TABLE_AFTER_REPLACE
from tripdepot.schema import CRM_TRIP_SCHEMA, TRIP_SCHEMA


def _upsert_sql(source_sql: str) -> str:
    return f"""
    WITH winners AS ({source_sql})
    SELECT winners.* EXCLUDE (change_id), staff_note,
           IF(crm_trips.external_id IS NULL, 'inserted', 'updated') AS sync_action
    FROM winners LEFT JOIN crm_trips ON winners.external_id = crm_trips.external_id
    UNION ALL
    SELECT *, 'kept' FROM crm_trips ANTI JOIN winners USING (external_id)
    """


def _changed_between_sql(first_day: str, last_day: str) -> str:
    return f"(FROM trip_feed WHERE changed_at::DATE BETWEEN '{first_day}' AND '{last_day}')"


CRM_AFTER_WHOLE_FEED = _upsert_sql(latest_versions_sql())

CRM_AFTER_ONE_DAY = _upsert_sql(
    latest_versions_sql(_changed_between_sql("2023-03-15", "2023-03-15"))
)

CRM_AFTER_BACKFILL = _upsert_sql(f"""
    FROM ({latest_versions_sql()})
    WHERE tpep_pickup_datetime >= '2023-01-10' AND tpep_pickup_datetime < '2023-02-10'
    """)

WEEK_OF_RUNS = " UNION ALL ".join(f"""
    SELECT DATE '2023-03-{day}' AS run_day,
           count(*) FILTER (is_sent AND NOT was_there) AS inserted,
           count(*) FILTER (is_sent AND was_there) AS updated,
           count(*) AS crm_records, sum(fare_amount)::DECIMAL(28,2) AS sum_fare
    FROM (SELECT fare_amount,
                 external_id IN (SELECT external_id FROM trip_feed
                                 WHERE changed_at::DATE = '2023-03-{day}') AS is_sent,
                 external_id IN (SELECT external_id FROM crm_trips UNION
                                 SELECT external_id
                                 FROM {_changed_between_sql("2023-03-15", f"2023-03-{day - 1}")}
                                 WHERE external_id IS NOT NULL) AS was_there
          FROM ({_upsert_sql(latest_versions_sql(_changed_between_sql("2023-03-15", f"2023-03-{day}")))}))
    """ for day in range(15, 22))

BACKFILL_REQUEST_SUMMARY = f"""
WITH covered AS (
    SELECT backfill_id, backfill_id = min(backfill_id) OVER (PARTITION BY external_id) AS is_sent,
           external_id NOT IN (SELECT external_id FROM crm_trips) AS is_new
    FROM backfill_requests JOIN ({latest_versions_sql()})
      ON tpep_pickup_datetime >= start_date AND tpep_pickup_datetime < end_date
)
SELECT backfill_id, coalesce(start_date < end_date, false) AS is_valid,
       count(is_sent) AS trip_count,
       count(*) FILTER (is_sent) AS sent_count, count(*) FILTER (is_sent AND is_new) AS new_count
FROM backfill_requests LEFT JOIN covered USING (backfill_id) GROUP BY 1, 2
"""

BATCH_ASSIGNMENTS = f"""
SELECT external_id, change_id,
       place // 2000 + 1 AS batch_no, (place % 2000 + 1)::INT AS batch_position
FROM (SELECT *, row_number() OVER (ORDER BY external_id) - 1 AS place FROM ({latest_versions_sql()}))
"""

LATEST_VERSIONS = f"""
SELECT external_id, change_id, changed_at, {CRM_COLUMNS}, version_count, delivery_count
FROM ({latest_versions_sql()})
JOIN (SELECT external_id, count(DISTINCT change_id) AS version_count, count(*) AS delivery_count
      FROM trip_feed GROUP BY external_id) USING (external_id)
"""

_DIFFERING_COLUMNS = ", ".join(
    f"IF(feed.{name} IS DISTINCT FROM crm.{name}, '{name}', NULL)"
    for name in CRM_TRIP_SCHEMA.names
)

CRM_DISCREPANCIES = f"""
SELECT external_id,
       CASE WHEN crm.external_id IS NULL THEN 'missing' WHEN feed.external_id IS NULL THEN 'extra'
            WHEN concat_ws(',', {_DIFFERING_COLUMNS}) <> '' THEN 'different' END AS problem,
       IF(problem = 'different', concat_ws(',', {_DIFFERING_COLUMNS}), NULL) AS differing_columns,
       feed.total_amount AS feed_total, crm.total_amount AS crm_total
FROM ({latest_versions_sql()}) AS feed FULL JOIN crm_trips AS crm USING (external_id)
WHERE problem IS NOT NULL
"""

DUPLICATE_RECORDS = f"""
SELECT external_id, min(external_id) OVER trip AS kept_id, count(*) OVER trip AS group_size
FROM crm_trips WHERE tpep_pickup_datetime IS NOT NULL
WINDOW trip AS (PARTITION BY {CRM_COLUMNS})
QUALIFY external_id <> kept_id
"""

UPLOAD_HEALTH = """
SELECT upload_day, count(DISTINCT upload_id) AS uploads, count(result_id) AS attempts,
       count(*) FILTER (success) AS succeeded, count(*) FILTER (NOT success) AS failed,
       attempts - succeeded - failed AS unanswered,
       (attempts - succeeded) / nullif(attempts, 0) AS failure_rate,
       CASE WHEN attempts = 0 THEN 'silent'
            WHEN 10 * (attempts - succeeded) > attempts THEN 'failing' ELSE 'ok' END AS alert
FROM (SELECT unnest(generate_series(min(attempted_at)::DATE, max(attempted_at)::DATE,
                                    INTERVAL 1 DAY))::DATE AS upload_day
      FROM upload_results)
LEFT JOIN upload_results ON attempted_at::DATE = upload_day
GROUP BY upload_day
"""

UPLOAD_ERRORS = """
SELECT attempted_at::DATE AS upload_day, error_code, count(DISTINCT result_id) AS result_count,
       count(DISTINCT external_id) AS trip_count, count(DISTINCT upload_id) AS upload_count
FROM (SELECT *, unnest(IF(len(error_list) > 0, [e.error_code FOR e IN error_list], [NULL]))
                    AS error_code
      FROM upload_results WHERE success IS NOT TRUE)
GROUP BY 1, 2
"""

TRIPS_TO_RETRY = f"""
WITH unresolved AS (
    FROM upload_results WHERE external_id IS NOT NULL
    QUALIFY NOT bool_or(success IS TRUE)
        OVER (PARTITION BY external_id ORDER BY attempted_at DESC, result_id DESC)
)
SELECT external_id, open_attempts, last_attempt, change_id, {CRM_COLUMNS}
FROM (SELECT external_id, count(*) AS open_attempts, max(attempted_at) AS last_attempt
      FROM unresolved GROUP BY external_id)
LEFT JOIN ({latest_versions_sql()}) USING (external_id)
"""

CRM_AFTER_SECOND_SYNC = f"""
WITH old AS (SELECT {TRIP_COLUMNS} FROM loaded_trips),
new AS (SELECT {TRIP_COLUMNS} FROM ({TABLE_AFTER_REPLACE}) WHERE filename <> '22-08')
SELECT {TRIP_ID} AS external_id, *
FROM (SELECT *, 1 AS sync_no FROM (FROM new INTERSECT FROM old)
      UNION ALL SELECT *, 2 FROM (FROM new EXCEPT FROM old))
"""


def _linked_ids_sql(trips_sql: str) -> str:
    join_condition = " AND ".join(
        f"link.{name} IS NOT DISTINCT FROM trip.{name}" for name in TRIP_SCHEMA.names
    )
    return f"""
    SELECT external_id FROM trip_links AS link JOIN ({trips_sql}) AS trip ON {join_condition}
    WHERE external_id IS NOT NULL
    """


CRM_AFTER_WITHDRAWALS = f"""
WITH gone AS ({_linked_ids_sql("FROM loaded_trips")} EXCEPT {_linked_ids_sql(TABLE_AFTER_REPLACE)})
SELECT *, IF(external_id IN (SELECT external_id FROM gone), 'deleted', 'kept') AS sync_action
FROM crm_trips
"""
