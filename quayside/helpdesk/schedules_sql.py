"""DuckDB reference queries for the jobs in ``schedules``."""

from quayside.helpdesk.declarations import PAYMENT_RECORD, RUNS, TICKET_RECORD
from quayside.helpdesk.records_sql import (
    PAYMENT_RECORDS,
    TICKET_RECORDS,
    TICKET_RECORDS_CASE_INSENSITIVE,
    accepted_rows_sql,
    names,
    upsert_sql,
)

_RUNS = "(SELECT DATE '2024-03-01' + day::int AS ds FROM range(14) AS days(day))"
_WEEKS = [f"object_key {op} 'tickets/2024-03-08'" for op in ("<", ">=")]
_BATCHES = [
    f"(SELECT * EXCLUDE (change_id, ds), ds FROM ticket_changes WHERE ds = '{run}')"
    for run in RUNS
]

TICKETS_AFTER_ONE_RUN = upsert_sql(
    "tickets",
    accepted_rows_sql(
        TICKET_RECORDS,
        f"{names(TICKET_RECORD)}, object_key",
        "starts_with(object_key, 'tickets/2024-03-05')",
    ),
)

TICKETS_AFTER_RUNS_OLDEST_FIRST = upsert_sql("tickets", *_BATCHES)

TICKETS_AFTER_RUNS_NEWEST_FIRST = upsert_sql("tickets", *reversed(_BATCHES))

PAYMENTS_WITH_RELOADED_DATES = f"""
    WITH batch AS (
        SELECT {names(PAYMENT_RECORD)}, ds
        FROM {PAYMENT_RECORDS} JOIN {_RUNS} ON starts_with(object_key, 'payments/' || ds)
        WHERE reason IS NULL)
    FROM payments ANTI JOIN batch USING (ds) UNION ALL BY NAME FROM batch"""

STRICT_RUN_LOG = f"""
    WITH runs AS (
        SELECT ds, count(object_key) AS records, count(reason) AS rejected_rows,
               records > 0 AND rejected_rows = 0 AS loaded
        FROM {_RUNS} LEFT JOIN {PAYMENT_RECORDS} ON starts_with(object_key, 'payments/' || ds)
        GROUP BY ds)
    SELECT ds, if(loaded, 'loaded', 'failed') AS outcome, records, rejected_rows,
           (SELECT count(*) FROM payments)
               + (sum(if(loaded, records, 0)) OVER (ORDER BY ds))::bigint AS table_rows
    FROM runs"""

BUDGETED_RUN_LOG = f"""
    WITH runs AS (
        SELECT ds, count(object_key) AS records, count(reason) AS rejected_rows,
               records > 0 AND rejected_rows <= 10 AS loaded
        FROM {_RUNS} LEFT JOIN {TICKET_RECORDS} ON starts_with(object_key, 'tickets/' || ds)
        GROUP BY ds)
    SELECT r.ds, if(r.loaded, 'loaded', 'failed') AS outcome, r.records, r.rejected_rows,
           coalesce(last.records - last.rejected_rows, 0) AS table_rows, last.ds AS loaded_from
    FROM runs r ASOF LEFT JOIN (FROM runs WHERE loaded) last ON r.ds >= last.ds"""

OBJECTS_BY_ATTEMPT = f"""
    SELECT object_key, if(object_key < 'tickets/2024-03-08', 1, 2) AS attempt,
           count(*) - count(reason) AS table_rows, count(reason) AS rejected_rows
    FROM {TICKET_RECORDS} GROUP BY object_key"""

HOURLY_RUN_LOG = """
    WITH hours AS (
        SELECT unnest(range(min(ds), max(ds) + 1, INTERVAL 1 HOUR)) AS run_hour
        FROM ticket_changes),
    landed AS (
        SELECT ds + to_hours(coalesce(hour(updated_at), 0)) AS run_hour, count(*) AS changes
        FROM ticket_changes GROUP BY ALL)
    SELECT run_hour, strftime(run_hour, 'changes/%Y-%m-%d/%H/') AS key_prefix,
           if(run_hour <= '2024-03-07 11:00', 1, 2) AS attempt,
           if(changes IS NULL, 'empty', 'loaded') AS outcome, coalesce(changes, 0) AS loaded_rows,
           sum(coalesce(changes, 0)) OVER (ORDER BY run_hour)::bigint AS table_rows
    FROM hours LEFT JOIN landed USING (run_hour)"""

TICKETS_AFTER_WEEKLY_RUNS = upsert_sql(
    "tickets",
    *(
        accepted_rows_sql(
            TICKET_RECORDS_CASE_INSENSITIVE,
            f"{names(TICKET_RECORD)}, {run} AS run_no",
            week_filter,
        )
        for run, week_filter in enumerate(_WEEKS, 1)
    ),
)
