"""DuckDB SQL for the expected table contents after each ``loads`` job."""

from quayside.helpdesk.declarations import (
    PAYMENT_RECORD,
    TICKETS,
    USAGE_V1_RECORD,
    USAGE_V2_RECORD,
)
from quayside.helpdesk.records_sql import (
    ACCEPTED_PAYMENTS,
    ACCEPTED_TICKETS,
    LATEST_EXTRACT,
    PAYMENT_RECORDS,
    USAGE_V1_RECORDS,
    USAGE_V2_RECORDS,
    VISIBLE_OBJECT_FILTER,
    accepted_rows_sql,
    json_records_sql,
    names,
    upsert_sql,
)

TICKETS_AFTER_JSON_UPSERT = upsert_sql("tickets", ACCEPTED_TICKETS)

PAYMENTS_AFTER_APPEND = f"FROM payments UNION ALL BY NAME FROM {ACCEPTED_PAYMENTS}"

ACCOUNTS_AFTER_TRUNCATE = f"""
    SELECT id, parent_id, account_name, tier, seats::smallint AS seats, updated_at,
           NULL::varchar AS sales_area, locale
    FROM {LATEST_EXTRACT} WHERE seats IS NULL OR seats BETWEEN -32768 AND 32767"""

ACCOUNTS_AFTER_REBUILD = f"SELECT * EXCLUDE (ds) FROM {LATEST_EXTRACT}"

USAGE_IF_NO_REJECTS = f"""
    SELECT {names(USAGE_V1_RECORD)} FROM {USAGE_V1_RECORDS} QUALIFY count(reason) OVER () = 0"""

TICKETS_AFTER_APPEND_WITHOUT_SCHEMA = f"""
    FROM tickets UNION ALL FROM {accepted_rows_sql(json_records_sql(TICKETS), names(TICKETS))}"""

USAGE_OF_BOTH_LAYOUTS = f"""
    FROM {accepted_rows_sql(USAGE_V1_RECORDS, names(USAGE_V1_RECORD))} UNION ALL BY NAME
    FROM {accepted_rows_sql(USAGE_V2_RECORDS, names(USAGE_V2_RECORD))}"""

USAGE_WITH_CODEC = f"""
    SELECT {names(USAGE_V2_RECORD)},
           CASE WHEN object_key LIKE '%.gz' THEN 'gzip' WHEN object_key LIKE '%.bz2' THEN 'bzip2'
                WHEN object_key LIKE '%.zst' THEN 'zstd' ELSE 'none' END AS codec
    FROM {USAGE_V2_RECORDS} WHERE reason IS NULL"""

PAYMENTS_OF_FIRST_UPLOADS = f"""
    WITH objects AS (
        SELECT object_key, list(raw_line ORDER BY line_no) AS content
        FROM payment_lines WHERE {VISIBLE_OBJECT_FILTER} GROUP BY object_key),
    second_uploads AS (
        SELECT a.object_key FROM objects a JOIN objects b ON a.content = b.content[:len(a.content)]
        WHERE len(a.content) < len(b.content) OR a.object_key > b.object_key)
    FROM {accepted_rows_sql(PAYMENT_RECORDS, f"{names(PAYMENT_RECORD)}, object_key")}
    ANTI JOIN second_uploads USING (object_key)"""

PAYMENTS_AFTER_DATED_UPSERT = upsert_sql(
    "payments",
    f"(SELECT *, DATE '2024-03-14' AS ds FROM {ACCEPTED_PAYMENTS})",
    version="paid_at",
)

TICKETS_WITH_LINE_SPAN = """
    SELECT *, len(string_split(concat(status, subject, legacy_ref), chr(10)))::int AS line_span
    FROM tickets"""

PAYMENTS_WITH_DEFAULTS = """
    SELECT *, 'legacy' AS origin, false AS settled, NULL::decimal(8,2) AS fee FROM payments"""

ACCOUNTS_WITH_STAGED_ROWS = """
    FROM accounts UNION ALL BY NAME
    SELECT updated_at, tier, account_name, id, 'unassigned' AS sales_area FROM account_snapshots"""

ALL_TICKETS = "SELECT * FROM tickets"
