"""DuckDB reference queries for the final tables produced by the jobs in ``streams``."""

from quayside.helpdesk.declarations import PAYMENT_RECORD, TICKET_RECORD
from quayside.helpdesk.records_sql import (
    PAYMENT_RECORDS,
    TICKET_RECORDS,
    accepted_rows_sql,
    names,
    upsert_sql,
)

PAYMENTS_WITH_OBJECT_KEY = f"""
    FROM {accepted_rows_sql(PAYMENT_RECORDS, f"{names(PAYMENT_RECORD)}, object_key")}"""

LATEST_CHANGE_PER_TICKET = """
    FROM ticket_changes WHERE id NOTNULL AND updated_at NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC, ds DESC, change_id DESC) = 1"""

TICKETS_AFTER_STREAM_JSON_UPSERT = upsert_sql(
    "tickets",
    f"""(SELECT {names(TICKET_RECORD)} FROM {TICKET_RECORDS}
         WHERE reason IS NULL AND id NOTNULL AND updated_at NOTNULL
         QUALIFY row_number() OVER (
             PARTITION BY id ORDER BY updated_at DESC, object_key DESC, line_no DESC) = 1)""",
)

CHANGES_WITH_LATE_CHANNEL = """
    SELECT * REPLACE (if(ds > '2024-03-07', channel, NULL) AS channel) FROM ticket_changes"""

CHANGE_DESTINATIONS = """
    SELECT *, if(no_account OR no_queue, 'held', 'loaded') AS destination
    FROM (SELECT *,
                 account_id NOTNULL
                     AND NOT EXISTS (FROM accounts WHERE id = account_id) AS no_account,
                 queue_id NOTNULL AND NOT EXISTS (FROM queues WHERE id = queue_id) AS no_queue
          FROM ticket_changes)"""

LATEST_ACCOUNT_EXTRACT = "FROM account_snapshots QUALIFY ds = max(ds) OVER ()"

FIRST_DELIVERIES = """
    SELECT *, count(*) OVER (PARTITION BY change_id) AS deliveries FROM ticket_changes
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ds) = 1"""

FOLDER_METRICS = f"""
    SELECT regexp_extract(object_key, '^(.*)/', 1) AS folder, count(*) AS records,
           count(*) FILTER (reason = 'malformed') AS malformed_rows,
           count(*) FILTER (reason <> 'malformed') AS invalid_rows,
           count(*) FILTER (reason IS NULL) AS accepted_rows,
           count(*) FILTER (reason IS NULL AND (id IS NULL OR updated_at IS NULL))
               AS unmatchable_rows,
           min(updated_at) FILTER (reason IS NULL) AS min_version,
           max(updated_at) FILTER (reason IS NULL) AS max_version
    FROM {TICKET_RECORDS} GROUP BY folder"""
