"""DuckDB reference queries for the expected results of the jobs in ``upserts``."""

from quayside import Schema
from quayside.helpdesk.records_sql import (
    LATEST_EXTRACT,
    accepted_rows_sql,
    contact_records_sql,
    upsert_sql,
)

_CHANGES = "SELECT * EXCLUDE (change_id, ds) FROM ticket_changes"
_ORDER_BY_LATEST = "ORDER BY updated_at DESC NULLS LAST, ds DESC, change_id DESC"
_CONTACTS = contact_records_sql(
    Schema.of(email="text", revision="int4", full_name="text"), False
)

TICKETS_AFTER_UPSERT = upsert_sql("tickets", f"({_CHANGES})")

TICKETS_AFTER_REPLAY = upsert_sql(
    "tickets",
    *(f"(SELECT *, {attempt} AS attempt FROM ({_CHANGES}))" for attempt in (1, 2)),
)

TICKETS_AFTER_LATEST_CHANGES = upsert_sql(
    "tickets",
    f"""(SELECT * EXCLUDE (change_id, ds), change_id FROM ticket_changes
         QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id {_ORDER_BY_LATEST}) = 1)""",
)

CONTACTS_BY_EMAIL = upsert_sql(
    *(
        accepted_rows_sql(_CONTACTS, "row_id, email, revision, full_name", week_filter)
        for week_filter in ("ds <= '2024-03-07'", "ds > '2024-03-07'")
    ),
    key="email",
    version="revision",
)

ACCOUNTS_AFTER_UPSERT = upsert_sql(
    "accounts",
    f"(SELECT id, parent_id, account_name, tier, updated_at FROM {LATEST_EXTRACT})",
)

TICKETS_AFTER_CONCURRENT_UPSERTS = f"""
    WITH offered AS (
        FROM ticket_changes QUALIFY id IS NULL OR row_number() OVER (
            PARTITION BY id, least((isodow(ds) - 1) // 2, 2) {_ORDER_BY_LATEST}) = 1),
    winners AS (
        FROM offered QUALIFY id IS NULL OR updated_at IS NULL
            OR row_number() OVER (PARTITION BY id {_ORDER_BY_LATEST}) = 1)
    FROM ({upsert_sql("tickets", "winners")})"""

SUPERSEDED_TICKETS = """
    SELECT t.*, (SELECT max(updated_at) FROM ticket_changes WHERE id = t.id) AS batch_version
    FROM tickets t SEMI JOIN ticket_changes c ON c.id = t.id AND c.updated_at >= t.updated_at"""

STALE_CHANGES = """
    WITH kept AS (
        FROM tickets t ANTI JOIN ticket_changes c ON c.id = t.id AND c.updated_at >= t.updated_at)
    SELECT c.*, (SELECT max(updated_at) FROM tickets WHERE id = c.id) AS table_version
    FROM ticket_changes c SEMI JOIN kept t ON t.id = c.id AND t.updated_at >= c.updated_at"""

UPSERT_PREVIEW = """
    WITH held AS (SELECT id, max(updated_at) AS held FROM tickets GROUP BY id),
    offered AS (SELECT ds, id, max(updated_at) AS offered FROM ticket_changes GROUP BY ds, id),
    kinds AS (
        SELECT ds, CASE WHEN id IS NULL OR updated_at IS NULL THEN 'unmatchable'
                        WHEN held IS NULL THEN 'new'
                        WHEN held > offered THEN 'stale' ELSE 'replacing' END AS kind
        FROM ticket_changes LEFT JOIN held USING (id) LEFT JOIN offered USING (ds, id)),
    counts AS (
        SELECT ds, count(*) AS batch_rows,
               count(*) FILTER (kind = 'unmatchable') AS unmatchable_rows,
               count(*) FILTER (kind = 'new') AS new_rows,
               count(*) FILTER (kind = 'stale') AS stale_rows,
               count(*) FILTER (kind = 'replacing') AS replacing_rows,
               (SELECT count(*) FROM tickets JOIN offered o USING (id)
                WHERE o.ds = kinds.ds AND offered >= updated_at) AS removed_rows
        FROM kinds GROUP BY ds)
    SELECT *, (SELECT count(*) FROM tickets) - removed_rows + batch_rows - stale_rows AS rows_after
    FROM counts"""
