"""DuckDB SQL for the expected results of the ``integrity`` jobs."""

from quayside.helpdesk.records_sql import ACCEPTED_PAYMENTS, LATEST_EXTRACT

# Child table, column and parent table of each foreign key.
_FOREIGN_KEYS = [
    ("accounts", "parent_id", "accounts"),
    ("tickets", "account_id", "accounts"),
    ("tickets", "queue_id", "queues"),
    ("payments", "account_id", "accounts"),
    ("payments", "ticket_id", "tickets"),
]

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, id, count(*) AS row_count,
               count(DISTINCT t) AS distinct_rows
        FROM {table} t GROUP BY id HAVING id IS NULL OR count(*) > 1"""
    for table in ("tickets", "accounts", "payments")
)

ORPHANS = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS reftable,
               c.id AS child_id, c.{column} AS missing_value
        FROM {child} c ANTI JOIN {parent} p ON p.id = c.{column} WHERE c.{column} NOTNULL"""
    for child, column, parent in _FOREIGN_KEYS
)

_FK_EDGES = " UNION ".join(
    f"""SELECT '{child}' AS table_name, id, '{parent}' AS parent, {column} AS parent_id,
               NOT EXISTS (FROM {parent} p WHERE p.id = c.{column}) AS broken
        FROM {child} c WHERE id NOTNULL AND {column} NOTNULL"""
    for child, column, parent in _FOREIGN_KEYS
    if parent != "queues"
)
ORPHAN_DISTANCES = f"""
    WITH RECURSIVE links AS ({_FK_EDGES}),
    reached AS (
        SELECT table_name, id, 1 AS distance FROM links WHERE broken
        UNION
        SELECT l.table_name, l.id, distance + 1
        FROM reached r JOIN links l ON l.parent = r.table_name AND l.parent_id = r.id
        WHERE distance <= (SELECT count(*) + 1 FROM accounts))
    SELECT table_name, id, min(distance) AS distance FROM reached GROUP BY ALL"""

LOAD_WAVES = """
    WITH RECURSIVE ids AS (SELECT DISTINCT id FROM accounts WHERE id NOTNULL),
    links AS (
        SELECT DISTINCT id, parent_id FROM accounts
        WHERE parent_id <> id AND parent_id IN (FROM ids)),
    ancestors AS (
        FROM links
        UNION
        SELECT a.id, l.parent_id FROM ancestors a JOIN links l ON l.id = a.parent_id),
    blocked AS (
        SELECT id FROM ancestors
        WHERE parent_id IN (SELECT id FROM ancestors WHERE id = parent_id)),
    depths AS (
        SELECT id, 0 AS depth FROM ids ANTI JOIN blocked USING (id)
        UNION
        SELECT l.id, depth + 1 FROM depths d JOIN links l ON l.parent_id = d.id
        WHERE l.id NOT IN (FROM blocked))
    SELECT id, (SELECT count(*) FROM links WHERE id = ids.id)::int AS parent_count,
           max(depth) AS wave, max(depth) IS NULL AS blocked
    FROM ids LEFT JOIN depths USING (id) GROUP BY id"""

LATEST_ROW_PER_TICKET = """
    SELECT *, count(*) OVER (PARTITION BY id) - 1 AS removed_rows FROM tickets WHERE id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, queue_id DESC NULLS LAST,
                 status DESC NULLS LAST, subject DESC NULLS LAST, charge DESC NULLS LAST,
                 legacy_ref DESC NULLS LAST) = 1"""


def _payment_destinations_sql(account_ids_sql: str) -> str:
    is_valid_fk = f"account_id IS NULL OR account_id IN ({account_ids_sql})"
    return f"SELECT *, if({is_valid_fk}, 'loaded', 'held') AS destination FROM {ACCEPTED_PAYMENTS}"


PAYMENT_DESTINATIONS = _payment_destinations_sql(f"SELECT id FROM {LATEST_EXTRACT}")

PAYMENT_DESTINATIONS_AFTER_RELEASE = _payment_destinations_sql(
    f"SELECT id FROM accounts UNION SELECT id FROM {LATEST_EXTRACT}"
)

HELD_CHANGES = """
    WITH known AS (
        SELECT id AS account_id, min(ds) AS released_on FROM account_snapshots GROUP BY id)
    SELECT change_id, ds, c.id, account_id, released_on, (released_on - ds)::int AS days_held
    FROM ticket_changes c ANTI JOIN accounts a ON a.id = c.account_id
    LEFT JOIN known USING (account_id)
    WHERE account_id NOTNULL AND (released_on IS NULL OR released_on > ds)"""
