"""DuckDB SQL for the expected results of the ``history`` jobs."""

from quayside.helpdesk.declarations import FEED_FORMATS, TICKET_RECORD
from quayside.helpdesk.records_sql import (
    JSON_DOCUMENTS,
    LATEST_EXTRACT,
    VISIBLE_OBJECT_FILTER,
)

_VERSIONED_CHANGES = "(FROM ticket_changes WHERE id NOTNULL AND updated_at NOTNULL)"
_IS_LATEST_VERSION = "row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, ds DESC, change_id DESC) = 1"
_TICKET_COLUMNS = "account_id, queue_id, status, subject, charge, channel"
_ACCOUNT_COLUMNS = "parent_id, account_name, tier, seats::int, updated_at"
_DECLARED_FIELDS = tuple(TICKET_RECORD.names)
_FEEDS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, * FROM {feed}" for feed in FEED_FORMATS
)

VERSION_PERIODS = f"""
    SELECT id, updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to,
           row_number() OVER in_order AS version_no, change_id, {_TICKET_COLUMNS}
    FROM (FROM {_VERSIONED_CHANGES} QUALIFY row_number() OVER (
              PARTITION BY id, updated_at ORDER BY ds DESC, change_id DESC) = 1)
    WINDOW in_order AS (PARTITION BY id ORDER BY updated_at)"""

TICKETS_AFTER_ROLLBACK = f"""
    SELECT id, CASE WHEN b.ds <> '2024-03-06' THEN 'kept' WHEN a.ds NOTNULL THEN 'restored'
                    ELSE 'deleted' END AS action, a.* EXCLUDE (id)
    FROM (FROM {_VERSIONED_CHANGES} QUALIFY {_IS_LATEST_VERSION}) b
    LEFT JOIN (FROM {_VERSIONED_CHANGES} WHERE ds <> '2024-03-06' QUALIFY {_IS_LATEST_VERSION}) a USING (id)"""

VERSION_CONFLICTS = f"""
    SELECT id, updated_at, count(*) AS row_count, count(DISTINCT ({_TICKET_COLUMNS})) AS variants,
           min(ds) AS first_ds, max(ds) AS last_ds,
           updated_at = max(updated_at) OVER (PARTITION BY id) AS is_newest
    FROM {_VERSIONED_CHANGES} GROUP BY id, updated_at QUALIFY variants > 1"""

RUN_LATENESS = """
    WITH newest AS (SELECT id, ds, max(updated_at) AS updated_at FROM ticket_changes GROUP BY ALL),
    judged AS (
        SELECT ds, change_id, nullif(greatest(ds - updated_at::date, 0), 0) AS lag,
               EXISTS (FROM newest e WHERE e.id = c.id AND e.ds < c.ds
                                       AND e.updated_at > c.updated_at) AS overtaken,
               EXISTS (FROM ticket_changes e
                       WHERE e.change_id = c.change_id AND e.ds < c.ds) AS resent
        FROM ticket_changes c),
    days AS (
        SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::date AS ds
        FROM ticket_changes)
    SELECT ds, count(change_id) AS delivered_rows, count(lag) AS late_rows,
           count(*) FILTER (overtaken) AS overtaken_rows, count(*) FILTER (resent) AS resent_rows,
           max(lag)::int AS max_lag_days
    FROM days LEFT JOIN judged USING (ds) GROUP BY ds"""

ACCOUNT_DIFFERENCES = f"""
    WITH stored AS (
        SELECT id, count(*) AS n, list_sort(list(DISTINCT json_array({_ACCOUNT_COLUMNS})::text)) AS content
        FROM accounts WHERE id NOTNULL GROUP BY id),
    source AS (
        SELECT id, count(*) AS n, list_sort(list(DISTINCT json_array({_ACCOUNT_COLUMNS})::text)) AS content
        FROM {LATEST_EXTRACT} WHERE id NOTNULL GROUP BY id)
    SELECT id, CASE WHEN stored.n IS NULL THEN 'missing_in_table'
                    WHEN source.n IS NULL THEN 'gone_from_source' ELSE 'differs' END AS finding,
           coalesce(stored.n, 0) AS table_rows, coalesce(source.n, 0) AS source_rows
    FROM stored FULL JOIN source USING (id) WHERE stored.content IS DISTINCT FROM source.content"""

CHANGES_BETWEEN_EXTRACTS = f"""
    WITH contents AS (
        SELECT ds, id, max(updated_at) AS version,
               list_sort(list(DISTINCT json_array({_ACCOUNT_COLUMNS}, locale)::text)) AS content
        FROM account_snapshots WHERE id NOTNULL GROUP BY ds, id),
    steps AS (
        SELECT ds, lag(ds) OVER (ORDER BY ds) AS previous FROM account_snapshots GROUP BY ds
        QUALIFY previous NOTNULL),
    earlier AS (SELECT s.ds, id, version, content FROM steps s JOIN contents c ON c.ds = previous),
    later AS (FROM contents SEMI JOIN steps USING (ds))
    SELECT ds, id, CASE WHEN earlier.content IS NULL THEN 'insert'
                        WHEN later.content IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           earlier.version AS old_version, later.version AS new_version,
           change_type = 'update' AND NOT coalesce(new_version > old_version, false) AS silent
    FROM earlier FULL JOIN later USING (ds, id)
    WHERE earlier.content IS DISTINCT FROM later.content"""

DUPLICATE_OBJECTS = f"""
    SELECT feed, object_key, min(object_key) OVER (PARTITION BY feed, content) AS original_key,
           len(content) AS line_count
    FROM (SELECT feed, object_key, list(raw_line ORDER BY line_no) AS content
          FROM ({_FEEDS}) WHERE {VISIBLE_OBJECT_FILTER} GROUP BY feed, object_key)
    QUALIFY object_key <> original_key"""

UNDECLARED_FIELDS = f"""
    SELECT field_name, count(*) AS records,
           count(*) FILTER (json_type(doc, '/' || field_name) <> 'NULL') AS filled_records,
           count(DISTINCT object_key) AS objects, min(object_key) AS first_object,
           if(lower(field_name) IN {_DECLARED_FIELDS}, lower(field_name), NULL) AS near_column
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM {JSON_DOCUMENTS})
    WHERE field_name NOT IN {_DECLARED_FIELDS} GROUP BY field_name"""
