"""DuckDB reference queries for the jobs in ``scans``."""

from quayside.helpdesk.declarations import CONTACT_RECORD
from quayside.helpdesk.records_sql import (
    PAYMENT_RECORDS,
    TICKET_RECORDS,
    VISIBLE_OBJECT_FILTER,
    accepted_rows_sql,
    contact_records_sql,
    truncate_bytes_sql,
    validation_error_sql,
    json_records_sql,
    names,
    payment_records_sql,
    try_cast_sql,
)
from quayside.helpdesk.scans import SERVICE_PATHS, SERVICE_RECORD, WIDE_PAYMENT_RECORD

_REJECTS = "SELECT object_key, line_no, reason, column_name, raw_line FROM {} WHERE reason NOTNULL"

OBJECTS_UNDER_PREFIXES = f"""
    SELECT object_key, count(*) AS line_count,
           count(*) FILTER (line_no > headers AND trim(raw_line, ' ') <> '') AS records,
           sum(strlen(raw_line) + 1)::bigint AS text_bytes
    FROM (SELECT *, 0 AS headers FROM ticket_lines WHERE object_key ^@ 'tickets/2024-03-0'
          UNION ALL SELECT *, 1 FROM payment_lines WHERE object_key ^@ 'payments/2024-03-1'
          UNION ALL SELECT *, 0 FROM usage_lines WHERE object_key ^@ 'usage/v1')
    WHERE {VISIBLE_OBJECT_FILTER} GROUP BY object_key"""

CHANGES_OF_FOUR_RUNS = (
    "SELECT * FROM ticket_changes WHERE ds BETWEEN '2024-03-08' AND '2024-03-11'"
)

ACCOUNTS_AND_EXTRACTS = """
    SELECT updated_at, id, seats::bigint AS seats, account_name, locale, sales_area, ds
    FROM (FROM accounts UNION ALL BY NAME FROM account_snapshots)"""

SERVICE_DETAILS = f"""
    FROM {accepted_rows_sql(json_records_sql(SERVICE_RECORD, paths=SERVICE_PATHS), names(SERVICE_RECORD))}"""

TICKET_REJECTS = _REJECTS.format(TICKET_RECORDS)

PAYMENT_REJECTS = _REJECTS.format(PAYMENT_RECORDS)

RECOVERED_PAYMENTS = f"""
    SELECT object_key, line_no, {names(WIDE_PAYMENT_RECORD)}
    FROM {payment_records_sql(WIDE_PAYMENT_RECORD)}
    SEMI JOIN ({PAYMENT_REJECTS}) USING (object_key, line_no) WHERE reason IS NULL"""

TYPED_CONTACTS = f"""
    FROM {accepted_rows_sql(contact_records_sql(CONTACT_RECORD, True), f"row_id, {names(CONTACT_RECORD)}")}"""

_VALIDATION_RESULTS = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, row_id, {validation_error_sql(field)} AS fault,
               {field.name} IS NULL AS is_null FROM contacts"""
    for field in CONTACT_RECORD
)
CONTACT_ERROR_COUNTS = f"""
    WITH contacts AS {contact_records_sql(CONTACT_RECORD, False)}
    SELECT column_name, count(*) FILTER (fault IS NULL AND NOT is_null) AS valid_rows,
           count(*) FILTER (fault IS NULL AND is_null) AS null_rows,
           count(*) FILTER (fault = 'missing') AS missing_rows,
           count(*) FILTER (fault = 'invalid') AS invalid_rows,
           count(*) FILTER (fault = 'too_long') AS too_long_rows,
           min(row_id) FILTER (fault NOTNULL) AS first_bad_row
    FROM ({_VALIDATION_RESULTS}) GROUP BY column_name"""

PROPOSED_CONTACT_TYPES = f"""
    WITH profiles AS (
        SELECT column_name, count(*) FILTER (trim(text, ' ') <> '') AS filled_rows,
               max(strlen(text)) AS width,
               CASE WHEN bool_and(whole BETWEEN -32768 AND 32767) THEN 'int2'
                    WHEN bool_and(whole BETWEEN -2147483648 AND 2147483647) THEN 'int4'
                    ELSE 'int8' END AS narrowest,
               [count(whole), count({try_cast_sql("text", "double")}), count({try_cast_sql("text", "boolean")}),
                count({try_cast_sql("text", "date")}), count({try_cast_sql("text", "timestamp_ntz")})] AS valid
        FROM (SELECT *, {try_cast_sql("text", "bigint")} AS whole FROM contact_extracts
              UNPIVOT INCLUDE NULLS (text FOR column_name IN ({names(CONTACT_RECORD)})))
        GROUP BY column_name),
    chosen AS (
        SELECT *, list_position([100 * n >= 95 * filled_rows FOR n IN valid], true) AS choice
        FROM profiles)
    SELECT column_name, filled_rows,
           CASE WHEN filled_rows = 0 THEN 'text' WHEN choice IS NULL THEN 'varchar(' || width || ')'
                ELSE [narrowest, 'float8', 'bool', 'date', 'timestamp'][choice]
                END AS proposed_type,
           coalesce(filled_rows - valid[choice], 0) AS misfit_rows
    FROM chosen"""

NORMALIZED_TIMES = f"""
    WITH parsed AS (
        SELECT row_id, updated_at AS updated_text, seen_ms,
               {try_cast_sql("updated_at", "timestamp_ntz")} AS updated,
               {try_cast_sql("seen_ms", "bigint")} AS millis,
               millis BETWEEN -62135596800000 AND 253402300799999 AS in_range,
               epoch_ms(if(in_range, millis, NULL)) AS seen
        FROM contact_extracts)
    SELECT row_id, updated AS updated_at,
           CASE WHEN updated NOTNULL THEN 'ok' WHEN trim(updated_text, ' ') <> '' THEN 'invalid'
                ELSE 'null' END AS updated_state,
           seen AS seen_at,
           CASE WHEN seen NOTNULL THEN 'ok' WHEN trim(seen_ms, ' ') <> '' THEN 'invalid'
                ELSE 'null' END AS seen_state
    FROM parsed"""

TRUNCATED_STRINGS = f"""
    SELECT row_id, cut_name AS full_name, cut_note AS note,
           coalesce(strlen(c.full_name) - strlen(cut_name), 0)::int AS name_bytes_cut,
           coalesce(strlen(c.note) - strlen(cut_note), 0)::int AS note_bytes_cut
    FROM (SELECT *, {truncate_bytes_sql("full_name", 24)} AS cut_name, {truncate_bytes_sql("note", 256)} AS cut_note
          FROM contact_extracts) c"""
