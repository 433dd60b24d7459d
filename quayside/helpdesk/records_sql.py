"""DuckDB SQL for record parsing, validation and upserts, shared by the other ``_sql`` modules.

These reference implementations follow the rules directly, favor simplicity over scalability, and
share no logic with the Spark code. Each feed's query returns one row per record, with its typed
values and its first validation error.
"""

from collections.abc import Callable

from quayside import Schema
from quayside.helpdesk.declarations import (
    PAYMENT_RECORD,
    TICKET_RECORD,
    USAGE_V1_RECORD,
    USAGE_V2_RECORD,
)
from quayside.plans.types import Field

VISIBLE_OBJECT_FILTER = "NOT regexp_matches(object_key, '(^|/)[_.][^/]*$')"
LATEST_EXTRACT = (
    "(FROM account_snapshots WHERE ds = (SELECT max(ds) FROM account_snapshots))"
)

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DAY = r"\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3]):\d\d:\d\d"
_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'


def names(schema: Schema) -> str:
    return ", ".join(schema.names)


def truncate_bytes_sql(text: str, max_bytes: int) -> str:
    """Build SQL for the longest prefix of ``text`` that fits in ``max_bytes`` bytes."""
    lengths = f"[n FOR n IN range({max_bytes + 1}) IF strlen(substr({text}, 1, n)) <= {max_bytes}]"
    return f"if(strlen({text}) > {max_bytes}, substr({text}, 1, list_max({lengths})), {text})"


def try_cast_sql(text: str, type_sql: str) -> str:
    """Build SQL that casts ``text`` to the Spark type ``type_sql``, yielding null on failure."""
    trimmed = f"trim({text}, ' ')"

    def when_matches(pattern: str, value: str) -> str:
        return f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN {value}"

    match type_sql:
        case "string":
            return text
        case "boolean":
            cases = when_matches("(?i)true|t|yes|y|1", "true"), when_matches(
                "(?i)false|f|no|n|0", "false"
            )
        case "date":
            cases = [when_matches(_DAY, f"try_cast({trimmed} AS date)")]
        case "timestamp_ntz":
            local_pattern = rf"{_DAY}[ T]{_TIME}(\.\d{{1,6}})?"
            minutes = f"try_cast({trimmed}[-5:-4] AS int) * 60 + try_cast({trimmed}[-2:] AS int)"
            offset = f"to_minutes(if({trimmed}[-6] = '-', -1, 1) * ({minutes}))"
            cases = [
                when_matches(
                    f"{_DAY}|{local_pattern}Z?",
                    f"try_cast(rtrim({trimmed}, 'Z') AS timestamp)",
                ),
                when_matches(
                    rf"{local_pattern}[+-]((0\d|1[0-7]):[0-5]\d|18:00)",
                    f"try_cast({trimmed}[:-7] AS timestamp) - {offset}",
                ),
                when_matches(
                    rf"\d\d/\d\d/\d{{4}} {_TIME}",
                    f"try_strptime({trimmed}, '%m/%d/%Y %H:%M:%S')",
                ),
                when_matches(
                    r"\d{8} \d{6}", f"try_strptime({trimmed}, '%Y%m%d %H%M%S')"
                ),
            ]
        case "double":
            number = f"try_cast({trimmed} AS double)"
            cases = [when_matches(_NUMBER, f"if(isfinite({number}), {number}, NULL)")]
        case _:
            number_pattern = _NUMBER if type_sql.startswith("decimal") else r"[+-]?\d+"
            cases = [when_matches(number_pattern, f"try_cast({trimmed} AS {type_sql})")]
    return f"CASE {' '.join(cases)} END"


def validation_error_sql(field: Field, truncate: bool = False) -> str:
    """Build SQL for a field's validation error from its raw ``_text`` column and typed value."""
    name, text_col = field.name, f"{field.name}_text"
    cases = [f"WHEN {name} IS NULL AND trim({text_col}, ' ') <> '' THEN 'invalid'"]
    if field.width and not truncate:
        cases.append(f"WHEN strlen({text_col}) > {field.width} THEN 'too_long'")
    if field.required:
        cases.append(f"WHEN {name} IS NULL THEN 'missing'")
    return f"CASE {' '.join(cases)} END"


def validate_records_sql(
    source: str,
    schema: Schema,
    extract_field_sql: Callable[[int, Field], str],
    truncate: bool,
    carried: str = "object_key, line_no, raw_line, malformed",
) -> str:
    def cast_field_sql(field: Field) -> str:
        text_col = f"{field.name}_text"
        return (
            truncate_bytes_sql(text_col, field.width)
            if truncate and field.width
            else try_cast_sql(text_col, field.type_sql)
        )

    text_exprs = ", ".join(
        f"{extract_field_sql(i, field)} AS {field.name}_text"
        for i, field in enumerate(schema)
    )
    value_exprs = ", ".join(
        f"{cast_field_sql(field)} AS {field.name}" for field in schema
    )
    error_exprs = [validation_error_sql(field, truncate) for field in schema]
    error_column_cases = " ".join(
        f"WHEN {error_expr} IS NOT NULL THEN '{name}'"
        for error_expr, name in zip(error_exprs, schema.names, strict=True)
    )
    return f"""(
        SELECT *, if(malformed, 'malformed', coalesce({", ".join(error_exprs)})) AS reason,
               CASE WHEN malformed THEN NULL {error_column_cases} END AS column_name
        FROM (SELECT *, {value_exprs} FROM (SELECT {carried}, {text_exprs} FROM {source})))"""


JSON_DOCUMENTS = f"""(
    SELECT *, doc IS NULL AS malformed
    FROM (SELECT *, if(json_valid(raw_line) AND trim(raw_line) LIKE '{{%', raw_line, NULL) AS doc
          FROM ticket_lines WHERE {VISIBLE_OBJECT_FILTER} AND trim(raw_line, ' ') <> ''))"""


def json_records_sql(
    schema: Schema, truncate: bool = True, paths: dict | None = None
) -> str:
    def extract_field_sql(_: int, field: Field) -> str:
        return f"json_extract_string(doc, '$.{paths[field.name] if paths else field.name}')"

    return validate_records_sql(JSON_DOCUMENTS, schema, extract_field_sql, truncate)


def payment_records_sql(schema: Schema) -> str:
    line_pattern = f"{_CSV_FIELD}(,{_CSV_FIELD}){{{len(schema) - 1}}}"
    source = f"""(
        SELECT *, NOT regexp_full_match(raw_line, '{line_pattern}') AS malformed,
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(raw_line || ',', '({_CSV_FIELD}),', 1)] AS fields
        FROM payment_lines WHERE {VISIBLE_OBJECT_FILTER} AND line_no > 1 AND trim(raw_line, ' ') <> '')"""
    return validate_records_sql(source, schema, _delimited_field_sql, truncate=False)


def usage_records_sql(schema: Schema, prefix: str) -> str:
    source = f"""(
        SELECT *, string_split(raw_line, '|') AS fields, len(fields) <> {len(schema)} AS malformed
        FROM usage_lines
        WHERE {VISIBLE_OBJECT_FILTER} AND starts_with(object_key, '{prefix}') AND trim(raw_line, ' ') <> '')"""
    return validate_records_sql(source, schema, _delimited_field_sql, truncate=False)


def contact_records_sql(schema: Schema, truncate: bool) -> str:
    passthrough_cols = "row_id, ds, false AS malformed"
    return validate_records_sql(
        "contact_extracts",
        schema,
        lambda _, field: field.name,
        truncate,
        passthrough_cols,
    )


def accepted_rows_sql(records: str, columns: str, condition: str = "true") -> str:
    return f"(SELECT {columns} FROM {records} WHERE reason IS NULL AND {condition})"


def upsert_sql(
    table: str, *batches: str, key: str = "id", version: str = "updated_at"
) -> str:
    """Build SQL that upserts ``batches`` into ``table`` in order, with two anti joins per batch."""
    ctes = [f"table_0 AS MATERIALIZED (FROM {table})"]
    for n, batch in enumerate(batches, 1):
        ctes.append(f"""
            batch_{n} AS MATERIALIZED (FROM {batch}),
            kept_{n} AS MATERIALIZED (
                FROM table_{n - 1} t ANTI JOIN batch_{n} b
                ON b.{key} = t.{key} AND b.{version} >= t.{version}),
            table_{n} AS MATERIALIZED (
                FROM kept_{n} UNION ALL BY NAME
                FROM batch_{n} b ANTI JOIN kept_{n} t
                ON t.{key} = b.{key} AND t.{version} >= b.{version})
        """)
    return f"WITH {', '.join(ctes)} FROM table_{len(batches)}"


def _case_insensitive_field_sql(_: int, field: Field) -> str:
    last_key = f"[k FOR k IN json_keys(doc) IF lower(k) = '{field.name}'][-1]"
    return f"json_extract_string(doc, '/' || {last_key})"


def _delimited_field_sql(index: int, _: Field) -> str:
    return rf"nullif(nullif(fields[{index + 1}], ''), '\N')"


TICKET_RECORDS = json_records_sql(TICKET_RECORD)
TICKET_RECORDS_CASE_INSENSITIVE = validate_records_sql(
    JSON_DOCUMENTS, TICKET_RECORD, _case_insensitive_field_sql, True
)
PAYMENT_RECORDS = payment_records_sql(PAYMENT_RECORD)
USAGE_V1_RECORDS = usage_records_sql(USAGE_V1_RECORD, "usage/v1/")
USAGE_V2_RECORDS = usage_records_sql(USAGE_V2_RECORD, "usage/v2/")
ACCEPTED_TICKETS = accepted_rows_sql(TICKET_RECORDS, names(TICKET_RECORD))
ACCEPTED_PAYMENTS = accepted_rows_sql(PAYMENT_RECORDS, names(PAYMENT_RECORD))
