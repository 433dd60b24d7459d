"""DuckDB reference queries for the jobs in ``statistics``, with exact values for any estimates."""

from quayside.helpdesk.declarations import CHANGES, TICKETS
from quayside.plans.types import Field


def _column_profile_sql(field: Field) -> str:
    name, text_template = field.name, "{}::text"
    if field.declared == "timestamp":
        text_template = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
    max_bytes_expr = f"max(strlen({name}))" if field.declared == "text" else "NULL"
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               {text_template.format(f"min({name})")} AS min_value,
               {text_template.format(f"max({name})")} AS max_value, {max_bytes_expr}::int AS max_bytes"""


TICKET_STATISTICS = " UNION ALL ".join(
    f"{_column_profile_sql(field)} FROM tickets" for field in TICKETS
)

CHANGE_STATISTICS = " UNION ALL ".join(
    f"{_column_profile_sql(f)} FROM ticket_changes" for f in CHANGES
)

FREQUENT_KEYS = """
    SELECT column_name, key_value, count(*) AS rows_estimate,
           (SELECT count(*) FROM ticket_changes) AS table_rows
    FROM ticket_changes UNPIVOT (key_value FOR column_name IN (id, account_id, queue_id))
    GROUP BY column_name, key_value
    HAVING 100 * count(*) >= (SELECT count(*) FROM ticket_changes)"""

EXACT_RUNNING_TOTALS = """
    SELECT ds, count(*) AS run_rows, (sum(count(*)) OVER (ORDER BY ds))::bigint AS total_rows,
           count(DISTINCT id) AS run_ids,
           (SELECT count(DISTINCT id) FROM ticket_changes WHERE ds <= c.ds) AS total_ids
    FROM ticket_changes c GROUP BY ds"""

EXACT_OVERLAP = """
    SELECT ds, count(*) AS batch_rows, count(DISTINCT id) AS batch_ids,
           (SELECT count(DISTINCT id) FROM tickets) AS table_ids,
           count(DISTINCT id) FILTER (id IN (SELECT id FROM tickets)) AS shared_ids
    FROM ticket_changes GROUP BY ds"""

SCORED_HOURS = """
    WITH volumes AS (
        SELECT hour_start, hour(hour_start) AS hour_of_day, isodow(hour_start) > 5 AS weekend,
               count(DISTINCT change_id) AS actual
        FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-15', INTERVAL 1 HOUR) h(hour_start)
        LEFT JOIN ticket_changes ON date_trunc('hour', updated_at) = hour_start
        GROUP BY hour_start),
    training AS (FROM volumes WHERE hour_start < '2024-03-08'),
    scored AS (
        SELECT hour_start, actual, coalesce(
                   (SELECT avg(actual) FROM training WHERE hour_of_day = v.hour_of_day)
                   * (SELECT avg(actual) FROM training WHERE weekend = v.weekend)
                   / (SELECT nullif(avg(actual), 0) FROM training), 0) AS expected
        FROM volumes v WHERE hour_start >= '2024-03-08')
    SELECT *, abs(actual - expected) > expected / 2 + 3 * sqrt(expected) AS abnormal FROM scored"""
