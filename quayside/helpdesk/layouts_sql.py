"""DuckDB SQL for the expected results of the ``layouts`` jobs, excluding physical file placement."""

ACCOUNT_ACTIVITY = """
    SELECT a.id, account_name, coalesce(change_rows, 0) AS change_rows,
           coalesce(ticket_count, 0) AS ticket_count, last_update
    FROM accounts a LEFT JOIN (
        SELECT account_id, count(*) AS change_rows, count(DISTINCT id) AS ticket_count,
               max(updated_at) AS last_update
        FROM ticket_changes GROUP BY account_id) ON account_id = a.id"""

QUEUE_TOTALS_OF_ONE_DAY = """
    SELECT queue_id, count(*) AS change_rows, count(DISTINCT id) AS ticket_count,
           sum(charge)::decimal(22,2) AS charge_total
    FROM ticket_changes WHERE updated_at >= '2024-03-05' AND updated_at < '2024-03-06'
    GROUP BY queue_id"""

PAYMENTS_WITH_Z_VALUE = """
    WITH numbered AS (
        SELECT *, account_id::hugeint AS a, epoch_us(paid_at)::hugeint AS t FROM payments),
    binned AS (
        SELECT * REPLACE (
            coalesce(1023 * (a - min(a) OVER ())
                     // nullif(max(a) OVER () - min(a) OVER (), 0), 0) AS a,
            coalesce(1023 * (t - min(t) OVER ())
                     // nullif(max(t) OVER () - min(t) OVER (), 0), 0) AS t)
        FROM numbered)
    SELECT * EXCLUDE (a, t),
           list_sum([(2 * ((a >> i) & 1) + ((t >> i) & 1)) << (2 * i) FOR i IN range(10)])::bigint
               AS z_value
    FROM binned"""

KEY_SKEW = """
    WITH counts AS (
        SELECT column_name, value, count(*) AS n
        FROM ticket_changes
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (change_id, id, account_id, queue_id))
        GROUP BY ALL)
    SELECT column_name, count(value) AS distinct_values,
           coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
           first(value ORDER BY n DESC, value) FILTER (value NOTNULL) AS top_value,
           coalesce(max(n) FILTER (value NOTNULL), 0) AS top_rows,
           greatest(32 * max(n) / sum(n), 1)::double AS least_skew
    FROM counts GROUP BY column_name"""
