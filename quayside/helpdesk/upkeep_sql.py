"""DuckDB reference query for the job in ``upkeep``, excluding file sizes."""

LOADS_AFTER_CLEANUPS = """
    WITH loads AS (
        SELECT ds, lead(ds) OVER (ORDER BY ds) AS replaced_on, max(ds) OVER () AS newest,
               count(*) AS loaded_rows
        FROM account_snapshots GROUP BY ds)
    SELECT newest + later AS cleanup_on, ds, replaced_on,
           CASE WHEN replaced_on IS NULL THEN 'current'
                WHEN cleanup_on - replaced_on > 7 THEN 'freed' ELSE 'retained' END AS state,
           loaded_rows, if(state = 'freed', 0, loaded_rows) AS stored_rows
    FROM loads, (VALUES (0), (30)) cleanups(later)"""
