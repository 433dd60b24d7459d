"""Run schedules and the path templates that select each run's files.

A run is identified by a date or, for sub-daily schedules, a naive ``datetime`` in UTC.
"""

from datetime import date, datetime, timedelta

from quayside.errors import DeclarationError


def daily(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return every(timedelta(days=1), start, end)


def every(interval: timedelta, start: date, end: date) -> list[date]:
    """Return runs spaced ``interval`` apart from ``start`` to ``end``, inclusive."""
    if start + interval <= start:
        raise DeclarationError(
            f"an interval of {interval} does not lead on from {start}"
        )
    return [start + step * interval for step in range((end - start) // interval + 1)]


def render(template: str, run: date) -> str:
    """Render a template with the run's date (``{ds}``, ``{ds:%Y/%m/%d}``) and time (``{ts:%H}``)."""
    try:
        return template.format(
            ds=run.date() if isinstance(run, datetime) else run, ts=run
        )
    except (LookupError, ValueError, AttributeError) as error:
        message = f"the template {template!r} may only name {{ds}} and {{ts}}"
        raise DeclarationError(message) from error


def run_sql(run: date) -> str:
    """Format a run as a SQL literal that is independent of the session time zone."""
    return f"{'TIMESTAMP_NTZ' if isinstance(run, datetime) else 'DATE'} '{run}'"
