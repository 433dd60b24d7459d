"""Date and timestamp parsing, independent of the session time zone and the current date."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats recognised by default. Spark's casts also accept a year or a time on its own, so a regex
# checks the format first and the cast only validates the date and time values.
_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
ISO_DATE = rf"\A{_DATE}\z"
ISO_IN_UTC = rf"\A{_DATE}(?:{_TIME}Z?)?\z"
ISO_WITH_OFFSET = rf"\A{_DATE}{_TIME}[+-]\d\d:\d\d\z"
MONTH_FIRST = rf"\A(\d\d)/(\d\d)/({_YEAR}) (\d\d:\d\d:\d\d)\z"
COMPACT = rf"\A({_YEAR})(\d\d)(\d\d) (\d\d)(\d\d)(\d\d)\z"

# Unix epoch formats, mapped to microseconds per unit.
EPOCH_UNITS = {"epoch_seconds": 1_000_000, "epoch_millis": 1_000, "epoch_micros": 1}

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch.

    ``timestamp_diff`` would apply the session time zone and shift times that fall in a DST gap.
    """
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch(epoch_time: Column, unit: str = "epoch_micros") -> Column:
    """Convert an epoch time to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999."""
    unit_micros = EPOCH_UNITS[unit]
    in_range = epoch_time.between(
        MIN_EPOCH_MICROS // unit_micros, MAX_EPOCH_MICROS // unit_micros
    )
    return F.when(
        in_range,
        F.timestamp_add("MICROSECOND", epoch_time * unit_micros, F.expr(_EPOCH)),
    )


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as a UTC ``timestamp_ntz``, returning null if it is invalid.

    ``formats`` are tried first, in order. Each is a key of ``EPOCH_UNITS`` or a Spark datetime
    pattern. The fallbacks are ISO dates and times, ``MM/dd/yyyy HH:mm:ss`` and ``yyyyMMdd HHmmss``.
    """
    text = F.trim(text)
    utc_text = (
        F.when(text.rlike(ISO_IN_UTC), text)
        .when(
            text.rlike(MONTH_FIRST), F.regexp_replace(text, MONTH_FIRST, "$3-$1-$2 $4")
        )
        .when(text.rlike(COMPACT), F.regexp_replace(text, COMPACT, "$1-$2-$3 $4:$5:$6"))
    )
    return F.coalesce(
        *(_parse_by_format(text, time_format) for time_format in formats),
        utc_text.try_cast("timestamp_ntz"),
        F.when(
            text.rlike(ISO_WITH_OFFSET),
            from_epoch(F.unix_micros(text.try_cast("timestamp"))),
        ),
    )


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as a date using ``formats``, then ``yyyy-MM-dd``. Return null if invalid."""
    text = F.trim(text)
    candidates = (
        _parse_by_format(text, date_format).cast("date") for date_format in formats
    )
    return F.coalesce(*candidates, F.when(text.rlike(ISO_DATE), text.try_cast("date")))


def parse_by_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse ``text`` like ``parse_timestamp``, but without the fallback formats."""
    return F.coalesce(
        *(_parse_by_format(F.trim(text), time_format) for time_format in formats)
    )


def _parse_by_format(text: Column, time_format: str) -> Column:
    if time_format in EPOCH_UNITS:
        epoch_time = F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))
        return from_epoch(epoch_time, time_format)
    pattern_letters = "".join(time_format.split("'")[::2])
    if not set(pattern_letters) & set("VzOXxZ"):
        text = F.concat(text, F.lit(" Z"))
        time_format = f"{time_format} X"
    return from_epoch(F.unix_micros(F.try_to_timestamp(text, F.lit(time_format))))
