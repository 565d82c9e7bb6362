"""Column expressions used across the operators.

Everything here is a native Spark expression, so it stays inside whole-stage codegen.
Time helpers work on the UTC instant itself and do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Leading or trailing white space of any kind (Java regex \s).
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim white space of any kind (tabs and newlines too) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """NULL when the text is NULL, blank after trimming, or 'null' in any letter case.

    Any other value passes through unchanged (not trimmed).
    """
    c = _col(c)
    return F.when(~F.lower(strip_space(c)).isin("", "null"), c)


def id_list(c: Column | str) -> Column:
    """Parse a comma-separated id list such as ``'1, 4,4'`` into ``array<int>``.

    Spaces around ids are ignored, repeats are kept, empty entries are dropped. NULL stays NULL.
    Only native array functions are used, so the expression is compiled with its stage.
    """
    parts = F.array_remove(F.split(F.regexp_replace(_col(c), r"\s+", ""), ","), "")
    return F.array_compact(parts.try_cast("array<int>"))


def utc_instant(day: str | date) -> Column:
    """Literal TIMESTAMP for 00:00 UTC of ``day`` (``'YYYY-MM-DD'``)."""
    d = date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    """First day (DATE) of the UTC calendar month of a TIMESTAMP."""
    return F.trunc(utc_date(ts), "month")


def month_start_instant(ts: Column | str) -> Column:
    """The TIMESTAMP at 00:00 UTC on the first day of the UTC month of ``ts``."""
    return period_start_instant(ts, "month")


def period_start_instant(ts: Column | str, grain: str = "month") -> Column:
    """The TIMESTAMP at 00:00 UTC starting the UTC ``grain`` (month, week or day) of ``ts``.

    Weeks start on Monday.
    """
    day = utc_date(ts)
    if grain == "month":
        start = F.trunc(day, "month")
    elif grain == "week":
        start = F.trunc(day, "week")
    elif grain == "day":
        start = day
    else:
        raise ValueError("grain must be 'month', 'week' or 'day'")
    return F.timestamp_seconds(F.unix_date(start).cast("long") * 86_400)


def exact_ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both inputs are integers; the rounding is done in integer arithmetic, so ties are
    decided on the exact quotient rather than on its binary approximation. NULL when the
    denominator is 0 or either side is NULL.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scale = 10**places
    scaled = F.abs(n) * F.lit(2 * scale) + d
    two_d = d * F.lit(2)
    quotient = ((scaled - F.pmod(scaled, two_d)) / two_d).cast("long")
    return F.when(d != 0, F.signum(n) * quotient / F.lit(float(scale)))


def minute_field(later: Column | str, earlier: Column | str) -> Column:
    """The minutes field (0 to 59) of the interval ``later - earlier``; 75 minutes gives 15."""
    return F.extract(F.lit("MINUTE"), _col(later) - _col(earlier)).cast("int")


def elapsed_minutes(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed time from ``earlier`` to ``later`` in minutes, fractions kept."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later)) / F.lit(60.0)


# Day-first text timestamp: dd/MM/yyyy HH:mm:ss.
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def parse_day_first(c: Column | str) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss`` text as a zoneless TIMESTAMP_NTZ.

    Text of another shape, or naming an impossible date such as 31/02, gives NULL rather
    than failing the job. No time zone is involved.
    """
    c = strip_space(c)
    part = [F.regexp_extract(c, _DAY_FIRST, i).cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = part
    parsed = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))
    return F.when(c.rlike(_DAY_FIRST), parsed)
