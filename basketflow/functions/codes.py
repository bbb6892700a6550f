"""Expressions for behaviour codes, event times and ratios."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketflow.schema import ACTION_CODES, UNKNOWN

_EPOCH_NTZ = "1970-01-01 00:00:00"


def behavior_code(col: Column | str, mapping: Mapping[str, int] = ACTION_CODES) -> Column:
    """Maps behaviour names to codes by exact text; anything else, NULL included, is 0."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for name, code in mapping.items():
        expr = (F.when(c == F.lit(name), F.lit(code)) if expr is None
                else expr.when(c == F.lit(name), F.lit(code)))
    return expr.otherwise(F.lit(UNKNOWN)).cast("int")


def _local_wall_clock(epoch_s: Column, tz: str) -> Column:
    """Epoch seconds as a wall-clock TIMESTAMP_NTZ in ``tz``, independent of the session zone."""
    utc = F.timestamp_add("SECOND", epoch_s, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_date(epoch_s: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of epoch seconds in time zone ``tz``; NULL stays NULL."""
    e = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        # Pure integer arithmetic: no timestamp conversion in the hot path.
        return F.date_from_unix_date(F.floor(e / F.lit(86400)).cast("int"))
    return F.to_date(_local_wall_clock(e, tz))


def epoch_hour(epoch_s: Column | str, tz: str = "UTC") -> Column:
    """Hour of day (0-23) of epoch seconds in time zone ``tz``; NULL stays NULL."""
    e = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return F.floor(F.pmod(e, F.lit(86400)) / F.lit(3600)).cast("int")
    return F.hour(_local_wall_clock(e, tz)).cast("int")


def hour_text_parts(time_col: Column | str, strip: str = "whitespace") -> tuple[Column, Column, Column]:
    """Parses 'yyyy-MM-dd HH' text into (date, hour, epoch_s), read as UTC.

    The text is valid when, stripped of surrounding white space (or of spaces only when
    ``strip='spaces'``), it has a four-digit year, two-digit month, day and hour 00-23 on a
    real calendar date. Invalid or NULL text gives NULL in all three.
    """
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    pattern = r"^\s+|\s+\z" if strip == "whitespace" else r"^ +| +\z"
    t = F.regexp_replace(c, pattern, "")
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}\z")
    hour_val = F.substring(t, 12, 2).cast("int")
    valid_hour = shaped & (hour_val <= F.lit(23))
    date = F.when(valid_hour, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    hour = F.when(date.isNotNull(), hour_val)
    epoch_s = F.unix_date(date).cast("long") * F.lit(86400) + hour.cast("long") * F.lit(3600)
    return date, hour, epoch_s


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Double ratio that is NULL when either side is NULL or the divisor is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))
