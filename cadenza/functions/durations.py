"""Song lengths: text in mixed forms and milliseconds, as whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS = r"^[0-9]+$"
_MIN_SEC = r"^([0-9]+):([0-5][0-9])$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def duration_seconds(col) -> Column:
    """Seconds from '200' or 'M:SS' text ('75:00' is 4500); anything else is NULL.

    The text is trimmed first. Minutes may have any number of digits; the
    seconds part must be two digits below 60. Blank text, signs, decimals,
    hours ('1:02:05') and one-digit seconds ('3:7') give NULL.
    """
    t = F.trim(_c(col).cast("string"))
    secs = t.try_cast("int")
    minutes = F.regexp_extract(t, _MIN_SEC, 1).try_cast("bigint")
    rest = F.regexp_extract(t, _MIN_SEC, 2).try_cast("bigint")
    mss = F.try_add(F.try_multiply(minutes, F.lit(60)), rest).try_cast("int")
    return F.when(t.rlike(_SECONDS), secs).when(t.rlike(_MIN_SEC), mss)


def ms_to_seconds(col) -> Column:
    """Milliseconds rounded to whole seconds, halves away from zero (2,500 ms is 3)."""
    ms = _c(col).cast("bigint")
    up = F.floor((F.abs(ms) + 500) / 1000).cast("bigint")
    return F.when(ms >= 0, up).otherwise(-up).cast("int")
