"""String expressions over whole columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_key(col) -> Column:
    """Key for comparing names ignoring case and surrounding spaces."""
    return F.lower(F.trim(_c(col)))


def blank_to_null(col) -> Column:
    """Trimmed text, with blank text turned into NULL."""
    t = F.trim(_c(col))
    return F.when(t == "", None).otherwise(t)


def split_token(col, delimiter: str, n: int) -> Column:
    """The 1-based n-th piece of the text split at a literal delimiter.

    NULL when the text is NULL, has fewer than n pieces, or the piece is empty.
    """
    if n < 1:
        raise ValueError("n is 1-based")
    piece = F.split_part(_c(col), F.lit(delimiter), F.lit(n))
    return F.nullif(piece, F.lit(""))


def email_domain(col) -> Column:
    """The label after the first '@' and before the next '.'.

    Without '@' the whole address is searched; with no '.' after the '@'
    the result is the empty string. NULL stays NULL.
    """
    e = _c(col)
    at = F.instr(e, "@")
    rest = F.when(at > 0, F.substring(e, at + 1, F.length(e))).otherwise(e)
    return (F.when(e.isNull(), F.lit(None).cast("string"))
            .when(F.instr(rest, ".") > 0, F.substring_index(rest, ".", 1))
            .otherwise(F.lit("")))


def clean_member_name(col) -> Column:
    """A member name cut before the first ' (' (its disambiguation suffix)."""
    return F.substring_index(_c(col), " (", 1)


def contains_ci(col, text: str) -> Column:
    """Case-insensitive substring test with the text taken literally."""
    return F.lower(_c(col)).contains(F.lower(F.lit(text)))


def matches_any_ci(col, values) -> Column:
    """Whether the text equals one of the values, ignoring case."""
    return F.lower(_c(col)).isin([v.lower() for v in values])
