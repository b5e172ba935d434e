"""Filters and predicates over whole tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RELATIONS = {"<": "__lt__", "<=": "__le__", ">": "__gt__", ">=": "__ge__", "=": "__eq__"}
_AGGREGATES = {"AVG": F.avg, "MIN": F.min, "MAX": F.max}


def find_where(df: DataFrame, equals: dict | None = None, is_null=(), columns=None) -> DataFrame:
    """Equality and NULL tests, then a projection; ``columns`` maps output to input names."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c in is_null:
        cond = cond & F.col(c).isNull()
    out = df.where(cond)
    if columns:
        out = out.select([F.col(src).alias(dst) for dst, src in columns.items()])
    return out


def pattern_search(df: DataFrame, col: str, pattern: str, distinct: bool = False,
                   order_by=None) -> DataFrame:
    """Rows whose column matches a LIKE pattern, ignoring case."""
    out = df.where(F.col(col).ilike(pattern))
    if distinct:
        out = out.distinct()
    if order_by:
        out = out.orderBy(*order_by)
    return out


def pattern_exclude(df: DataFrame, col: str, pattern: str, keep_nulls: bool = False) -> DataFrame:
    """Rows whose column does not match a LIKE pattern (ignoring case).

    With ``keep_nulls`` false, rows whose column is NULL are dropped too,
    as SQL ``NOT LIKE`` does.
    """
    miss = ~F.col(col).ilike(pattern)
    if keep_nulls:
        miss = miss | F.col(col).isNull()
    return df.where(miss)


def exclude_values(df: DataFrame, col: str, values, ignore_case: bool = False) -> DataFrame:
    """Rows whose column is not in a literal list (NULLs are dropped, as in SQL)."""
    c = F.col(col)
    if ignore_case:
        return df.where(~F.lower(c).isin([v.lower() for v in values]))
    return df.where(~c.isin(list(values)))


def between_inclusive(df: DataFrame, col: str, lo, hi) -> DataFrame:
    return df.where(F.col(col).between(lo, hi))


def compare_to_aggregate(df: DataFrame, col: str, rel: str = ">", agg: str = "AVG") -> DataFrame:
    """Rows whose value compares to the table's AVG, MIN or MAX of it.

    The aggregate is computed once, as a scalar subquery, and compared
    exactly. Unknown relations or aggregates raise ``ValueError``.
    """
    if not isinstance(rel, str) or rel.strip() not in _RELATIONS:
        raise ValueError(f"relation must be one of {sorted(_RELATIONS)}, got {rel!r}")
    if not isinstance(agg, str) or agg.strip().upper() not in _AGGREGATES:
        raise ValueError(f"aggregate must be one of {sorted(_AGGREGATES)}, got {agg!r}")
    fn = _AGGREGATES[agg.strip().upper()]
    value = F.col(col).cast("double") if fn is F.avg else F.col(col)
    target = df.select(fn(value)).scalar()
    lhs = F.col(col).cast("double") if fn is F.avg else F.col(col)
    return df.where(getattr(lhs, _RELATIONS[rel.strip()])(target))


def within_stddev(df: DataFrame, col: str, k: float = 2) -> DataFrame:
    """Rows of a whole-number column within mean +- k population standard deviations.

    Bounds are included exactly: with n rows, sum S and sum of squares Q, a
    value x stays if (n x - S)^2 <= k^2 (n Q - S^2), compared in whole numbers.
    """
    x = F.col(col).cast("decimal(19,0)")
    # The three sums come from one aggregation, run once as a scalar subquery.
    sums = df.select(F.struct(
        F.count(x).cast("decimal(19,0)").alias("n"), F.sum(x).cast("decimal(19,0)").alias("s"),
        F.sum(x * x).cast("decimal(19,0)").alias("q"))).scalar()
    n, s, q = (sums.getField(f) for f in "nsq")
    off = (n * x - s).cast("decimal(19,0)")
    return df.where(off * off <= F.lit(Decimal(str(k)) ** 2) * (n * q - s * s))
