"""Ranking: global maxima with ties, n-th highest values, arg-max per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, measure: str, highest: bool = True) -> DataFrame:
    """All rows whose measure equals the global maximum (or minimum)."""
    agg = F.max(measure) if highest else F.min(measure)
    best = df.select(agg).scalar()
    return df.where(F.col(measure) == best)


def nth_highest(df: DataFrame, measure: str, n: int = 2) -> DataFrame:
    """All rows at the n-th highest distinct value; none if fewer values exist."""
    if n < 1:
        raise ValueError("n is 1-based")
    top = df.select(measure).where(F.col(measure).isNotNull()).distinct() \
        .orderBy(F.col(measure).desc()).limit(n)
    nth = top.select(F.when(F.count(F.lit(1)) == n, F.min(measure))).scalar()
    return df.where(F.col(measure) == nth)


def arg_max_per_group(df: DataFrame, keys: list[str], measure: str, tie: str,
                      tie_lowest: bool = True) -> DataFrame:
    """One row per group: the ``tie`` value with the largest measure.

    Ties go to the lowest (or highest) ``tie`` value. Written as a max over
    a struct, so it is a plain hash aggregate with map-side partial
    aggregation: a group holding a third of all rows costs no more than
    any other.
    """
    t = -F.col(tie) if tie_lowest else F.col(tie)
    best = F.max(F.struct(F.col(measure).alias("m"), t.alias("t")))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    tie_val = -F.col("_best.t") if tie_lowest else F.col("_best.t")
    return out.select(*keys, tie_val.cast(df.schema[tie].dataType).alias(tie),
                      F.col("_best.m").alias(measure))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "_rank") -> DataFrame:
    """Up to n rows per group by ``order``; the literal bound lets Spark cut
    each group to n rows on the map side before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_one(df: DataFrame, order: list[Column]) -> DataFrame:
    """The single first row in a total order (a distributed top-1)."""
    return df.orderBy(*order).limit(1)
