"""Reproducible sampling and splitting keyed by (seed, row key)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.randomness import hash_order, uniform
from cadenza.operators.keys import with_hashed_ids


def split_by_group(df: DataFrame, keys: list[str], p: float = 0.8, seed: int = 0,
                   part_col: str = "part") -> DataFrame:
    """Tag every row with part 0 or 1, whole groups at a time.

    Exactly ``round(p * groups)`` groups (halves up) land in part 0. Groups
    are ranked by a seeded hash of their key, so the split depends on the
    seed alone and not on partitioning.
    """
    if not 0 <= p <= 1:
        raise ValueError("p must lie in [0, 1]")
    groups = df.select(*keys).distinct()
    # Numbering by buckets of the seeded hash gives each group a random rank
    # without a global sort; the rank depends on the seed and the key alone.
    ranked = with_hashed_ids(groups, "_cz_rank", [hash_order(seed, *keys)] + [F.col(k) for k in keys])
    cut = groups.select(F.round(F.lit(Decimal(str(p))).cast("decimal(20,10)") * F.count(F.lit(1)), 0)
                        .cast("bigint")).scalar()
    tagged = ranked.select(*keys, F.when(F.col("_cz_rank") <= cut, 0).otherwise(1)
                           .cast("int").alias(part_col))
    cond = [df[k].eqNullSafe(tagged[k]) for k in keys]
    return df.join(tagged, cond, "inner").select(df["*"], tagged[part_col])


def random_rows(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Up to ``size`` distinct rows chosen at random by a seeded key hash."""
    return df.orderBy(hash_order(seed, key), F.col(key)).limit(size)


def random_cents(seed: int, key_cols, lo: float = 1.0, hi: float = 5.0):
    """A price in [lo, hi] drawn per key and rounded to cents."""
    u = uniform(seed, *key_cols)
    cents_lo, cents_hi = round(lo * 100), round(hi * 100)
    cents = F.round(F.lit(cents_lo) + F.lit(cents_hi - cents_lo) * u, 0).cast("bigint")
    return (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)")
