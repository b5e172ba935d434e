"""Membership joins: semi, anti and SQL's null-aware NOT IN.

The key side is reduced to distinct keys first. That aggregation combines
on the map side, so a key repeated across a third of the rows (a heavy
buyer's invoices, one representative's customers) reaches the join as one
row instead of a partition that adaptive skew handling cannot split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# So many rows of ids take some hundred MB in a hash table or sort.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as its number of ``rows`` asks for.

    Adaptive execution sizes tasks by compressed bytes. Columns of ids compress so well that
    tens of millions of rows would meet in one task's hash table or sort. A join
    deals its other side the same way.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if tasks <= 1 else df.repartition(max(tasks, usual), *keys)


def semi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows whose key equals some right key (NULL keys never match)."""
    keys = right.select(F.col(right_key).alias("_cz_k")).distinct()
    return left.join(keys, F.col(left_key) == F.col("_cz_k"), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              null_aware: bool = False) -> DataFrame:
    """Left rows whose key equals no right key.

    NULL right keys are ignored. With ``null_aware`` the result follows SQL
    ``NOT IN``: one NULL on the right empties it, and a NULL left key is
    kept only when the right side is empty.
    """
    keys = right.select(F.col(right_key).alias("_cz_k")).distinct()
    out = left.join(keys, F.col(left_key) == F.col("_cz_k"), "left_anti")
    if not null_aware:
        return out
    right_has_null = keys.where(F.col("_cz_k").isNull()).exists()
    right_empty = ~keys.exists()
    return out.where(~right_has_null & (F.col(left_key).isNotNull() | right_empty))


def lookup_flag(candidates: DataFrame, key: str, existing: DataFrame, existing_key,
                flag: str = "exists") -> DataFrame:
    """Add a boolean telling whether each candidate key occurs in ``existing``."""
    keys = existing.select(existing_key.alias("_cz_k") if not isinstance(existing_key, str)
                           else F.col(existing_key).alias("_cz_k")).where(
        F.col("_cz_k").isNotNull()).distinct().withColumn("_cz_hit", F.lit(True))
    return (candidates.join(keys, F.col(key) == F.col("_cz_k"), "left")
            .withColumn(flag, F.coalesce(F.col("_cz_hit"), F.lit(False)))
            .drop("_cz_k", "_cz_hit"))


def left_join_nulls_aside(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` with NULL-key rows dealt out over all tasks.

    An outer join hashes every NULL key to the same partition. A second join key, the
    number of the task a row comes from, spreads those rows, so ``left`` is read only once.
    """
    dealt = F.when(F.col(key).isNull(), F.spark_partition_id() + 1).otherwise(0)
    return (left.withColumn("_cz_task", dealt)
            .join(right.withColumn("_cz_task", F.when(F.col(key).isNull(), 1).otherwise(0)), [key, "_cz_task"], "left")
            .drop("_cz_task"))
