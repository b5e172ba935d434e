"""Dense ids and global positions without funnelling rows through one task.

A plain ``row_number()`` over an unpartitioned window sends every row to a
single task. Here rows are split into buckets that follow the order,
numbered inside each bucket, and shifted by the row counts of the buckets
before them. Only the per-bucket counts (one row per bucket) are gathered,
so the work stays spread over the cluster, and the ids depend on the
order alone, not on how the input happened to be partitioned.

Both the counts and the numbering must see the same buckets. When the
order is free (``with_hashed_ids``) the bucket is a hash of the row's key,
a pure function of its content. When the order is given
(``with_dense_ids``) rows are range-partitioned, and the tagged rows are
checkpointed to reliable storage once so that a recomputation, or a task
retried after a lost executor, cannot see different bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir

_PID, _POS, _OFF, _CNT = "_cz_pid", "_cz_pos", "_cz_off", "_cz_cnt"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_dense_ids(df: DataFrame, id_col: str, order_by, start=0,
                   partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` following ``order_by``.

    ``order_by`` must be a total order (end it with a unique key); ``start``
    may be an int or a Column such as a scalar subquery for a table maximum.
    """
    order = _cols(order_by)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    tagged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    # At most one row per partition: a bounded table, safe to broadcast.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    base = start if isinstance(start, Column) else F.lit(int(start))
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(id_col, (base.cast("bigint") + F.col(_OFF) + local + 1).cast("bigint"))
            .drop(_PID, _POS, _OFF))


def with_hashed_ids(df: DataFrame, id_col: str, key_cols, start=0,
                    buckets: int | None = None) -> DataFrame:
    """Dense ids where the order is free; ``key_cols`` must identify a row.

    Rows are numbered in the order of a hash of their key. The hash's leading
    bits name the bucket, so the order, and with it every id, is the same for any
    number of buckets, input partitioning or retry.
    """
    keys = _cols(key_cols)
    spark = df.sparkSession
    b = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = F.xxhash64(*keys)
    width = max(1, (b - 1).bit_length())
    tagged = df.withColumn(_PID, F.shiftrightunsigned(hashed, 64 - width).cast("int"))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    rank = F.row_number().over(Window.partitionBy(_PID).orderBy(hashed, *keys))
    base = start if isinstance(start, Column) else F.lit(int(start))
    # One row per bucket: a bounded table, safe to broadcast.
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(id_col, (base.cast("bigint") + F.col(_OFF) + rank).cast("bigint"))
            .drop(_PID, _OFF))


def next_id_base(table: DataFrame, id_col: str) -> Column:
    """The table's maximum id (0 when empty) as a scalar subquery."""
    return table.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()


def global_rank(df: DataFrame, measure: str, rank_col: str, descending: bool = True) -> DataFrame:
    """SQL ``rank()`` over the whole table: 1 + rows with a strictly better measure.

    Ranks come from the histogram of measure values, which holds one row per
    distinct value, so no single task has to see every row.
    """
    hist = df.groupBy(measure).agg(F.count(F.lit(1)).alias(_CNT))
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    better = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(measure, (F.coalesce(F.sum(_CNT).over(better), F.lit(0)) + 1)
                        .cast("int").alias(rank_col))
    return df.join(ranks, df[measure].eqNullSafe(ranks[measure])).drop(ranks[measure])
