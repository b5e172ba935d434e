"""Rows that a stream adds batch by batch, kept so that they can be read as one table.

A batch writes what it changes to a folder of its own. If it is replayed after a restart, it reads only
what earlier batches wrote and overwrites its own folder, so nothing counts twice. Every so
often all rows so far are folded into one, and readers start from there: they never go through more than
``every`` batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLog:
    """``fold`` merges rows of the same key; it must give the same result in any order and grouping.

    Columns that it leaves out can only be read from what ``write`` returns.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                 every: int = 20):
        self._spark, self._path, self._schema, self._fold, self._every = spark, path, schema, fold, every

    def start(self, rows: DataFrame | None = None) -> None:
        """Set the rows that hold before the first batch; a later run keeps those of the first."""
        first = self._spark.createDataFrame([], self._schema) if rows is None else rows
        first.write.mode("ignore").parquet(f"{self._path}/folded=1/batch_id=-1")

    def before(self, batch_id: int | None = None) -> DataFrame:
        """One row per key from all batches, or from those before ``batch_id``."""
        rows = self._spark.read.schema(f"{self._schema}, folded int, batch_id long").parquet(self._path)
        if batch_id is not None:
            rows = rows.where(F.col("batch_id") < batch_id)
        start = rows.where("folded = 1").agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        later = (F.col("folded") == 0) & (F.col("batch_id") > start)
        return self._fold(rows.where(later | ((F.col("folded") == 1) & (F.col("batch_id") == start)))
                          .drop("folded", "batch_id"))

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's rows and return them as stored."""
        own = f"{self._path}/folded=0/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(own)
        stored = self._spark.read.schema(self._schema).parquet(own)
        if (batch_id + 1) % self._every == 0:
            every = self.before(batch_id).unionByName(stored, allowMissingColumns=True)
            self._fold(every).write.mode("overwrite").parquet(f"{self._path}/folded=1/batch_id={batch_id}")
        return stored


def summed(key: str | list[str], *totals: str) -> Callable[[DataFrame], DataFrame]:
    """A fold that adds up columns per key."""
    return lambda df: df.groupBy(key).agg(*[F.sum(c).cast(df.schema[c].dataType).alias(c) for c in totals])


def newest(key: str, order: str) -> Callable[[DataFrame], DataFrame]:
    """A fold that keeps each key's row with the greatest ``order``."""
    def fold(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in (key, order)]
        best = df.groupBy(key).agg(F.max(F.struct(order, *rest)).alias("_row"))
        return best.select(*[key if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
    return fold
