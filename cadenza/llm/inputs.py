"""Helpers shared by the corpus operators: reading, staging and naming."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_dir
from cadenza.sources.sinks import stage

#: Bits of the table that tells which ids a step may need.
ID_BITS = 1 << 26


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``pages``, ``embeddings`` ...)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stage_step(df: DataFrame, step: str) -> DataFrame:
    """Write a step to the shared folder and continue from the written copy.

    A lost executor then costs a re-read of files, not a recomputation.
    """
    return stage(df, new_run_dir(df.sparkSession, step))


def may_be_among(rows: DataFrame, key: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``key`` may be among those of ``ids``: all that are and a few others.

    A bitmap of hashed ids, of at most 8 MB, goes to every task, so that most rows a join
    would drop are left out before it has to shuffle them. ``how="left_anti"`` gives the rows left out.
    """
    place = F.pmod(F.xxhash64(key), F.lit(ID_BITS))
    row, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit(32767))
    bitmaps = ids.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    hashed = rows.withColumns({"id_row": row, "id_bit": bit})
    byte = F.conv(F.hex(F.substring("bitmap", (F.shiftright("id_bit", 3) + 1).cast("int"), F.lit(1))), 16, 10)
    known = F.getbit(byte.cast("long"), F.col("id_bit").bitwiseAND(F.lit(7)).cast("int")) == 1
    return hashed.join(F.broadcast(bitmaps), (F.col("id_row") == F.col("row")) & known, how).drop("id_row", "id_bit")


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name the frame does not use yet (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def small_batches(batches: Iterator[pa.RecordBatch], most_rows: int = 1000,
                  most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of bounded size, so that long texts don't pile up in memory.

    Worker processes outlive their tasks. What Arrow no longer needs is given back after every
    batch, or an idle worker would keep it while others need room.
    """
    for batch in batches:
        rows = max(1, min(most_rows, batch.num_rows * most_bytes // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()
