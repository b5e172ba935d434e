"""Column profiles that grow with their tables: every file is read once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.quality import union_all
from cadenza.session import new_run_dir
from cadenza.sources.tables import SCHEMAS, table_path
from cadenza.streaming.batch_log import BatchLog
from cadenza.streaming.counters import stream_table

_ROW = "column_name string, row_count long, null_count long, sketch binary"


def _content(field: T.StructField) -> Column:
    """A number for the column's value; nested values go by their content, NULLs inside included."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.StructType)):
        value = F.to_json(F.struct(value), {"ignoreNullFields": "false"})
    return F.when(F.col(f"`{field.name}`").isNotNull(), F.xxhash64(value))


def profile_rows(rows: DataFrame) -> DataFrame:
    """Per column the number of rows and NULLs, and a sketch of its different values."""
    fields = rows.schema.fields
    wide = rows.agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.count(F.col(f"`{f.name}`")).alias("filled"), F.hll_sketch_agg(_content(f)).alias("sketch")).alias(f"c{i}")
        for i, f in enumerate(fields)])
    each = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col("n").alias("row_count"),
                                        (F.col("n") - F.col(f"c{i}.filled")).alias("null_count"),
                                        F.col(f"c{i}.sketch").alias("sketch")) for i, f in enumerate(fields)]))
    return wide.select(each.alias("_c")).select("_c.*")


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("column_name").agg(F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
                                           F.hll_union_agg("sketch").alias("sketch"))


def update_profiles(spark: SparkSession, base_dir: str, store: str, tables: list[str],
                    max_files_per_trigger: int | None = None) -> dict[str, BatchLog]:
    """Add the files that no earlier run with the same ``store`` has read to the stored profiles.

    Each table is a file stream whose checkpoint remembers the files. The tables are read side by side.
    """
    logs, queries = {}, []
    for name in tables:
        log = logs[name] = BatchLog(spark, f"{store}/{name}/profile", _ROW, _merged)
        log.start()

        def write(batch: DataFrame, batch_id: int, log=log) -> None:
            log.write(profile_rows(batch), batch_id)

        queries.append(stream_table(spark, table_path(base_dir, name), SCHEMAS[name], max_files_per_trigger)
                       .writeStream.foreachBatch(write).option("checkpointLocation", f"{store}/{name}/checkpoint")
                       .trigger(availableNow=True).start())
    for query in queries:
        query.awaitTermination()
    return logs


def profile_new_files(spark: SparkSession, base_dir: str, store: str | None = None,
                      tables: list[str] | None = None) -> DataFrame:
    """Row, NULL and distinct counts of every column, from stored profiles and the files new since.

    Distinct counts are estimates, off by about 2% at most columns. ``store`` is the folder that keeps the
    profiles between runs; without one, a new profile is made.
    """
    names = tables or list(SCHEMAS)
    logs = update_profiles(spark, base_dir, store or new_run_dir(spark, "profile_new_files"), names)
    return union_all([log.before().select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("distinct_count"))
        for name, log in logs.items()])
