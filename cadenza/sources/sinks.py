"""Writing results: every edit produces a new table in a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.tables import table_path


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to a declared schema; columns the frame lacks become NULL."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
        .alias(f.name)
        for f in schema.fields
    ])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a whole table as Parquet to a folder that no job reads from."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, schema: T.StructType, path: str) -> str:
    """Create a table with a declared schema and bulk-load it."""
    return write_table(conform(df, schema), path)


def append_table(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by column name; columns the rows lack become NULL."""
    extra = [c for c in rows.columns if c not in target.columns]
    if extra:
        raise ValueError(f"rows carry columns the target lacks: {extra}")
    return target.unionByName(conform(rows, target.schema))


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_tables(frames: dict[str, tuple[DataFrame, str]], max_parallel: int = 8) -> dict[str, str]:
    """Write several independent tables as concurrent Spark jobs.

    Spark schedules jobs submitted from different threads side by side, so
    small tables do not wait for each other; large ones share the cluster.
    Returns each table's path.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(frames))) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def extend_tables(frames: dict[str, tuple[DataFrame, DataFrame]], new_dir: str, target_dir: str | None = None,
                  others: dict[str, tuple[DataFrame, str]] | None = None) -> None:
    """Add rows to tables, each given as the table and its new rows.

    With ``target_dir`` the rows become new files of the tables there, which must be folders and
    hold the same rows as those given. Otherwise whole new tables are written to ``new_dir``. The new
    rows should be written already: they must not be worked out again from a table that grows.
    ``others`` are tables to write beside them.
    """
    if target_dir is None:
        write_tables({**{n: (append_table(old, rows), table_path(new_dir, n)) for n, (old, rows) in frames.items()},
                      **(others or {})})
        return
    write_tables(others or {})
    for name, (old, rows) in frames.items():
        conform(rows, old.schema).write.mode("append").parquet(table_path(target_dir, name))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a step's result once and continue from the written copy.

    This cuts the lineage: later steps (and retries after a lost executor)
    read the files instead of recomputing the step.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
