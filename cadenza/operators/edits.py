"""Table edits as functions: each returns the new table and leaves its inputs alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import name_key
from cadenza.operators.keys import next_id_base, with_dense_ids, with_hashed_ids


def add_column(df: DataFrame, name: str, dtype: T.DataType | str, default=None) -> DataFrame:
    """Add a last column holding a default value."""
    return df.withColumn(name, F.lit(default).cast(dtype))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    return df.drop(name)


def update_from(target: DataFrame, source: DataFrame, on: list[str],
                assignments: dict[str, Column | str], new_columns: dict | None = None) -> DataFrame:
    """Set columns from a keyed source; unmatched rows keep their values.

    ``source`` must hold one row per key. ``assignments`` maps a target
    column to a source column or expression. Columns named in
    ``new_columns`` (name -> type) are added last, NULL where unmatched.
    """
    src = source.select(*on, *[
        (F.col(v) if isinstance(v, str) else v).alias(f"_cz_new_{k}") for k, v in assignments.items()
    ]).withColumn("_cz_matched", F.lit(True))
    joined = target.join(src, on=on, how="left")
    cols = []
    for f in target.schema.fields:
        if f.name in assignments:
            cols.append(F.when(F.col("_cz_matched"), F.col(f"_cz_new_{f.name}"))
                        .otherwise(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    for name, dtype in (new_columns or {}).items():
        cols.append(F.col(f"_cz_new_{name}").cast(dtype).alias(name))
    return joined.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete rows where the predicate is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def delete_unreferenced(parent: DataFrame, child: DataFrame, parent_key: str,
                        child_key: str) -> DataFrame:
    """Keep parent rows referenced by at least one child row (NULL child keys are ignored).

    Child keys are made distinct first, so a heavily repeated key arrives once.
    """
    keys = child.select(F.col(child_key).alias("_cz_k")).distinct()
    return parent.join(keys, F.col(parent_key) == F.col("_cz_k"), "left_semi")


def remove_keys(df: DataFrame, key: str, keys: DataFrame, keys_col: str) -> DataFrame:
    """Drop rows whose key is in a key set."""
    k = keys.select(F.col(keys_col).alias("_cz_k")).distinct()
    return df.join(k, F.col(key) == F.col("_cz_k"), "left_anti")


def append_with_ids(target: DataFrame, rows: DataFrame, id_col: str, order_by) -> DataFrame:
    """Give rows ids continuing densely from the target's maximum (0 if empty).

    Returns only the new rows; union them with the target to get the table.
    """
    base = next_id_base(target, id_col)
    return with_dense_ids(rows, id_col, order_by, start=base)


def get_or_create(dim: DataFrame, id_col: str, name_col: str, wanted: DataFrame,
                  want_col: str, extra_keys=(), first_by=("submitted_at", "submission_id"),
                  ) -> tuple[DataFrame, DataFrame]:
    """Match wanted names to a dimension (trimmed, ignoring case); create the rest once.

    Returns ``(existing, created)``. ``existing`` maps each name key of the
    dimension (``_key``, plus ``extra_keys``) to its lowest id; ``created``
    holds new dimension rows for the wanted keys it lacks, with dense ids
    above the dimension's maximum, each spelled as the first wanted row by
    ``first_by``. Every wanted key is in exactly one of the two, so their
    union (``resolved_ids``) resolves all of them. ``extra_keys`` must match
    as well (an album is found by artist and title).
    """
    keys = list(extra_keys)
    existing = (dim.where(F.col(name_col).isNotNull())
                .groupBy(*keys, name_key(name_col).alias("_key")).agg(F.min(id_col).alias(id_col)))
    first = (wanted.groupBy(*keys, name_key(want_col).alias("_key"))
             .agg(F.min(F.struct(*first_by, F.trim(F.col(want_col)).alias("spelling")))
                  .alias("_first")))
    missing = first.join(existing, keys + ["_key"], "left_anti")
    created = with_hashed_ids(missing, id_col, keys + ["_key"], start=next_id_base(dim, id_col))
    created = created.select(*keys, "_key", F.col(id_col).cast(dim.schema[id_col].dataType),
                             F.col("_first.spelling").alias(name_col))
    return existing, created


def resolved_ids(existing: DataFrame, created: DataFrame, id_col: str, extra_keys=()) -> DataFrame:
    """Key -> id for every wanted key, from the two halves ``get_or_create`` returns."""
    cols = list(extra_keys) + ["_key", id_col]
    return existing.select(*cols).unionByName(created.select(*cols))
