"""Artists whose names are spelt in several ways, in the store and in other shops' lists."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.tables import read_table


def bare_name(name: str) -> str:
    """A name's letters and digits in lower case, without accents: 'Zoé/Bram!' is 'zoebram'.

    Accents go because canonical decomposition sets them apart; letters of their own such as 'ø' stay.
    """
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] in "LN").lower()


@F.pandas_udf(T.StringType())
def bare_names(names: pd.Series) -> pd.Series:
    # Spark has no function for Unicode decomposition.
    return names.map(bare_name, na_action="ignore")


def keyed_names(rows: DataFrame, id_col: str) -> DataFrame:
    """``id_col`` and the bare name as ``key``, for rows that have one."""
    return rows.where(F.col("name").isNotNull()).select(id_col, bare_names("name").alias("key")).where("key != ''")


def merge_similar_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries to merge into another because only accents, punctuation, spaces or case tell them apart.

    The store's artist with the lowest id stays; where the store has none, the lowest imported one.
    """
    entries = [keyed_names(read_table(spark, base_dir, table), id_col)
               .select("key", F.struct(F.lit(i).alias("place"), F.lit(table).alias("source"), F.col(id_col).alias("id"))
                       .alias("entry"))
               for i, (table, id_col) in enumerate((("artist", "artist_id"), ("artist_import", "import_id")))]
    every = entries[0].union(entries[1])
    kept = every.groupBy("key").agg(F.min("entry").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (every.join(kept, "key").where(F.col("entry") != F.col("kept"))
            .select("entry.source", F.col("entry.id").alias("entry_id"),
                    F.col("kept.source").alias("kept_source"), F.col("kept.id").alias("kept_id")))


def shortened(keys: DataFrame) -> DataFrame:
    """Each key as it is and with each of its characters left out (``place`` and ``sign``)."""
    places = F.sequence(F.lit(0), F.length("key"))
    return keys.select("*", F.explode(places).alias("place")).select(
        *keys.columns, "place", F.expr("substring(key, place, 1)").alias("sign"),
        F.when(F.col("place") == 0, F.col("key"))
        .otherwise(F.expr("concat(left(key, place - 1), substring(key, place + 1))")).alias("rest"))


def one_error_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of different keys that one typing error turns into each other.

    Such keys are equal once a character is left out of one or both. What was left out where tells an
    error from a chance match: the same place (another character), or the same character one place
    on (two swapped). So only keys with a common remainder ever meet.
    """
    a, b = shortened(left), shortened(right)
    b = b.withColumnsRenamed({"place": "other_place", "sign": "other_sign", "key": "other_key"})
    missing = (F.col("place") == 0) | (F.col("other_place") == 0)
    swapped = (F.col("sign") == F.col("other_sign")) & (F.abs(F.col("place") - F.col("other_place")) == 1)
    return (a.join(b, "rest").where((F.col("key") != F.col("other_key"))
                                    & (missing | swapped | (F.col("place") == F.col("other_place"))))
            .drop("rest", "place", "sign", "other_place", "other_sign").distinct())


def match_misspelt_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imported names the store lacks but for one typing error, with the store's artist they may mean."""
    artist = (keyed_names(read_table(spark, base_dir, "artist"), "artist_id")
              .groupBy("key").agg(F.min("artist_id").alias("artist_id")))
    imported = keyed_names(read_table(spark, base_dir, "artist_import"), "import_id")
    unknown = imported.select("key").distinct().join(artist, "key", "left_anti")
    found = (one_error_apart(unknown, artist).groupBy("key")
             .agg(F.min("artist_id").alias("artist_id"), F.count(F.lit(1)).alias("candidates")))
    return imported.join(found, "key").select("import_id", "artist_id", "candidates")
