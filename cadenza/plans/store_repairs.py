"""Repairs of the store's own data: artists and albums that were entered more than once.

The written tables lie side by side as ``<table>.parquet``, so the result can be read as a store again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import blank_to_null
from cadenza.operators.joins import left_join_nulls_aside
from cadenza.session import new_run_dir
from cadenza.sources.sinks import stage, write_tables
from cadenza.sources.tables import read_table


def staying_ids(rows: DataFrame, id_col: str, name: str, kept: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows that repeat another's name, with the lowest id of that name (``kept``).

    Names are equal without surrounding spaces and ignoring case; NULL and blank ones equal nothing.
    ``within`` names columns that must be equal as well.
    """
    named = rows.select(id_col, *within, F.lower(blank_to_null(name)).alias("_key")).where(F.col("_key").isNotNull())
    lowest = (named.groupBy(*within, "_key").agg(F.min(id_col).alias(kept), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    return named.join(lowest, [*within, "_key"]).where(F.col(id_col) != F.col(kept)).select(id_col, kept)


def point_to_staying(df: DataFrame, col: str, merged: DataFrame) -> DataFrame:
    """``df`` with references to merged rows replaced; ``merged`` holds the old id and the staying one."""
    old, new = merged.columns
    found = left_join_nulls_aside(df, merged.select(F.col(old).alias(col), F.col(new).alias("_new")), col)
    return found.select(*[F.coalesce("_new", c).alias(c) if c == col else c for c in df.columns])


def merge_duplicate_artists(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge artists entered twice, then their repeated albums, and mend every reference.

    Writes ``artist`` and ``album`` without the merged rows, and ``track`` and ``band_docs`` with
    references to the entries that stay. Returns where each album row went. A second
    run on the written tables finds nothing to merge.
    """
    run = new_run_dir(spark, "merge_duplicate_artists", out_dir)
    artist, album, track, docs = (read_table(spark, base_dir, n) for n in ("artist", "album", "track", "band_docs"))
    artists = stage(staying_ids(artist, "artist_id", "name", "kept_artist_id"), f"{run}/merged_artists")
    moved = point_to_staying(album, "artist_id", artists)
    albums = stage(staying_ids(moved, "album_id", "title", "kept_album_id", ("artist_id",)), f"{run}/merged_albums")
    write_tables({
        "artist": (artist.join(artists, "artist_id", "left_anti"), f"{run}/artist.parquet"),
        "album": (moved.join(albums, "album_id", "left_anti"), f"{run}/album.parquet"),
        "track": (point_to_staying(track, "album_id", albums), f"{run}/track.parquet"),
        "band_docs": (point_to_staying(docs, "band_id", artists), f"{run}/band_docs.parquet")})
    return (moved.join(albums, "album_id", "left")
            .select("album_id", F.col("artist_id").alias("kept_artist_id"),
                    F.coalesce("kept_album_id", "album_id").alias("kept_album_id")))


MERGE_DUPLICATE_ARTISTS_SQL = """
WITH a AS (SELECT artist_id, CASE WHEN trim(name) <> '' THEN min(artist_id) OVER (PARTITION BY lower(trim(name)))
                             ELSE artist_id END AS kept FROM artist),
m AS (SELECT album_id, title, coalesce(a.kept, l.artist_id) AS kept_artist_id
      FROM album l LEFT JOIN a ON a.artist_id = l.artist_id)
SELECT album_id, kept_artist_id, CASE WHEN trim(title) <> ''
  THEN min(album_id) OVER (PARTITION BY kept_artist_id, lower(trim(title))) ELSE album_id END AS kept_album_id FROM m
"""
