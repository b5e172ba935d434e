"""Completing the store from fetched band documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.durations import duration_seconds
from cadenza.functions.text import blank_to_null, name_key
from cadenza.operators.keys import next_id_base, with_hashed_ids
from cadenza.operators.sampling import random_cents
from cadenza.plans.documents import latest_documents
from cadenza.plans.feed import DUCK_SECONDS
from cadenza.session import new_run_dir
from cadenza.sources.sinks import extend_tables, stage
from cadenza.sources.tables import read_table


def missing_releases(docs: DataFrame, artist: DataFrame, album: DataFrame) -> DataFrame:
    """Master releases in each band's latest document that the band's artist lacks in the store.

    Titles compare without surrounding spaces and ignoring case. Of several missing releases with
    equal titles the first listed counts.
    """
    latest = latest_documents(docs, "releases").join(
        artist.select(F.col("artist_id").alias("band_id")).distinct(), "band_id", "left_semi")
    listed = (latest.select(F.col("band_id").alias("artist_id"), F.posexplode("releases").alias("_at", "_r"))
              .where(F.col("_r.is_master") & blank_to_null("_r.title").isNotNull())
              .groupBy("artist_id", name_key("_r.title").alias("_key"))
              .agg(F.min_by("_r", "_at").alias("_r")))
    held = album.where(F.col("title").isNotNull()).select("artist_id", name_key("title").alias("_key"))
    return (listed.join(held, ["artist_id", "_key"], "left_anti")
            .select("artist_id", "_key", F.trim("_r.title").alias("title"), "_r.release_id", "_r.tracklist"))


def import_missing_releases(spark: SparkSession, base_dir: str, seed: int = 0, out_dir: str | None = None,
                            target_dir: str | None = None) -> DataFrame:
    """Add documented master releases that the store lacks, each with the songs of its tracklist.

    The new rows are appended to ``album`` and ``track`` in ``target_dir``; without one, the old and new
    rows are written as new tables. Also writes ``songs_left_out``: tracklist entries without a title or a length
    above 0. Returns the created albums. Run again on the extended tables, it finds nothing to add.
    """
    run = new_run_dir(spark, "import_missing_releases", out_dir)
    docs, artist, album, track = (read_table(spark, base_dir, n) for n in ("band_docs", "artist", "album", "track"))
    # Ids follow a hash of the artist and the title, so a repeated task gives the same ones.
    new = stage(with_hashed_ids(missing_releases(docs, artist, album), "album_id", ["artist_id", "_key"],
                                start=next_id_base(album, "album_id")).drop("_key"), f"{run}/albums_created")
    entries = (new.select("album_id", "release_id", F.posexplode("tracklist").alias("_at", "_t"))
               .select("album_id", "release_id", (F.col("_at") + 1).alias("position"),
                       F.trim("_t.title").alias("name"), duration_seconds("_t.duration").alias("seconds")))
    fits = F.coalesce((F.col("name") != "") & (F.col("seconds") > 0), F.lit(False))
    songs = stage(with_hashed_ids(entries.where(fits), "track_id", ["album_id", "position"],
                                  start=next_id_base(track, "track_id")), f"{run}/songs_created")
    milliseconds = F.try_multiply(F.col("seconds").cast("long"), F.lit(1000)).try_cast("int")
    rows = songs.select("track_id", "name", "album_id", milliseconds.alias("milliseconds"),
                        random_cents(seed, ["track_id"]).alias("unit_price"))
    extend_tables({"album": (album, new.select("album_id", "title", "artist_id")), "track": (track, rows)},
                  run, target_dir, {"songs_left_out": (entries.where(~fits), f"{run}/songs_left_out")})
    lengths = songs.groupBy("album_id").agg(F.count(F.lit(1)).alias("tracks"), F.sum("seconds").alias("seconds"))
    return (new.join(lengths, "album_id", "left")
            .select("album_id", "artist_id", "title", "release_id", F.coalesce("tracks", F.lit(0)).alias("tracks"),
                    F.coalesce("seconds", F.lit(0)).cast("long").alias("seconds")))


#: The created albums without their ids, whose order is free.
CREATED_ALBUMS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (band_id) band_id, releases FROM band_docs ORDER BY band_id, fetched_at DESC),
r AS (SELECT band_id, generate_subscripts(releases, 1) AS place, unnest(releases) AS r FROM l
      WHERE band_id IN (SELECT artist_id FROM artist)),
q AS (SELECT * FROM r WHERE r.is_master AND trim(r.title) <> '' AND (band_id, lower(trim(r.title))) NOT IN (
        SELECT (artist_id, lower(trim(title))) FROM album WHERE title IS NOT NULL)),
f AS (SELECT band_id, r FROM q QUALIFY row_number() OVER (PARTITION BY band_id, lower(trim(r.title)) ORDER BY place) = 1),
t AS (SELECT band_id, r.release_id AS release_id, trim(r.title) AS title, unnest(r.tracklist) AS t FROM f),
s AS (SELECT band_id, title, {DUCK_SECONDS.format(x='t.duration')} AS seconds FROM t WHERE trim(t.title) <> '')
SELECT f.band_id AS artist_id, trim(f.r.title) AS title, f.r.release_id AS release_id, count(s.seconds) AS tracks,
       CAST(coalesce(sum(s.seconds), 0) AS BIGINT) AS seconds
FROM f LEFT JOIN s ON s.band_id = f.band_id AND s.title = trim(f.r.title) AND s.seconds > 0 GROUP BY ALL
"""
