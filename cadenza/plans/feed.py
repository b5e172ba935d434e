"""Jobs over the feed of submitted songs: parsing, lookups and ingestion into the store.

The feed may deliver a submission more than once; copies are identical
rows, so every job keys on ``submission_id`` first (a map-side combined
aggregation, not a sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.durations import duration_seconds as parse_seconds
from cadenza.functions.media import estimate_bytes as bytes_for
from cadenza.functions.media import media_type_id
from cadenza.functions.text import blank_to_null, name_key
from cadenza.functions.text import split_token as token_of
from cadenza.operators.edits import get_or_create, resolved_ids
from cadenza.operators.joins import lookup_flag
from cadenza.operators.keys import next_id_base, with_dense_ids, with_hashed_ids
from cadenza.session import new_run_dir
from cadenza.sources.sinks import extend_tables, read_back, stage, write_tables
from cadenza.sources.tables import read_table


def _t(spark, base_dir, name) -> DataFrame:
    return read_table(spark, base_dir, name)


def submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed with redelivered copies removed (one row per submission_id)."""
    return _t(spark, base_dir, "song_feed").dropDuplicates(["submission_id"])


def duration_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole seconds parsed from each submission's length text."""
    return submissions(spark, base_dir).select("submission_id",
                                               parse_seconds("length").alias("seconds"))


DUCK_SECONDS = """CASE WHEN regexp_full_match(trim({x}), '[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER)
  WHEN regexp_full_match(trim({x}), '[0-9]+:[0-5][0-9]')
  THEN TRY_CAST(TRY_CAST(split_part(trim({x}), ':', 1) AS BIGINT) * 60 + TRY_CAST(split_part(trim({x}), ':', 2) AS BIGINT) AS INTEGER) END"""
DUCK_MEDIA = """CASE WHEN upper({m}) LIKE '%AAC%' THEN 2 WHEN upper({m}) LIKE '%MPEG-4%' THEN 3
  WHEN upper({m}) LIKE '%MPEG%' THEN 1 END"""

DURATION_SECONDS_SQL = f"""
SELECT DISTINCT submission_id, {DUCK_SECONDS.format(x='length')} AS seconds FROM song_feed
"""


def media_type_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store media type id of each submission's media description."""
    return submissions(spark, base_dir).select("submission_id",
                                               media_type_id("media").alias("media_type_id"))


MEDIA_TYPE_CODES_SQL = f"""
SELECT DISTINCT submission_id, CAST({DUCK_MEDIA.format(m='media')} AS INTEGER) AS media_type_id FROM song_feed
"""


def estimate_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated file size of each submission from its length and media type."""
    return submissions(spark, base_dir).select(
        "submission_id", bytes_for(parse_seconds("length"), "media").alias("bytes"))


ESTIMATE_BYTES_SQL = f"""
SELECT DISTINCT submission_id,
  CAST({DUCK_SECONDS.format(x='length')} AS BIGINT) * 1000 *
  CASE {DUCK_MEDIA.format(m='media')} WHEN 2 THEN 16 WHEN 3 THEN 1250 WHEN 1 THEN 24 END AS bytes
FROM song_feed
"""


def split_token(spark: SparkSession, base_dir: str, delimiter: str = " & ", n: int = 2) -> DataFrame:
    """The n-th piece of each artist name split at a literal delimiter."""
    return _t(spark, base_dir, "artist").select("artist_id",
                                                token_of("name", delimiter, n).alias("token"))


SPLIT_TOKEN_SQL = """
SELECT artist_id, nullif(split_part(name, ' & ', 2), '') AS token FROM artist
"""


def names_exist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each distinct feed artist name (trimmed, lower-cased) is already in the store."""
    feed = _t(spark, base_dir, "song_feed").select(name_key("artist_name").alias("name_key"))
    candidates = feed.where(F.col("name_key").isNotNull() & (F.col("name_key") != "")).distinct()
    artist = _t(spark, base_dir, "artist")
    return lookup_flag(candidates, "name_key", artist, name_key("name"))


NAMES_EXIST_SQL = """
SELECT DISTINCT lower(trim(artist_name)) AS name_key,
  lower(trim(artist_name)) IN (SELECT lower(trim(name)) FROM artist WHERE name IS NOT NULL) AS "exists"
FROM song_feed WHERE artist_name IS NOT NULL AND trim(artist_name) <> ''
"""


def earliest_spellings(feed: DataFrame, col: str) -> DataFrame:
    """Per case-free name, the trimmed spelling and time of its earliest submission."""
    return (feed.where(F.col(col).isNotNull() & (F.trim(F.col(col)) != ""))
            .groupBy(name_key(col).alias("_key"))
            .agg(F.min(F.struct("submitted_at", "submission_id",
                                F.trim(F.col(col)).alias("spelling"))).alias("_first")))


def new_artist_rows(feed: DataFrame, artist: DataFrame) -> DataFrame:
    """Feed artist names the store lacks, numbered after the maximum id by first submission."""
    known = artist.where(F.col("name").isNotNull()).select(name_key("name").alias("_key"))
    missing = earliest_spellings(feed, "artist_name").join(known, "_key", "left_anti")
    numbered = with_dense_ids(missing, "artist_id",
                              [F.col("_first.submitted_at"), F.col("_first.submission_id")],
                              start=next_id_base(artist, "artist_id"))
    return numbered.select("artist_id", F.col("_first.spelling").alias("name"))


def append_new_artists(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       target_dir: str | None = None) -> DataFrame:
    """Append the feed's new artist names to the artist table and return them.

    The rows go to the ``artist`` table in ``target_dir``; without one, the old and new rows
    are written as a new table.
    """
    run = new_run_dir(spark, "append_new_artists", out_dir)
    artist = _t(spark, base_dir, "artist")
    rows = stage(new_artist_rows(_t(spark, base_dir, "song_feed"), artist), f"{run}/artist_appended")
    extend_tables({"artist": (artist, rows)}, run, target_dir)
    return rows


APPEND_NEW_ARTISTS_SQL = """
WITH f AS (SELECT lower(trim(artist_name)) AS k, trim(artist_name) AS spelling, submitted_at, submission_id
           FROM song_feed WHERE artist_name IS NOT NULL AND trim(artist_name) <> ''),
first AS (SELECT k, arg_min(spelling, (submitted_at, submission_id)) AS spelling,
                 min((submitted_at, submission_id)) AS o FROM f GROUP BY k),
miss AS (SELECT * FROM first WHERE k NOT IN (SELECT lower(trim(name)) FROM artist WHERE name IS NOT NULL))
SELECT (SELECT coalesce(max(artist_id), 0) FROM artist) + row_number() OVER (ORDER BY o) AS artist_id,
       spelling AS name FROM miss
"""


# ---------------------------------------------------------------- add songs

def validated(feed: DataFrame) -> DataFrame:
    """Submissions with parsed fields and a rejection reason (NULL when valid)."""
    subs = feed.dropDuplicates(["submission_id"])
    seconds = parse_seconds("length")
    reason = (F.when(blank_to_null("artist_name").isNull(), "missing artist_name")
              .when(blank_to_null("album_name").isNull(), "missing album_name")
              .when(blank_to_null("song_name").isNull(), "missing song_name")
              .when(seconds.isNull(), "unparseable length")
              .when(seconds <= 0, "non-positive length")
              .when(F.col("price").isNull(), "missing price"))
    return subs.withColumn("seconds", seconds).withColumn("reason", reason)


def _keep(df: DataFrame, name: str) -> DataFrame:
    return df


def _keep_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return frames


def plan_add_songs(feed: DataFrame, artist: DataFrame, album: DataFrame, genre: DataFrame,
                   track: DataFrame, stage=_keep, stage_all=_keep_all) -> dict[str, DataFrame]:
    """New artists, albums, genres and tracks for the valid submissions, plus the quarantine.

    ``stage(df, name)`` and ``stage_all({name: df})`` may materialise
    intermediate results (for example write them and read them back), so
    that later steps do not recompute them; ``stage_all`` gets steps that
    do not depend on each other.
    """
    checked = stage(validated(feed), "submissions_checked")
    good = checked.where(F.col("reason").isNull())
    art_known, art_new = get_or_create(artist, "artist_id", "name", good, "artist_name")
    gen_known, gen_new = get_or_create(genre, "genre_id", "name",
                                       good.where(blank_to_null("genre_name").isNotNull()),
                                       "genre_name")
    made = stage_all({"artist_created": art_new, "genre_created": gen_new})
    art_new, gen_new = made["artist_created"], made["genre_created"]
    art_ids = resolved_ids(art_known, art_new, "artist_id")
    with_artist = stage(good.join(art_ids.withColumnRenamed("_key", "_akey"),
                                  name_key("artist_name") == F.col("_akey")).drop("_akey"),
                        "with_artist")
    alb_known, alb_new = get_or_create(album, "album_id", "title", with_artist, "album_name",
                                       extra_keys=["artist_id"])
    alb_new = stage(alb_new, "album_created")
    alb_ids = resolved_ids(alb_known, alb_new, "album_id", ["artist_id"])
    with_album = with_artist.join(alb_ids.withColumnRenamed("_key", "_lkey"), ["artist_id"]).where(
        name_key("album_name") == F.col("_lkey")).drop("_lkey")
    gen_ids = resolved_ids(gen_known, gen_new, "genre_id")
    with_genre = with_album.join(gen_ids.withColumnRenamed("_key", "_gkey"),
                                 F.lower(blank_to_null("genre_name")) == F.col("_gkey"), "left").drop("_gkey")
    ms = F.try_multiply(F.col("seconds").cast("bigint"), F.lit(1000)).try_cast("int")
    tracks = with_hashed_ids(with_genre, "track_id", ["submission_id"],
                             start=next_id_base(track, "track_id"))
    tracks = tracks.select(
        "submission_id", "track_id", F.trim("song_name").alias("name"), "album_id", "artist_id",
        F.col("genre_id").cast("int"), media_type_id("media").alias("media_type_id"),
        ms.alias("milliseconds"), bytes_for("seconds", "media").alias("bytes"),
        F.col("price").cast("decimal(10,2)").alias("unit_price"),
        F.trim("artist_name").alias("composer"))
    return {
        "quarantine": checked.where(F.col("reason").isNotNull()).drop("seconds"),
        "artist_appended": art_new.select("artist_id", "name"),
        "album_appended": alb_new.select("album_id", "title", "artist_id"),
        "genre_appended": gen_new.select("genre_id", "name"),
        "new_tracks": tracks,
    }


def add_songs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
              target_dir: str | None = None) -> DataFrame:
    """Ingest valid submissions as new tracks, creating missing artists, albums and genres.

    The new rows are appended to the tables ``artist``, ``album``, ``genre`` and ``track`` in ``target_dir``;
    without one, the old and new rows are written as new tables. Also writes the quarantine
    (with a reason per row). Returns one row per valid submission with its new track.
    """
    run = new_run_dir(spark, "add_songs", out_dir)

    def keep_step(df, name):
        return stage(df, f"{run}/stage_{name}")

    def keep_steps(frames):
        paths = write_tables({n: (df, f"{run}/stage_{n}") for n, df in frames.items()})
        return {n: read_back(spark, p, frames[n].schema) for n, p in paths.items()}

    plan = plan_add_songs(*(_t(spark, base_dir, n) for n in
                            ("song_feed", "artist", "album", "genre", "track")),
                          stage=keep_step, stage_all=keep_steps)
    tracks = stage(plan["new_tracks"], f"{run}/new_tracks")
    new = {n: plan[f"{n}_appended"] for n in ("artist", "album", "genre")}
    new["track"] = tracks.drop("submission_id", "artist_id")
    extend_tables({n: (_t(spark, base_dir, n), rows) for n, rows in new.items()}, run, target_dir,
                  {"quarantine": (plan["quarantine"], f"{run}/quarantine")})
    return tracks
