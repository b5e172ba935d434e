"""Jobs over fetched band documents: latest fetch, profiles, releases and tracklists.

A band document holds nested members and releases (with genres and a
tracklist). The jobs keep nesting where they can (higher-order functions
work on each row's arrays without a shuffle) and explode only when rows
from different bands must meet.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.durations import duration_seconds
from cadenza.functions.randomness import uniform
from cadenza.functions.text import clean_member_name as cut_suffix
from cadenza.operators.edits import remove_keys
from cadenza.operators.keys import next_id_base, with_dense_ids, with_hashed_ids
from cadenza.operators.quality import union_all
from cadenza.operators.ranking import top_n_per_group
from cadenza.plans.feed import DUCK_SECONDS
from cadenza.operators.sampling import random_cents
from cadenza.session import new_run_dir
from cadenza.sources.sinks import read_back, stage, write_table, write_tables
from cadenza.sources.tables import SCHEMAS, read_table

# Outdated or misspelt country names and their replacements.
COUNTRY_RENAMES = {"Macedonia": "Northern Macedonia", "Czech Republic": "Czechia",
                   "USSR": "Russian Federation", "Great Britian": "Great Britain"}
# Countries whose places are flagged and left unchanged.
RESTRICTED_COUNTRIES = ["Yugoslavia"]

DOC_COLUMNS = [f.name for f in SCHEMAS["band_docs"].fields]


def _t(spark, base_dir, name) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---------------------------------------------------------------- loading

def latest_documents(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` (by default all) of each band's document with the greatest ``fetched_at``.

    Only the named columns are read and shuffled; a job names all it needs in
    one call, so that they come from one document.

    A max over a struct led by ``fetched_at`` picks the newest document
    deterministically (the rest of the struct breaks ties) and aggregates
    on the map side, so a band fetched very often costs no extra shuffle.
    """
    wanted = columns or [c for c in DOC_COLUMNS if c not in ("band_id", "fetched_at")]
    best = docs.groupBy("band_id").agg(F.max(F.struct("fetched_at", *wanted)).alias("_doc"))
    found = best.select("band_id", "_doc.*")
    return found.select("band_id", *found.columns[2:], "fetched_at")


def band_docs_latest(spark: SparkSession, base_dir: str, *columns: str | Column) -> DataFrame:
    return latest_documents(_t(spark, base_dir, "band_docs"), *columns)


def load_band_docs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep each band's latest fetch, write it, and write the band ids unknown to the store."""
    run = new_run_dir(spark, "load_band_docs", out_dir)
    latest = stage(band_docs_latest(spark, base_dir), f"{run}/band_info")
    artist = _t(spark, base_dir, "artist").select(F.col("artist_id").alias("band_id"))
    write_table(latest.select("band_id", "band_name").join(artist, "band_id", "left_anti"),
                f"{run}/band_info_unknown_artist")
    return latest


LOAD_BAND_DOCS_SQL = """
SELECT band_id, band_name, place_of_origin, members, releases, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY band_id ORDER BY fetched_at DESC) AS rn FROM band_docs)
WHERE rn = 1
"""


def member_entries(latest: DataFrame) -> DataFrame:
    """One row per member entry: band, 1-based position, person id and name."""
    return latest.select("band_id", F.posexplode("members").alias("_pos", "_m")).select(
        "band_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_m.person_id").alias("person_id"), F.col("_m.name").alias("name"))


def clean_member_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member names with the disambiguation suffix (from the first ' (') removed."""
    entries = member_entries(band_docs_latest(spark, base_dir, "members"))
    return entries.withColumn("clean_name", cut_suffix("name"))


CLEAN_MEMBER_NAME_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
e AS (SELECT band_id, CAST(generate_subscripts(members, 1) AS INTEGER) AS position,
             unnest(members) AS m FROM l)
SELECT band_id, position, m.person_id AS person_id, m.name AS name,
       CASE WHEN strpos(m.name, ' (') > 0 THEN substr(m.name, 1, strpos(m.name, ' (') - 1)
            ELSE m.name END AS clean_name FROM e
"""


def person_band_counts(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("person_id").isNotNull()).groupBy("person_id")
            .agg(F.count_distinct("band_id").alias("bands")))


def member_other_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each band member also plays in another band."""
    entries = member_entries(band_docs_latest(spark, base_dir, "members"))
    pairs = entries.select("band_id", "person_id").distinct()
    counts = person_band_counts(entries)
    return (pairs.join(counts, "person_id", "left")
            .select("band_id", "person_id", F.coalesce("bands", F.lit(1)).cast("bigint").alias("bands"),
                    (F.coalesce("bands", F.lit(1)) > 1).alias("other_bands")))


MEMBER_OTHER_BANDS_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
e AS (SELECT DISTINCT band_id, unnest(members).person_id AS person_id FROM l),
c AS (SELECT person_id, count(DISTINCT band_id) AS bands FROM e GROUP BY person_id)
SELECT e.band_id, e.person_id, c.bands, c.bands > 1 AS other_bands FROM e JOIN c USING (person_id)
"""

_PROFILE_MEMBER = T.ArrayType(T.StructType([
    T.StructField("person_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("other_bands", T.BooleanType())]))


def band_profiles(latest: DataFrame) -> DataFrame:
    """One profile per band: origin and distinct members, cleaned and flagged."""
    entries = member_entries(latest)
    counts = person_band_counts(entries)
    first = (entries.groupBy("band_id", "person_id")
             .agg(F.min(F.struct("position", "name")).alias("_first")))
    flagged = first.join(counts, "person_id", "left").select(
        "band_id", F.struct(F.col("person_id"),
                            F.trim(cut_suffix(F.col("_first.name"))).alias("name"),
                            F.coalesce(F.col("bands") > 1, F.lit(False)).alias("other_bands"))
        .alias("m"))
    # Each band's list is rebuilt from its own entries, so it is bounded by its document.
    lists = flagged.groupBy("band_id").agg(F.array_sort(F.collect_list("m")).alias("_members"))
    return (latest.select("band_id", "band_name", "place_of_origin", "members")
            .join(lists, "band_id", "left")
            .select("band_id", "band_name", "place_of_origin",
                    F.when(F.col("members").isNull(), F.lit(None).cast(_PROFILE_MEMBER))
                    .when(F.size("members") == 0, F.array().cast(_PROFILE_MEMBER))
                    .otherwise(F.col("_members")).alias("members")))


def build_band_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one profile per documented band and return it."""
    run = new_run_dir(spark, "build_band_profiles", out_dir)
    profiles = band_profiles(
        band_docs_latest(spark, base_dir, "band_name", "place_of_origin", "members"))
    return stage(profiles, f"{run}/band_profiles")


BUILD_BAND_PROFILES_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
e AS (SELECT band_id, generate_subscripts(members, 1) AS pos, unnest(members) AS m FROM l),
c AS (SELECT m.person_id AS pid, count(DISTINCT band_id) AS bands FROM e GROUP BY 1),
f AS (SELECT band_id, m.person_id AS pid, arg_min(m.name, pos) AS name FROM e GROUP BY 1, 2),
p AS (SELECT f.band_id, list({{'person_id': f.pid,
          'name': trim(CASE WHEN strpos(f.name, ' (') > 0 THEN substr(f.name, 1, strpos(f.name, ' (') - 1)
                            ELSE f.name END),
          'other_bands': coalesce(c.bands > 1, false)}} ORDER BY f.pid) AS members
      FROM f LEFT JOIN c ON c.pid = f.pid GROUP BY f.band_id)
SELECT l.band_id, l.band_name, l.place_of_origin,
       CASE WHEN l.members IS NULL THEN NULL WHEN len(l.members) = 0 THEN CAST([] AS STRUCT(person_id BIGINT, name VARCHAR, other_bands BOOLEAN)[])
            ELSE p.members END AS members
FROM l LEFT JOIN p ON p.band_id = l.band_id
"""


def any_member_matches(spark: SparkSession, base_dir: str, text: str = "John") -> DataFrame:
    """Bands with a member whose name contains a text, case-sensitively."""
    latest = band_docs_latest(spark, base_dir, "band_name", "members")
    return matching_bands(latest, text).select("band_id", "band_name")


def matching_bands(latest: DataFrame, text: str) -> DataFrame:
    # Tested inside each document's member list: no explode, no shuffle.
    return latest.where(F.coalesce(F.exists("members", lambda m: m["name"].contains(text)),
                                   F.lit(False)))


ANY_MEMBER_MATCHES_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL})
SELECT band_id, band_name FROM l
WHERE coalesce(len(list_filter(members, lambda m: contains(m.name, 'John'))) > 0, false)
"""


def cascade_delete_bands(spark: SparkSession, base_dir: str, text: str = "John",
                         out_dir: str | None = None) -> DataFrame:
    """Delete bands with a matching member, with their albums, tracks and documents.

    Writes the four reduced tables and a row count per table, and returns
    one row per removed row.
    """
    run = new_run_dir(spark, "cascade_delete_bands", out_dir)
    targets = matching_bands(band_docs_latest(spark, base_dir, "members"), text).select("band_id")
    targets = stage(targets, f"{run}/target_bands")
    artist, album = _t(spark, base_dir, "artist"), _t(spark, base_dir, "album")
    track, docs = _t(spark, base_dir, "track"), _t(spark, base_dir, "band_docs")
    gone_albums = album.join(targets, album["artist_id"] == targets["band_id"], "left_semi")
    removed = union_all([
        artist.join(targets, artist["artist_id"] == targets["band_id"], "left_semi")
        .select(F.lit("artist").alias("table_name"), F.col("artist_id").alias("id")),
        gone_albums.select(F.lit("album").alias("table_name"), F.col("album_id").alias("id")),
        track.join(gone_albums.select("album_id"), "album_id", "left_semi")
        .select(F.lit("track").alias("table_name"), F.col("track_id").alias("id")),
        docs.join(targets, "band_id", "left_semi")
        .select(F.lit("band_docs").alias("table_name"), F.col("band_id").alias("id")),
    ])
    removed = stage(removed, f"{run}/removed_rows")
    kept = {
        "artist": remove_keys(artist, "artist_id", targets, "band_id"),
        "album": remove_keys(album, "artist_id", targets, "band_id"),
        "track": remove_keys(track, "album_id", gone_albums, "album_id"),
        "band_docs": remove_keys(docs, "band_id", targets, "band_id"),
    }
    paths = write_tables({name: (df, f"{run}/{name}") for name, df in kept.items()})
    counts = [read_back(spark, path, kept[name].schema).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, path in paths.items()]
    write_table(union_all(counts), f"{run}/remaining_row_counts")
    return removed


CASCADE_DELETE_BANDS_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
t AS (SELECT band_id FROM l WHERE coalesce(len(list_filter(members, lambda m: contains(m.name, 'John'))) > 0, false)),
al AS (SELECT album_id FROM album WHERE artist_id IN (SELECT band_id FROM t))
SELECT 'artist' AS table_name, artist_id AS id FROM artist WHERE artist_id IN (SELECT band_id FROM t)
UNION ALL SELECT 'album', album_id FROM al
UNION ALL SELECT 'track', track_id FROM track WHERE album_id IN (SELECT album_id FROM al)
UNION ALL SELECT 'band_docs', band_id FROM band_docs WHERE band_id IN (SELECT band_id FROM t)
"""


def rename_countries(spark: SparkSession, base_dir: str, renames: dict | None = None,
                     restricted=None, out_dir: str | None = None) -> DataFrame:
    """Replace an outdated country at the end of each place; flag restricted countries."""
    renames = COUNTRY_RENAMES if renames is None else renames
    restricted = RESTRICTED_COUNTRIES if restricted is None else restricted
    run = new_run_dir(spark, "rename_countries", out_dir)
    latest = band_docs_latest(spark, base_dir)
    parts = F.split(F.col("place_of_origin"), ", ", -1)
    last = F.element_at(parts, -1)
    lookup = F.create_map(*[F.lit(x) for kv in renames.items() for x in kv])
    new_last = F.try_element_at(lookup, last)
    is_restricted = last.isin(list(restricted))
    renamed = F.array_join(F.concat(F.slice(parts, 1, F.size(parts) - 1), F.array(new_last)), ", ")
    place = F.when(~is_restricted & new_last.isNotNull(), renamed).otherwise(F.col("place_of_origin"))
    updated = latest.withColumn("_new_place", place).withColumn(
        "restricted", F.coalesce(is_restricted, F.lit(False)))
    updated = stage(
        updated.select("band_id", "band_name", F.col("_new_place").alias("place_of_origin"),
                       "members", "releases", "fetched_at", "restricted",
                       F.coalesce(F.col("_new_place") != F.col("place_of_origin"), F.lit(False))
                       .alias("changed")),
        f"{run}/band_info")
    # The written table holds every band; the report those with a known place.
    return updated.where(F.col("place_of_origin").isNotNull()).select("band_id", "place_of_origin", "restricted", "changed")


RENAME_COUNTRIES_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
p AS (SELECT band_id, place_of_origin AS old, string_split(place_of_origin, ', ') AS parts FROM l
      WHERE place_of_origin IS NOT NULL),
q AS (SELECT *, parts[-1] AS last,
        CASE parts[-1] WHEN 'Macedonia' THEN 'Northern Macedonia' WHEN 'Czech Republic' THEN 'Czechia'
          WHEN 'USSR' THEN 'Russian Federation' WHEN 'Great Britian' THEN 'Great Britain' END AS nl FROM p)
SELECT band_id,
  CASE WHEN last <> 'Yugoslavia' AND nl IS NOT NULL
       THEN array_to_string(list_concat(parts[1:len(parts) - 1], [nl]), ', ') ELSE old END AS place_of_origin,
  last = 'Yugoslavia' AS restricted,
  (CASE WHEN last <> 'Yugoslavia' AND nl IS NOT NULL
       THEN array_to_string(list_concat(parts[1:len(parts) - 1], [nl]), ', ') ELSE old END) <> old AS changed
FROM q
"""


# ---------------------------------------------------------------- releases

def release_rows(latest: DataFrame) -> DataFrame:
    return latest.select("band_id", F.explode("releases").alias("r")).select(
        "band_id", F.col("r.release_id").alias("release_id"), F.col("r.title").alias("title"),
        F.col("r.is_master").alias("is_master"), F.col("r.genres").alias("genres"),
        F.col("r.tracklist").alias("tracklist"))


def tracklist_rows(latest: DataFrame) -> DataFrame:
    return release_rows(latest).select(
        "band_id", "release_id", F.posexplode("tracklist").alias("_pos", "_t")).select(
        "band_id", "release_id", (F.col("_pos") + 1).cast("int").alias("track_no"),
        F.col("_t.title").alias("title"), F.col("_t.duration").alias("duration"))


def popular_genres(spark: SparkSession, base_dir: str, min_releases: int = 7) -> DataFrame:
    """Genres attached to at least ``min_releases`` releases (each distinct element once)."""
    latest = band_docs_latest(spark, base_dir, F.col("releases.genres").alias("release_genres"))
    return (latest.select(F.explode("release_genres").alias("genres"))
            .select(F.explode(F.array_distinct("genres")).alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("releases"))
            .where(F.col("releases") >= min_releases))


POPULAR_GENRES_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
r AS (SELECT unnest(releases) AS r FROM l),
g AS (SELECT unnest(list_distinct(r.genres)) AS genre FROM r)
SELECT genre, count(*) AS releases FROM g GROUP BY genre HAVING count(*) >= 7
"""


def genre_songs(spark: SparkSession, base_dir: str, genre: str = "Rock",
                out_dir: str | None = None) -> DataFrame:
    """Write, as its own table, the tracklist songs of releases tagged with a genre."""
    run = new_run_dir(spark, "genre_songs", out_dir)
    latest = band_docs_latest(spark, base_dir, "releases")
    tagged = latest.select("band_id", F.explode("releases").alias("r")).where(
        F.coalesce(F.array_contains("r.genres", genre), F.lit(False)))
    songs = tagged.select("band_id", F.col("r.release_id").alias("release_id"),
                          F.posexplode("r.tracklist").alias("_pos", "_t")).select(
        "band_id", "release_id", (F.col("_pos") + 1).cast("int").alias("track_no"),
        F.col("_t.title").alias("title"))
    return stage(songs, f"{run}/genre_songs")


GENRE_SONGS_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
r AS (SELECT band_id, unnest(releases) AS r FROM l),
m AS (SELECT band_id, r.release_id AS release_id, r.tracklist AS tl FROM r
      WHERE coalesce(list_contains(r.genres, 'Rock'), false))
SELECT band_id, release_id, CAST(generate_subscripts(tl, 1) AS INTEGER) AS track_no,
       unnest(tl).title AS title FROM m
"""


def album_average_length(spark: SparkSession, base_dir: str, genre: str = "Jazz") -> DataFrame:
    """Mean known song length of each release tagged with a genre.

    The sum and count of parseable lengths are folded inside each release's
    tracklist array, so no explode or shuffle is needed.
    """
    rel = release_rows(band_docs_latest(spark, base_dir, "releases")).where(
        F.coalesce(F.array_contains("genres", genre), F.lit(False)))
    secs = F.filter(F.transform(F.coalesce("tracklist", F.array()),
                                lambda t: duration_seconds(t["duration"]).cast("bigint")),
                    lambda s: s.isNotNull())
    total = F.aggregate(secs, F.lit(0).cast("bigint"), lambda acc, s: acc + s)
    return rel.select("band_id", "release_id", "title",
                      F.when(F.size(secs) > 0, total.cast("double") / F.size(secs))
                      .alias("avg_seconds"))


_DUCK_SECONDS = DUCK_SECONDS

ALBUM_AVERAGE_LENGTH_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
r AS (SELECT band_id, unnest(releases) AS r FROM l),
m AS (SELECT band_id, r.release_id AS release_id, r.title AS title, r.tracklist AS tl FROM r
      WHERE coalesce(list_contains(r.genres, 'Jazz'), false)),
s AS (SELECT band_id, release_id, title,
        list_transform(coalesce(tl, []), lambda t: {_DUCK_SECONDS.format(x='t.duration')}) AS secs FROM m)
SELECT band_id, release_id, title,
  CASE WHEN len(list_filter(secs, lambda x: x IS NOT NULL)) > 0
       THEN list_sum(list_filter(secs, lambda x: x IS NOT NULL))::DOUBLE / len(list_filter(secs, lambda x: x IS NOT NULL)) END
  AS avg_seconds FROM s
"""


def timed_tracks(latest: DataFrame) -> DataFrame:
    return tracklist_rows(latest).withColumn("seconds", duration_seconds("duration"))


def extreme_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The longest and the shortest known, non-zero song length; ties to the lowest ids."""
    t = timed_tracks(band_docs_latest(spark, base_dir, "releases")).where(
        F.col("seconds").isNotNull() & (F.col("seconds") != 0))
    longest = F.max(F.struct(F.col("seconds"), -F.col("release_id"), -F.col("track_no"),
                             -F.col("band_id"), F.col("title"), F.col("band_id"),
                             F.col("release_id"), F.col("track_no")))
    shortest = F.min(F.struct("seconds", "release_id", "track_no", "band_id", "title"))
    both = t.agg(longest.alias("lo"), shortest.alias("sh"), F.count(F.lit(1)).alias("n"))

    def pick(kind: str, side: str) -> DataFrame:
        return both.where("n > 0").select(
            F.lit(kind).alias("kind"), *[F.col(f"{side}.{c}").alias(c) for c in
                                         ("band_id", "release_id", "track_no", "title", "seconds")])

    return pick("longest", "lo").unionByName(pick("shortest", "sh"))


EXTREME_SONGS_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
r AS (SELECT band_id, unnest(releases) AS r FROM l),
t AS (SELECT band_id, r.release_id AS release_id, r.tracklist AS tl FROM r),
e AS (SELECT band_id, release_id, CAST(generate_subscripts(tl, 1) AS INTEGER) AS track_no, unnest(tl) AS x FROM t),
s AS (SELECT band_id, release_id, track_no, x.title AS title, {_DUCK_SECONDS.format(x='x.duration')} AS seconds FROM e),
k AS (SELECT * FROM s WHERE seconds IS NOT NULL AND seconds <> 0)
SELECT * FROM (SELECT 'longest' AS kind, band_id, release_id, track_no, title, seconds FROM k
               ORDER BY seconds DESC, release_id, track_no, band_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'shortest', band_id, release_id, track_no, title, seconds FROM k
               ORDER BY seconds, release_id, track_no, band_id LIMIT 1)
"""


def explode_tracklists(spark: SparkSession, base_dir: str, seed: int = 0,
                       out_dir: str | None = None) -> DataFrame:
    """Song rows from every release tracklist, with new dense ids, seconds and a random price."""
    run = new_run_dir(spark, "explode_tracklists", out_dir)
    t = timed_tracks(band_docs_latest(spark, base_dir, "releases"))
    keyed = with_hashed_ids(t, "song_id", ["band_id", "release_id", "track_no"])
    songs = keyed.select("song_id", "band_id", "release_id", "track_no", "title",
                         F.col("seconds").cast("int").alias("seconds"),
                         random_cents(seed, ["band_id", "release_id", "track_no"]).alias("price"))
    return stage(songs, f"{run}/songs")


def albums_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each member name (as written), the summed album counts of the bands it plays in."""
    latest = band_docs_latest(spark, base_dir, "band_name", "members")
    counts = _t(spark, base_dir, "album").groupBy(F.col("artist_id").alias("band_id")).agg(
        F.count(F.lit(1)).alias("_n"))
    names = latest.select("band_id", F.explode(
        F.when(F.coalesce(F.size("members"), F.lit(0)) > 0,
               F.transform("members", lambda m: m["name"]))
        .otherwise(F.array("band_name"))).alias("name"))
    return (names.join(counts, "band_id", "left").groupBy("name")
            .agg(F.sum(F.coalesce("_n", F.lit(0))).cast("bigint").alias("albums")))


ALBUMS_PER_PERSON_SQL = f"""
WITH l AS ({LOAD_BAND_DOCS_SQL}),
c AS (SELECT artist_id AS band_id, count(*) AS n FROM album GROUP BY artist_id),
e AS (SELECT band_id, unnest(CASE WHEN coalesce(len(members), 0) > 0
                              THEN list_transform(members, lambda m: m.name) ELSE [band_name] END) AS name FROM l)
SELECT name, CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS albums FROM e LEFT JOIN c USING (band_id) GROUP BY name
"""


# ---------------------------------------------------------------- draws

_DRAW_SCHEMA = "draw int, band_id long, release_id long"


def draw_releases(spark: SparkSession, base_dir: str, n: int = 15, seed: int = 0,
                  out_dir: str | None = None) -> DataFrame:
    """n draws of a band with replacement; each takes that band's next unused master release.

    Bands are numbered densely and each draw picks number ``floor(u x bands) + 1``.
    Only each drawn band's first n masters can ever be taken, so the walk
    that decides which draw gets which release sees at most n x n rows,
    however large the document table is.
    """
    run = new_run_dir(spark, "draw_releases", out_dir)
    latest = band_docs_latest(spark, base_dir, "releases")
    # Any dense numbering makes the draws uniform; hash buckets need no global sort.
    numbered = with_hashed_ids(latest.select("band_id"), "_no", ["band_id"])
    bands = latest.select(F.count(F.lit(1))).scalar()
    draws = spark.range(1, n + 1).select(F.col("id").cast("int").alias("draw")).withColumn(
        "_no", (F.floor(uniform(seed, "draw") * bands) + 1).cast("bigint"))
    drawn = draws.join(numbered, "_no").select("draw", "band_id")
    masters = (latest.join(drawn.select("band_id").distinct(), "band_id", "left_semi")
               .select("band_id", F.posexplode("releases").alias("pos", "r"))
               .where(F.col("r.is_master") & F.col("r.release_id").isNotNull())
               .groupBy("band_id", F.col("r.release_id").alias("release_id"))
               .agg(F.min(F.struct("pos", "r.title", "r.genres")).alias("first"))
               .select("band_id", "release_id", "first.*"))
    first_masters = stage(top_n_per_group(masters, ["band_id"], [F.col("pos")], n).drop("_rank"),
                          f"{run}/candidate_releases")
    cands = (drawn.join(first_masters, "band_id")
             .select("draw", "band_id", "release_id", "pos").withColumn("_g", F.lit(0)))

    def resolve(pdf):
        # Walk the draws in order; each takes its band's first master not yet taken.
        taken_ids, out = set(), []
        firsts = {b: g.sort_values("pos")["release_id"].tolist()
                  for b, g in pdf.groupby("band_id")}
        for draw, band in pdf[["draw", "band_id"]].drop_duplicates().sort_values("draw").itertuples(
                index=False):
            for rid in firsts.get(band, []):
                if rid not in taken_ids:
                    taken_ids.add(rid)
                    out.append((int(draw), int(band), int(rid)))
                    break
        return pd.DataFrame(out, columns=["draw", "band_id", "release_id"])

    taken = cands.groupBy("_g").applyInPandas(resolve, _DRAW_SCHEMA)
    result = taken.join(first_masters, ["band_id", "release_id"]).select(
        "draw", "band_id", "release_id", "title", "genres")
    result = stage(result, f"{run}/drawn_releases")
    album = _t(spark, base_dir, "album")
    new_albums = with_dense_ids(result.select("draw", "title", F.col("band_id").alias("artist_id")),
                                "album_id", ["draw"], start=next_id_base(album, "album_id"))
    write_table(new_albums.select("album_id", "title", "artist_id"), f"{run}/album_appended")
    return result


def normalise_genres(releases: DataFrame, col: str = "genre") -> DataFrame:
    """Replace a one-name-or-list genre field (variant or JSON text) with ``genres``."""
    from cadenza.functions.genres import genre_list, genre_list_from_json

    is_text = dict(releases.dtypes)[col] == "string"
    fn = genre_list_from_json if is_text else genre_list
    return releases.withColumn("genres", fn(col))
