"""From the store to a normalised catalogue, plus song queries and random playlists.

The catalogue has bands, albums (one row per title, genre and band) and
songs, each with its own dense ids. The whole job (``store_to_catalogue``)
extracts music tracks, splits them 80/20 by album, normalises the larger
part, counts albums per band and ingests a random sample of albums from
the smaller part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.durations import ms_to_seconds
from cadenza.functions.randomness import hash_order, uniform
from cadenza.functions.text import matches_any_ci, name_key
from cadenza.operators.filters import compare_to_aggregate as compare_with
from cadenza.operators.filters import within_stddev as within_deviations
from cadenza.operators.joins import left_join_nulls_aside
from cadenza.operators.keys import next_id_base, with_hashed_ids
from cadenza.operators.quality import foreign_key_violations, row_counts, union_all
from cadenza.operators.ranking import top_n_per_group, top_one
from cadenza.operators.sampling import random_cents, random_rows
from cadenza.operators.sampling import split_by_group as split_groups
from cadenza.plans.store_edits import apply_changes
from cadenza.plans.store_reports import LENGTH_SQL
from cadenza.session import new_run_dir
from cadenza.sources.sinks import read_back, stage, write_table, write_tables
from cadenza.sources.tables import read_table

# Genres that hold video rather than music.
VIDEO_GENRES = ["TV Shows", "Drama", "Comedy", "Science Fiction", "Sci Fi & Fantasy"]
# Playlists that hold no music.
NON_MUSIC_PLAYLISTS = ["Movies", "TV Shows", "Audiobooks", "Music Videos"]
ALBUM_KEY = ["artist_name", "album_title"]


def _t(spark, base_dir, name) -> DataFrame:
    return read_table(spark, base_dir, name)


def track_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every track's length in whole seconds (milliseconds rounded half away from zero)."""
    return _t(spark, base_dir, "track").select("track_id",
                                               ms_to_seconds("milliseconds").alias("length"))


# ---------------------------------------------------------------- extract and split

def music_tracks(spark: SparkSession, base_dir: str, title_pattern: str | None = None,
                 excluded_genres=None, excluded_playlists=None) -> DataFrame:
    """Music tracks flattened to (artist, track, album, genre, whole seconds)."""
    excluded_genres = VIDEO_GENRES if excluded_genres is None else excluded_genres
    excluded_playlists = NON_MUSIC_PLAYLISTS if excluded_playlists is None else excluded_playlists
    genre = (_t(spark, base_dir, "genre").where(~matches_any_ci("name", excluded_genres))
             .select("genre_id", F.col("name").alias("genre_name")))
    playlist = _t(spark, base_dir, "playlist").where(
        F.col("name").isNotNull() & ~matches_any_ci("name", excluded_playlists))
    on_music = _t(spark, base_dir, "playlist_track").join(
        F.broadcast(playlist.select("playlist_id")), "playlist_id", "left_semi").select("track_id")
    album = _t(spark, base_dir, "album").select("album_id", F.col("title").alias("album_title"),
                                                "artist_id")
    artist = (_t(spark, base_dir, "artist").where(F.col("name").isNotNull())
              .select("artist_id", F.col("name").alias("artist_name")))
    track = _t(spark, base_dir, "track")
    if title_pattern:
        track = track.where(~F.col("name").ilike(title_pattern))
    # genre and playlist are fixed-size lookups; the rest is left to the planner.
    return (track.join(F.broadcast(genre), "genre_id")
            .join(on_music, "track_id", "left_semi")
            .join(album, "album_id").join(artist, "artist_id")
            .select("artist_name", "track_id", F.col("name").alias("track_name"), "album_title",
                    "album_id", "genre_name", ms_to_seconds("milliseconds").alias("seconds")))


def extract_music_tracks(spark: SparkSession, base_dir: str, title_pattern: str | None = None) -> DataFrame:
    """Music tracks, one staging row each, outside video genres and non-music playlists."""
    return music_tracks(spark, base_dir, title_pattern)


EXTRACT_MUSIC_TRACKS_SQL = """
SELECT ar.name AS artist_name, t.track_id, t.name AS track_name, al.title AS album_title,
       al.album_id, g.name AS genre_name,
       CAST(CASE WHEN t.milliseconds >= 0 THEN (t.milliseconds + 500) // 1000
                 ELSE -((-t.milliseconds + 500) // 1000) END AS INTEGER) AS seconds
FROM track t JOIN genre g ON g.genre_id = t.genre_id
JOIN album al ON al.album_id = t.album_id JOIN artist ar ON ar.artist_id = al.artist_id
WHERE ar.name IS NOT NULL
  AND lower(g.name) NOT IN ('tv shows', 'drama', 'comedy', 'science fiction', 'sci fi & fantasy')
  AND EXISTS (SELECT 1 FROM playlist_track pt JOIN playlist p ON p.playlist_id = pt.playlist_id
              WHERE pt.track_id = t.track_id AND p.name IS NOT NULL
                AND lower(p.name) NOT IN ('movies', 'tv shows', 'audiobooks', 'music videos'))
"""


def tracks_with_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every track with its album title and artist name, NULL where either is missing."""
    track = _t(spark, base_dir, "track").select("track_id", F.col("name").alias("track_name"),
                                                "album_id")
    album = _t(spark, base_dir, "album").select("album_id", F.col("title").alias("album_title"),
                                                "artist_id")
    artist = _t(spark, base_dir, "artist").select("artist_id", F.col("name").alias("artist_name"))
    with_album = left_join_nulls_aside(track, album, "album_id")
    return (left_join_nulls_aside(with_album, artist, "artist_id")
            .select("track_id", "track_name", "album_title", "artist_name"))


TRACKS_WITH_ARTISTS_SQL = """
SELECT t.track_id, t.name AS track_name, al.title AS album_title, ar.name AS artist_name
FROM track t LEFT JOIN album al ON al.album_id = t.album_id
LEFT JOIN artist ar ON ar.artist_id = al.artist_id
"""


def split_staged(staged: DataFrame, p: float, seed: int) -> DataFrame:
    return split_groups(staged, ALBUM_KEY, p, seed)


def split_by_group(spark: SparkSession, base_dir: str, p: float = 0.8, seed: int = 0,
                   out_dir: str | None = None) -> DataFrame:
    """Split staged music tracks by whole albums, exactly round(p x albums) in part 0."""
    run = new_run_dir(spark, "split_by_group", out_dir)
    staged = stage(music_tracks(spark, base_dir), f"{run}/temp_track")
    tagged = split_staged(staged, p, seed)
    tagged = stage(tagged, f"{run}/staged_tagged")
    write_tables({p: (tagged.where(f"part = {p}").drop("part"), f"{run}/staged_part_{p}")
                  for p in (0, 1)})
    return tagged.select("track_id", "artist_name", "album_title", "part")


# ---------------------------------------------------------------- normalise

def _keep_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return frames


def normalise(staged: DataFrame, keep_all=_keep_all) -> DataFrame:
    """Catalogue ids for staged rows: bands by name, albums by (title, genre, band), songs by row.

    Albums are numbered by (title, genre, band name), which is one-to-one
    with (title, genre, band id), so the three numberings do not depend on
    each other. ``keep_all({name: df})`` may materialise them side by side.
    """
    rows = staged.where(F.col("seconds") > 0).withColumnRenamed("artist_name", "band_name")
    ids = keep_all({
        "band_ids": with_hashed_ids(rows.select("band_name").distinct(), "band_id", ["band_name"]),
        "album_ids": with_hashed_ids(rows.select("album_title", "genre_name", "band_name").distinct(),
                                     "album_id_new", ["album_title", "genre_name", "band_name"]),
        "song_ids": with_hashed_ids(rows.select("track_id"), "song_id", ["track_id"]),
    })
    songs = (rows.join(ids["band_ids"], "band_name")
             .join(ids["album_ids"], ["album_title", "genre_name", "band_name"])
             .join(ids["song_ids"], "track_id"))
    return songs.select("track_id", "song_id", F.col("track_name").alias("song_title"),
                        F.col("seconds").alias("length"), F.col("album_id_new").alias("album_id"),
                        "album_title", "genre_name", "band_id", "band_name")


def catalogue_tables(songs: DataFrame) -> dict[str, DataFrame]:
    """The bands, albums and songs tables behind normalised song rows."""
    return {
        "bands": songs.select(F.col("band_id").alias("id"), F.col("band_name").alias("name"))
        .distinct().withColumn("no_albums", F.lit(0).cast("bigint")),
        "albums": songs.select(F.col("album_id").alias("id"), F.col("album_title").alias("title"),
                               F.col("genre_name").alias("genre"), F.col("band_id").alias("band"))
        .distinct(),
        "songs": songs.select(F.col("song_id").alias("id"), F.col("album_id").alias("album"),
                              F.col("song_title").alias("title"), "length",
                              F.col("band_id").alias("band")),
    }


def check_catalogue(tables: dict[str, DataFrame]) -> None:
    """Raise if a song points at an album or band that does not exist."""
    rows = row_counts(tables)
    bad = union_all([
        foreign_key_violations(tables[child], child, col, "id", tables[parent], "id", max(rows[child], rows[parent]))
        for child, col, parent in (("songs", "album", "albums"), ("songs", "band", "bands"), ("albums", "band", "bands"))
    ])
    found = bad.limit(5).collect()
    if found:
        raise ValueError(f"catalogue references broken: {found}")


def write_catalogue(spark, tables: dict[str, DataFrame], run: str, prefix: str = "") -> dict[str, DataFrame]:
    paths = write_tables({n: (df, f"{run}/{prefix}{n}") for n, df in tables.items()})
    return {n: read_back(spark, p, tables[n].schema) for n, p in paths.items()}


def normalise_catalogue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise staged music tracks into catalogue bands, albums and songs with new ids."""
    run = new_run_dir(spark, "normalise_catalogue", out_dir)
    # The staged rows feed three id steps; stage them once instead of re-joining six tables.
    staged = stage(music_tracks(spark, base_dir), f"{run}/temp_track")
    songs = stage(normalise(staged, lambda frames: write_catalogue(spark, frames, run, "step_")),
                  f"{run}/song_rows")
    tables = write_catalogue(spark, catalogue_tables(songs), run)
    check_catalogue(tables)
    return songs


# ---------------------------------------------------------------- counters

def band_album_counts(bands: DataFrame, albums: DataFrame) -> DataFrame:
    counts = albums.groupBy(F.col("band").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    return (bands.drop("no_albums").join(counts, "id", "left")
            .withColumn("no_albums", F.coalesce("_n", F.lit(0)).cast("bigint")).drop("_n"))


# ---------------------------------------------------------------- sampling

def eligible_albums(staged: DataFrame, lo: int, hi: int) -> DataFrame:
    return (staged.groupBy(*ALBUM_KEY).agg(F.count(F.lit(1)).alias("tracks"))
            .where(F.col("tracks").between(lo, hi)))


def pick_albums(eligible: DataFrame, k: int, seed: int) -> DataFrame:
    """k random album groups, not all of one artist when the pool allows.

    The draw ranks groups by a seeded hash. Only the k best-ranked groups
    (and at most one replacement) reach the driver, to decide the swap.
    """
    order = [hash_order(seed, *ALBUM_KEY)] + [F.col(c) for c in ALBUM_KEY]
    top = eligible.orderBy(*order).limit(k).collect()
    picked = [tuple(r[c] for c in ALBUM_KEY) for r in top]
    if k > 1 and picked and len({p[0] for p in picked}) == 1:
        other = (eligible.where(F.col("artist_name") != picked[0][0])
                 .orderBy(*order).limit(1).collect())
        if not other:
            raise ValueError("every eligible album belongs to one artist; cannot pick from two")
        if len(picked) == k:
            picked = picked[:-1]
        picked.append((other[0]["artist_name"], other[0]["album_title"]))
    spark = eligible.sparkSession
    keys = spark.createDataFrame(picked, "artist_name string, album_title string")
    # The key list holds at most k rows.
    return eligible.join(F.broadcast(keys), ALBUM_KEY, "left_semi")


def sample_albums(spark: SparkSession, base_dir: str, k: int = 4, lo: int = 4, hi: int = 25,
                  seed: int = 0) -> DataFrame:
    """k random staged albums of lo to hi tracks, not all from one artist."""
    eligible = eligible_albums(music_tracks(spark, base_dir), lo, hi)
    return pick_albums(eligible, k, seed).select("artist_name", "album_title", "tracks")


def ingest(catalogue: dict[str, DataFrame], staged_rows: DataFrame,
           keep_all=_keep_all) -> dict[str, DataFrame]:
    """New catalogue rows for staged albums: get or create bands, append albums and songs once.

    Returns the new bands, albums and songs and the bands with their
    counters bumped by one per appended album. Bands are found by name and
    albums by (title, genre, band name), so the three numberings of new
    rows are independent; ``keep_all`` may materialise them side by side.
    """
    rows = staged_rows.where(F.col("seconds") > 0).drop("album_id")
    bands, albums = catalogue["bands"], catalogue["albums"]
    named_albums = albums.join(bands.select(F.col("id").alias("band"), F.col("name").alias("band_name")),
                               "band")
    names = rows.select(F.col("artist_name").alias("name")).distinct()
    wanted = rows.select(F.col("album_title").alias("title"), F.col("genre_name").alias("genre"),
                         F.col("artist_name").alias("band_name")).distinct()
    album_key = ["title", "genre", "band_name"]
    made = keep_all({
        "created_bands": with_hashed_ids(names.join(bands.select("name"), "name", "left_anti"),
                                         "id", ["name"], start=next_id_base(bands, "id")),
        "created_albums": with_hashed_ids(wanted.join(named_albums.select(*album_key), album_key,
                                                      "left_anti"),
                                          "id", album_key, start=next_id_base(albums, "id")),
        "created_songs": with_hashed_ids(rows.select("track_id"), "song_id", ["track_id"],
                                         start=next_id_base(catalogue["songs"], "id")),
    })
    created = made["created_bands"]
    band_ids = bands.select("name", "id").unionByName(created.select("name", "id"))
    new_albums = made["created_albums"].join(
        band_ids.select(F.col("name").alias("band_name"), F.col("id").alias("band")), "band_name")
    album_ids = named_albums.select(*album_key, "id").unionByName(
        made["created_albums"].select(*album_key, "id"))
    songs = (rows.join(band_ids.select(F.col("name").alias("artist_name"), F.col("id").alias("band_id")),
                       "artist_name")
             .join(album_ids.select(F.col("title").alias("album_title"), F.col("genre").alias("genre_name"),
                                    F.col("band_name").alias("artist_name"), F.col("id").alias("album_id")),
                   ["album_title", "genre_name", "artist_name"])
             .join(made["created_songs"], "track_id"))
    changes = new_albums.select(F.col("band").alias("artist_id"), F.lit(1).alias("sign"))
    counters = bands.select(F.col("id").alias("artist_id"), "no_albums").unionByName(
        created.select(F.col("id").alias("artist_id"), F.lit(0).cast("bigint").alias("no_albums")))
    bumped = apply_changes(counters, changes)
    return {
        "new_bands": created.select("id", "name", F.lit(0).cast("bigint").alias("no_albums")),
        "new_albums": new_albums.select("id", "title", "genre", "band"),
        "new_songs": songs.select(F.col("song_id").alias("id"), F.col("album_id").alias("album"),
                                  F.col("track_name").alias("title"),
                                  F.col("seconds").alias("length"), F.col("band_id").alias("band")),
        "song_rows": songs.select("track_id", "song_id", F.col("track_name").alias("song_title"),
                                  F.col("seconds").alias("length"), "album_id", "album_title",
                                  "genre_name", "band_id", F.col("artist_name").alias("band_name")),
        "band_counters": bumped,
    }


def run_catalogue_job(spark: SparkSession, base_dir: str, p: float = 0.8, k: int = 4, lo: int = 4,
                      hi: int = 25, seed: int = 0, out_dir: str | None = None,
                      job: str = "store_to_catalogue"):
    """Run the whole store-to-catalogue job; return (ingested rows, final catalogue tables).

    Every step is written under one run folder and read back, so each is
    computed once and later steps (or retries) start from files.
    """
    run = new_run_dir(spark, job, out_dir)

    def keep_all(frames):
        return write_catalogue(spark, frames, run, "step_")

    staged = stage(music_tracks(spark, base_dir), f"{run}/temp_track")
    tagged = stage(split_staged(staged, p, seed), f"{run}/staged_tagged")
    part0 = tagged.where("part = 0").drop("part")
    part1 = tagged.where("part = 1").drop("part")
    songs = stage(normalise(part0, keep_all), f"{run}/song_rows")
    tables = catalogue_tables(songs)
    tables["bands"] = band_album_counts(tables["bands"], tables["albums"])
    catalogue = write_catalogue(spark, tables, run)
    check_catalogue(catalogue)
    picked = pick_albums(eligible_albums(part1, lo, hi), k, seed)
    picked_rows = part1.join(picked.select(*ALBUM_KEY), ALBUM_KEY, "left_semi")
    added = ingest(catalogue, picked_rows, keep_all)
    out = write_catalogue(spark, added, run, "ingest_")
    bands = (catalogue["bands"].drop("no_albums").unionByName(out["new_bands"].drop("no_albums"))
             .join(out["band_counters"].select(F.col("artist_id").alias("id"), "no_albums"), "id", "left"))
    final = write_catalogue(spark, {"bands": bands}, run, "final_")
    # Albums and songs only grow: the new rows, written above, become further files of their tables.
    for name in ("albums", "songs"):
        out[f"new_{name}"].write.mode("append").parquet(f"{run}/{name}")
        final[name] = read_back(spark, f"{run}/{name}", catalogue[name].schema)
    check_catalogue(final)
    return out, final


def ingest_sampled_albums(spark: SparkSession, base_dir: str, p: float = 0.8, k: int = 4,
                          lo: int = 4, hi: int = 25, seed: int = 0,
                          out_dir: str | None = None) -> DataFrame:
    """Ingest k sampled albums from the 20% part into the catalogue built from the 80%.

    Returns the appended song rows with their band and album ids.
    """
    out, _ = run_catalogue_job(spark, base_dir, p, k, lo, hi, seed, out_dir,
                                "ingest_sampled_albums")
    return out["song_rows"]


def store_to_catalogue(spark: SparkSession, base_dir: str, p: float = 0.8, k: int = 4,
                       lo: int = 4, hi: int = 25, seed: int = 0,
                       out_dir: str | None = None) -> DataFrame:
    """The whole store-to-catalogue job; returns the final bands with their album counters."""
    _, final = run_catalogue_job(spark, base_dir, p, k, lo, hi, seed, out_dir,
                                  "store_to_catalogue")
    return final["bands"].select(F.col("id").alias("band_id"), F.col("name").alias("band_name"),
                                 "no_albums")


# ---------------------------------------------------------------- song queries

def most_prolific_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one artist with the most albums (ties to the lowest id), with its count."""
    counts = _t(spark, base_dir, "album").groupBy("artist_id").agg(F.count(F.lit(1)).alias("albums"))
    best = top_one(counts, [F.col("albums").desc(), F.col("artist_id")])
    artist = _t(spark, base_dir, "artist").select("artist_id", "name")
    return best.join(artist, "artist_id", "left").select("artist_id", "name", "albums")


MOST_PROLIFIC_BAND_SQL = """
WITH c AS (SELECT artist_id, count(*) AS albums FROM album GROUP BY artist_id
           ORDER BY albums DESC, artist_id LIMIT 1)
SELECT c.artist_id, a.name, c.albums FROM c LEFT JOIN artist a ON a.artist_id = c.artist_id
"""


def shortest_album(spark: SparkSession, base_dir: str, band_name: str = "Various Artists") -> DataFrame:
    """A named artist's album with the fewest title bytes (ties to the lowest id).

    The name is bound as a value, so quotes or SQL text in it only fail to match.
    """
    artists = _t(spark, base_dir, "artist").where(name_key("name") == name_key(F.lit(band_name)))
    albums = _t(spark, base_dir, "album").join(artists.select("artist_id"), "artist_id", "left_semi")
    sized = albums.select("album_id", "title", F.octet_length("title").cast("int").alias("title_bytes"))
    return top_one(sized, [F.col("title_bytes"), F.col("album_id")])


SHORTEST_ALBUM_SQL = """
SELECT album_id, title, CAST(octet_length(encode(title)) AS INTEGER) AS title_bytes FROM album
WHERE artist_id IN (SELECT artist_id FROM artist WHERE lower(trim(name)) = 'various artists')
ORDER BY title_bytes, album_id LIMIT 1
"""


def compare_to_aggregate(spark: SparkSession, base_dir: str, rel: str = ">", agg: str = "AVG") -> DataFrame:
    """Songs whose whole-second length compares by ``rel`` to the AVG, MIN or MAX length."""
    return compare_with(track_lengths(spark, base_dir), "length", rel, agg)


_LEN = LENGTH_SQL

COMPARE_TO_AGGREGATE_SQL = f"""
WITH s AS (SELECT track_id, {_LEN} AS length FROM track)
SELECT track_id, length FROM s WHERE length > (SELECT avg(length) FROM s)
"""


def within_stddev(spark: SparkSession, base_dir: str, k: float = 2) -> DataFrame:
    """Songs within k population standard deviations of the mean length."""
    return within_deviations(track_lengths(spark, base_dir), "length", k)


WITHIN_STDDEV_SQL = f"""
WITH s AS (SELECT track_id, {_LEN} AS length FROM track)
SELECT track_id, length FROM s
WHERE length BETWEEN (SELECT avg(length) - 2 * stddev_pop(length) FROM s)
                 AND (SELECT avg(length) + 2 * stddev_pop(length) FROM s)
"""


def bands_in_genre(spark: SparkSession, base_dir: str, genre: str = "Rock") -> DataFrame:
    """Artists with an album in a genre, with all their albums and those in the genre."""
    g = _t(spark, base_dir, "genre").where(F.lower("name") == genre.lower()).select("genre_id")
    in_genre = (_t(spark, base_dir, "track").join(F.broadcast(g), "genre_id", "left_semi")
                .select("album_id").distinct().withColumn("_in", F.lit(1)))
    album = _t(spark, base_dir, "album").select("album_id", "artist_id")
    per_artist = (album.join(in_genre, "album_id", "left").groupBy("artist_id")
                  .agg(F.count(F.lit(1)).alias("no_albums"),
                       F.count("_in").alias("genre_albums"))
                  .where(F.col("genre_albums") > 0))
    artist = _t(spark, base_dir, "artist").select("artist_id", "name")
    return per_artist.join(artist, "artist_id").select("artist_id", "name", "no_albums",
                                                       "genre_albums")


BANDS_IN_GENRE_SQL = """
WITH g AS (SELECT DISTINCT album_id FROM track WHERE genre_id IN
           (SELECT genre_id FROM genre WHERE lower(name) = 'rock')),
c AS (SELECT a.artist_id, count(*) AS no_albums, count(g.album_id) AS genre_albums
      FROM album a LEFT JOIN g ON g.album_id = a.album_id GROUP BY a.artist_id)
SELECT c.artist_id, ar.name, c.no_albums, c.genre_albums FROM c JOIN artist ar ON ar.artist_id = c.artist_id
WHERE c.genre_albums > 0
"""


def album_price(spark: SparkSession, base_dir: str, title: str = "Greatest Hits") -> DataFrame:
    """Exact total price of the tracks on every album with a title (case and trailing spaces ignored)."""
    key = F.rtrim(F.lower(F.lit(title)))
    albums = _t(spark, base_dir, "album").where(F.rtrim(F.lower("title")) == key).select("album_id")
    tracks = _t(spark, base_dir, "track").join(albums, "album_id", "left_semi")
    return tracks.groupBy(F.lit(title).alias("title")).agg(
        F.sum("unit_price").cast("decimal(20,2)").alias("price"))


ALBUM_PRICE_SQL = """
SELECT 'Greatest Hits' AS title, CAST(sum(unit_price) AS DECIMAL(20,2)) AS price FROM track
WHERE album_id IN (SELECT album_id FROM album WHERE rtrim(lower(title), ' ') = 'greatest hits')
HAVING count(*) > 0
"""


# ---------------------------------------------------------------- random playlists and prices

def random_prices(spark: SparkSession, base_dir: str, lo: float = 1.0, hi: float = 5.0,
                  seed: int = 0) -> DataFrame:
    """A random price in [lo, hi], in cents, for every track, keyed by seed and track id."""
    track = _t(spark, base_dir, "track").select("track_id")
    return track.select("track_id", random_cents(seed, ["track_id"], lo, hi).alias("price"))


def random_playlist(spark: SparkSession, base_dir: str, threshold: int = 180, size: int = 10,
                    seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """A new playlist of up to ``size`` random tracks, each shorter than ``threshold`` seconds."""
    run = new_run_dir(spark, "random_playlist", out_dir)
    eligible = track_lengths(spark, base_dir).where(F.col("length") < threshold)
    picked = random_rows(eligible, "track_id", size, seed)
    new_id = next_id_base(_t(spark, base_dir, "playlist"), "playlist_id") + 1
    items = picked.select(new_id.alias("playlist_id"), "track_id", "length")
    items = stage(items, f"{run}/playlist_items")
    # The header exists even if no track qualifies.
    header = spark.range(1).select(new_id.alias("playlist_id"), F.lit(threshold).alias("thresh"))
    write_table(header, f"{run}/playlist_header")
    return items


def random_size_playlists(spark: SparkSession, base_dir: str, requests: DataFrame,
                          max_size: int = 25, seed: int = 0,
                          out_dir: str | None = None) -> DataFrame:
    """One random playlist per request (request_id, thresh) of size round(max_size x u).

    Each request behaves as ``random_playlist`` with its threshold and size:
    it takes the first tracks under its threshold in the seeded track order.
    Lengths are grouped into blocks of 1, 2, 4, 8 ... seconds, each keeping its
    first ``max_size`` tracks. All lengths under a threshold are made up of at most
    one block per size, so a distinct threshold meets a few blocks through an equi-join,
    and requests then take their share by threshold. The work over tracks does not
    grow with the number of requests.
    """
    run = new_run_dir(spark, "random_size_playlists", out_dir)
    sized = stage(requests.select(
        F.col("request_id").cast("bigint"), F.col("thresh").cast("bigint").alias("thresh"),
        F.round(F.lit(max_size) * uniform(seed, "request_id"), 0).cast("int").alias("size")),
        f"{run}/requests")
    order = [hash_order(seed, "track_id"), F.col("track_id")]
    levels = F.explode(F.sequence(F.lit(0), F.lit(31))).alias("_level")
    block = F.expr("shiftright(length, _level)").cast("bigint")
    lengths = track_lengths(spark, base_dir).where("length >= 0")
    shortlist = top_n_per_group(lengths, ["length"], order, max_size).drop("_rank")
    blocks = top_n_per_group(shortlist.select("*", levels).withColumn("_block", block),
                             ["_level", "_block"], order, max_size).drop("_rank")
    # Every set bit of a threshold stands for one block just below it.
    capped = F.least("thresh", F.lit((1 << 32) - 1))
    wanted = (sized.where("size > 0 and thresh > 0").select("thresh").distinct()
              .select("thresh", capped.alias("_cap"), levels)
              .withColumn("_block", F.expr("shiftright(_cap, _level)") - 1)
              .where(F.col("_block") % 2 == 0).drop("_cap"))
    ranked = top_n_per_group(wanted.join(blocks, ["_level", "_block"]), ["thresh"], order, max_size)
    items = (sized.join(ranked, "thresh").where(F.col("_rank") <= F.col("size"))
             .select("request_id", "track_id", "length"))
    return stage(items, f"{run}/playlist_items")
