"""Reports over the music store: catalogue lookups, credits, customers and sales.

Each job takes ``(spark, base_dir, ...)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame. The ``*_SQL`` constants state
the same results in DuckDB SQL over the same tables; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.durations import ms_to_seconds
from cadenza.functions.text import contains_ci, email_domain, matches_any_ci
from cadenza.operators.filters import pattern_exclude as exclude_pattern
from cadenza.operators.joins import anti_join, left_join_nulls_aside, semi_join
from cadenza.operators.keys import global_rank, with_dense_ids
from cadenza.operators.ranking import arg_max_per_group, nth_highest, top_with_ties
from cadenza.sources.tables import read_table

# Markers that make an artist entry a joint credit, and entries that carry a
# marker but are one act.
CREDIT_MARKERS = ["&", "Feat.", "/"]
CREDIT_EXCEPTIONS = ["Ensemble of Many & Friends"]
# Delimiters that separate the names inside a joint credit.
CREDIT_DELIMITERS = [" & ", " Feat. ", ", ", "/"]
# Media type names of the store, by id; the non-audio ones lack "audio".
MEDIA_TYPES = {1: "MPEG audio file", 2: "AAC audio file", 3: "MPEG-4 video file"}


def _t(spark, base_dir, name) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---------------------------------------------------------------- catalogue

def tracks_with_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each track's name with its album's title (tracks without a known album drop out)."""
    track = _t(spark, base_dir, "track").select("track_id", F.col("name").alias("track_name"),
                                                "album_id")
    album = _t(spark, base_dir, "album").select("album_id", F.col("title").alias("album_title"))
    return track.join(album, "album_id").select("track_id", "track_name", "album_title")


TRACKS_WITH_ALBUMS_SQL = """
SELECT t.track_id, t.name AS track_name, a.title AS album_title
FROM track t JOIN album a ON t.album_id = a.album_id
"""


def _is_joint_credit(markers=None, exceptions=None):
    """Whether ``name`` holds a credit marker (ignoring case) and is no exception."""
    markers = CREDIT_MARKERS if markers is None else markers
    exceptions = CREDIT_EXCEPTIONS if exceptions is None else exceptions
    has_marker = F.lit(False)
    for m in markers:
        has_marker = has_marker | contains_ci("name", m)
    return has_marker & ~matches_any_ci("name", exceptions)


def joint_credit_rows(artist: DataFrame, markers=None, exceptions=None) -> DataFrame:
    """Artist entries whose name holds a credit marker (ignoring case), minus exceptions."""
    return artist.where(F.col("name").isNotNull() & _is_joint_credit(markers, exceptions))


def collaboration_credits(spark: SparkSession, base_dir: str, markers=None,
                          exceptions=None) -> DataFrame:
    """Artist entries that are joint credits ('&', 'Feat.' or '/'), minus exceptions."""
    artist = _t(spark, base_dir, "artist")
    return joint_credit_rows(artist, markers, exceptions).select("artist_id", "name")


COLLABORATION_CREDITS_SQL = """
SELECT artist_id, name FROM artist
WHERE name IS NOT NULL
  AND (lower(name) LIKE '%&%' OR lower(name) LIKE '%feat.%' OR lower(name) LIKE '%/%')
  AND lower(name) <> lower('Ensemble of Many & Friends')
"""


def collaboration_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums whose artist entry is a joint credit."""
    album = _t(spark, base_dir, "album")
    credits = joint_credit_rows(_t(spark, base_dir, "artist"))
    return semi_join(album, credits, "artist_id", "artist_id").select("album_id", "title",
                                                                       "artist_id")


COLLABORATION_ALBUMS_SQL = f"""
SELECT album_id, title, artist_id FROM album
WHERE artist_id IN (SELECT artist_id FROM ({COLLABORATION_CREDITS_SQL}))
"""


def split_credit_names(artist: DataFrame, delimiters=None) -> DataFrame:
    """Individual credited names: joint credits split at every delimiter at once, others whole."""
    delimiters = CREDIT_DELIMITERS if delimiters is None else delimiters
    pattern = "|".join(_regex_literal(d) for d in delimiters)
    pieces = F.filter(F.transform(F.split("name", pattern), lambda p: F.trim(p)), lambda p: p != "")
    names = F.when(_is_joint_credit(), pieces).otherwise(F.array(F.trim("name")))
    return artist.where(F.col("name").isNotNull()).select("artist_id", F.explode(names).alias("name")).distinct()


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def split_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (artist id, individual name) from solo and joint credits."""
    return split_credit_names(_t(spark, base_dir, "artist"))


SPLIT_CREDITS_SQL = f"""
WITH credits AS ({COLLABORATION_CREDITS_SQL}),
pieces AS (
  SELECT artist_id, trim(p) AS name
  FROM credits, unnest(regexp_split_to_array(name, ' & | Feat\\. |, |/')) AS u(p)
),
solo AS (
  SELECT artist_id, trim(name) AS name FROM artist
  WHERE name IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM credits)
)
SELECT DISTINCT artist_id, name FROM pieces WHERE name <> ''
UNION
SELECT DISTINCT artist_id, name FROM solo
"""


def credited_artist_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (individual name, album title) pairs."""
    names = split_credits(spark, base_dir)
    album = _t(spark, base_dir, "album").select("artist_id", "title")
    return names.join(album, "artist_id").select("name", "title").distinct()


CREDITED_ARTIST_ALBUMS_SQL = f"""
SELECT DISTINCT s.name, a.title FROM ({SPLIT_CREDITS_SQL}) s JOIN album a ON a.artist_id = s.artist_id
"""


def pattern_exclude(spark: SparkSession, base_dir: str, pattern: str = "% Queen %") -> DataFrame:
    """Tracks whose composer does not match a LIKE pattern; NULL composers drop out."""
    track = _t(spark, base_dir, "track").select("track_id", "composer")
    return exclude_pattern(track, "composer", pattern)


PATTERN_EXCLUDE_SQL = """
SELECT track_id, composer FROM track WHERE composer IS NOT NULL AND NOT (composer ILIKE '% Queen %')
"""


def duration_between(spark: SparkSession, base_dir: str, lo: int = 275, hi: int = 400) -> DataFrame:
    """Tracks lasting lo to hi seconds inclusive, compared in exact milliseconds."""
    track = _t(spark, base_dir, "track").select("track_id", "milliseconds")
    return track.where(F.col("milliseconds").between(lo * 1000, hi * 1000))


DURATION_BETWEEN_SQL = """
SELECT track_id, milliseconds FROM track WHERE milliseconds BETWEEN 275000 AND 400000
"""


def non_audio_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks whose media type name lacks 'audio', with their album titles."""
    # The media lookup is fixed, so the ids become a literal filter that reaches the scan.
    non_audio = [k for k, name in MEDIA_TYPES.items() if "audio" not in name.lower()]
    track = _t(spark, base_dir, "track").select("track_id", F.col("name").alias("track_name"),
                                                "album_id", "media_type_id")
    album = _t(spark, base_dir, "album").select("album_id", F.col("title").alias("album_title"))
    video = track.where(F.col("media_type_id").isin(non_audio))
    return video.join(album, "album_id").select("track_id", "track_name", "album_title")


NON_AUDIO_TRACKS_SQL = """
SELECT t.track_id, t.name AS track_name, a.title AS album_title
FROM track t JOIN album a ON t.album_id = a.album_id WHERE t.media_type_id = 3
"""


def playlist_tracks(spark: SparkSession, base_dir: str, text: str = "Classic") -> DataFrame:
    """Tracks of playlists whose name contains a text, with album, composer and genre."""
    playlist = _t(spark, base_dir, "playlist").where(contains_ci("name", text))
    pt = _t(spark, base_dir, "playlist_track")
    track = _t(spark, base_dir, "track").select("track_id", F.col("name").alias("track_name"),
                                                "album_id", "genre_id", "composer")
    album = _t(spark, base_dir, "album").select("album_id", F.col("title").alias("album_title"))
    genre = _t(spark, base_dir, "genre").select("genre_id", F.col("name").alias("genre_name"))
    # The playlist and genre lookups are fixed-size tables.
    items = pt.join(F.broadcast(playlist.select("playlist_id")), "playlist_id", "left_semi")
    return (items.join(track, "track_id").join(album, "album_id")
            .join(F.broadcast(genre), "genre_id")
            .select("playlist_id", "track_id", "track_name", "album_title", "composer",
                    "genre_name"))


PLAYLIST_TRACKS_SQL = """
SELECT pt.playlist_id, t.track_id, t.name AS track_name, a.title AS album_title, t.composer,
       g.name AS genre_name
FROM playlist p JOIN playlist_track pt ON p.playlist_id = pt.playlist_id
JOIN track t ON t.track_id = pt.track_id JOIN album a ON a.album_id = t.album_id
JOIN genre g ON g.genre_id = t.genre_id
WHERE lower(p.name) LIKE '%classic%'
"""


def tracks_in_genres(spark: SparkSession, base_dir: str, names=None) -> DataFrame:
    """Title and price of the tracks in a set of genres (names ignore case)."""
    names = ["Sci Fi & Fantasy", "Science Fiction"] if names is None else names
    genre = _t(spark, base_dir, "genre").where(matches_any_ci("name", names))
    track = _t(spark, base_dir, "track")
    return (track.join(F.broadcast(genre.select("genre_id")), "genre_id", "left_semi")
            .select("track_id", F.col("name").alias("title"), F.col("unit_price").alias("price")))


TRACKS_IN_GENRES_SQL = """
SELECT track_id, name AS title, unit_price AS price FROM track
WHERE genre_id IN (SELECT genre_id FROM genre
                   WHERE lower(name) IN ('sci fi & fantasy', 'science fiction'))
"""


def composer_ranking(spark: SparkSession, base_dir: str, names=None) -> DataFrame:
    """Track counts per composer within genres, with a competition rank."""
    names = ["Metal", "Heavy Metal"] if names is None else names
    genre = _t(spark, base_dir, "genre").where(matches_any_ci("name", names))
    track = _t(spark, base_dir, "track").where(F.col("composer").isNotNull())
    counts = (track.join(F.broadcast(genre.select("genre_id")), "genre_id", "left_semi")
              .groupBy("composer").agg(F.count(F.lit(1)).alias("tracks")))
    return global_rank(counts, "tracks", "position").select("composer", "tracks", "position")


COMPOSER_RANKING_SQL = """
WITH c AS (
  SELECT composer, count(*) AS tracks FROM track
  WHERE composer IS NOT NULL AND genre_id IN
    (SELECT genre_id FROM genre WHERE lower(name) IN ('metal', 'heavy metal'))
  GROUP BY composer)
SELECT composer, tracks, CAST(rank() OVER (ORDER BY tracks DESC) AS INTEGER) AS position FROM c
"""


def title_search(spark: SparkSession, base_dir: str, text: str = "Velvet") -> DataFrame:
    """Tracks whose title contains a text (ignoring case), ranked by title then id."""
    track = _t(spark, base_dir, "track").where(contains_ci("name", text)).select("track_id",
                                                                                  "name")
    return (with_dense_ids(track, "_pos", ["name", "track_id"])
            .select("track_id", "name", F.col("_pos").cast("int").alias("position")))


TITLE_SEARCH_SQL = """
SELECT track_id, name,
       CAST(row_number() OVER (ORDER BY name COLLATE "C", track_id) AS INTEGER) AS position
FROM track WHERE contains(lower(name), 'velvet')
"""


def composer_search(spark: SparkSession, base_dir: str, pattern: str = "%John %") -> DataFrame:
    """Distinct tracks whose composer matches a LIKE pattern, ranked by title then id."""
    track = (_t(spark, base_dir, "track").where(F.col("composer").ilike(pattern))
             .select("track_id", "name", "composer").distinct())
    return (with_dense_ids(track, "_pos", ["name", "track_id"])
            .select("track_id", "name", "composer", F.col("_pos").cast("int").alias("position")))


COMPOSER_SEARCH_SQL = """
SELECT track_id, name, composer,
       CAST(row_number() OVER (ORDER BY name COLLATE "C", track_id) AS INTEGER) AS position
FROM (SELECT DISTINCT track_id, name, composer FROM track WHERE composer ILIKE '%John %')
"""


def _title_buckets(named: DataFrame, bucket_names: int, most_buckets: int) -> DataFrame:
    """Into how many buckets the names of each title are dealt."""
    needed = F.ceil(F.count(F.lit(1)) / bucket_names)
    return named.groupBy("title").agg(F.least(needed, F.lit(most_buckets)).cast("int").alias("_buckets"))


def shared_album_titles(spark: SparkSession, base_dir: str, bucket_names: int = 4000,
                        most_buckets: int = 32) -> DataFrame:
    """Pairs of different artist names sharing an album title, each pair once.

    The self-join works on distinct (title, name) rows. A title's names are
    hashed into buckets of about ``bucket_names``, as many as its own number of
    names asks for, and every pair of buckets is joined on its own, so the pairs
    of a title such as 'Greatest Hits' spread over many tasks. A name is sent once
    for each bucket of its title; ``most_buckets`` keeps that in proportion to the names.
    """
    album = _t(spark, base_dir, "album").select("title", "artist_id")
    artist = _t(spark, base_dir, "artist").where(F.col("name").isNotNull()).select(
        "artist_id", "name")
    named = album.join(artist, "artist_id").select("title", "name").distinct()
    sizes = _title_buckets(named, bucket_names, most_buckets)
    own = F.pmod(F.xxhash64("name"), F.col("_buckets")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))
    tagged = named.join(sizes, "title")
    a = tagged.select("title", F.col("name").alias("first_artist"), own.alias("_i"), others.alias("_j"))
    b = tagged.select("title", F.col("name").alias("second_artist"), others.alias("_i"), own.alias("_j"))
    return (a.join(b, ["title", "_i", "_j"]).where("first_artist > second_artist")
            .select("first_artist", "second_artist", "title"))


SHARED_ALBUM_TITLES_SQL = """
WITH n AS (SELECT DISTINCT al.title, ar.name FROM album al JOIN artist ar ON al.artist_id = ar.artist_id
           WHERE ar.name IS NOT NULL)
SELECT DISTINCT a.name AS first_artist, b.name AS second_artist, a.title
FROM n a JOIN n b ON a.title = b.title AND a.name COLLATE "C" > b.name COLLATE "C"
"""


def latest_rows(spark: SparkSession, base_dir: str, n: int = 10, span: int | None = None) -> DataFrame:
    """The n tracks with the largest ids, or those within ``span`` of the maximum id."""
    track = _t(spark, base_dir, "track").select("track_id", "name")
    if span is None:
        return track.orderBy(F.col("track_id").desc()).limit(n)
    top = track.select(F.max("track_id")).scalar()
    return track.where(F.col("track_id") > top - F.lit(span))


LATEST_ROWS_SQL = "SELECT track_id, name FROM track ORDER BY track_id DESC LIMIT 10"


# ---------------------------------------------------------------- credits and composers

def _credited_track_counts(spark, base_dir) -> DataFrame:
    track = _t(spark, base_dir, "track").where(F.col("composer").isNotNull())
    artist = _t(spark, base_dir, "artist").where(F.col("name").isNotNull())
    # Counting tracks per composer key first keeps a prolific composer from
    # becoming a hot join key.
    per_key = track.groupBy(F.lower("composer").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    matched = artist.select("artist_id", F.lower("name").alias("_key")).join(per_key, "_key")
    names = split_credit_names(artist)
    return (matched.join(names, "artist_id").groupBy("name")
            .agg(F.sum("_n").cast("bigint").alias("tracks")))


def tracks_per_credited_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks per individually credited name, matching composer to artist entry."""
    return _credited_track_counts(spark, base_dir)


TRACKS_PER_CREDITED_ARTIST_SQL = f"""
SELECT s.name, count(*) AS tracks
FROM track t JOIN artist a ON lower(t.composer) = lower(a.name)
JOIN ({SPLIT_CREDITS_SQL}) s ON s.artist_id = a.artist_id
GROUP BY s.name
"""


def second_most_credited_artist(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Credited names at the n-th highest distinct track count."""
    return nth_highest(_credited_track_counts(spark, base_dir), "tracks", n)


SECOND_MOST_CREDITED_ARTIST_SQL = f"""
WITH c AS ({TRACKS_PER_CREDITED_ARTIST_SQL}),
v AS (SELECT DISTINCT tracks FROM c ORDER BY tracks DESC LIMIT 2)
SELECT name, tracks FROM c
WHERE tracks = (SELECT CASE WHEN count(*) = 2 THEN min(tracks) END FROM v)
"""


def composer_average_duration(spark: SparkSession, base_dir: str, genre: str = "Rock",
                              min_tracks: int = 7) -> DataFrame:
    """Mean seconds per composer with at least ``min_tracks`` tracks in a genre, longest first."""
    g = _t(spark, base_dir, "genre").where(F.lower("name") == genre.lower())
    track = _t(spark, base_dir, "track").where(F.col("composer").isNotNull())
    stats = (track.join(F.broadcast(g.select("genre_id")), "genre_id", "left_semi")
             .groupBy("composer")
             .agg(F.count(F.lit(1)).alias("tracks"),
                  F.sum(F.col("milliseconds").cast("bigint")).alias("_ms"))
             .where(F.col("tracks") >= min_tracks))
    # Mean milliseconds rounded half away from zero, in exact integer arithmetic.
    rounded_ms = F.expr("IF(_ms >= 0, (2 * _ms + tracks) div (2 * tracks), "
                        "-((2 * (-_ms) + tracks) div (2 * tracks)))")
    mean = F.col("_ms").cast("double") / F.col("tracks")
    out = stats.select("composer", "tracks",
                       (rounded_ms.cast("decimal(14,0)") / 1000).cast("decimal(14,3)")
                       .alias("avg_seconds"), mean.alias("_mean"))
    return (with_dense_ids(out, "_pos", [F.col("_mean").desc(), F.col("composer")])
            .select("composer", "tracks", "avg_seconds", F.col("_pos").cast("int").alias("position")))


COMPOSER_AVERAGE_DURATION_SQL = """
WITH s AS (
  SELECT composer, count(*) AS tracks, sum(milliseconds::BIGINT) AS ms FROM track
  WHERE composer IS NOT NULL AND genre_id IN (SELECT genre_id FROM genre WHERE lower(name) = 'rock')
  GROUP BY composer HAVING count(*) >= 7)
SELECT composer, tracks,
       CAST(round(ms::DECIMAL(38,3) / tracks / 1000, 3) AS DECIMAL(14,3)) AS avg_seconds,
       CAST(row_number() OVER (ORDER BY ms::DOUBLE / tracks DESC, composer COLLATE "C") AS INTEGER)
         AS position
FROM s
"""


# ---------------------------------------------------------------- customers

def _domain_rows(spark, base_dir) -> DataFrame:
    return _t(spark, base_dir, "shopper").select("customer_id", email_domain("email").alias("domain"))


def email_domain_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's e-mail domain label."""
    return _domain_rows(spark, base_dir)


EMAIL_DOMAIN_SQL = """
SELECT customer_id,
  CASE WHEN email IS NULL THEN NULL
       WHEN strpos(CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE email END, '.') > 0
       THEN split_part(CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE email END, '.', 1)
       ELSE '' END AS domain
FROM shopper
"""


def email_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct e-mail domain labels."""
    return _domain_rows(spark, base_dir).select("domain").distinct()


EMAIL_DOMAINS_SQL = f"SELECT DISTINCT domain FROM ({EMAIL_DOMAIN_SQL})"


def customers_per_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per e-mail domain label (country suffixes merge)."""
    return (_domain_rows(spark, base_dir).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("customers")))


CUSTOMERS_PER_DOMAIN_SQL = f"SELECT domain, count(*) AS customers FROM ({EMAIL_DOMAIN_SQL}) GROUP BY domain"


def customer_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer cities, compared exactly."""
    return _t(spark, base_dir, "shopper").select("city").distinct()


CUSTOMER_CITIES_SQL = "SELECT DISTINCT city FROM shopper"


def stateless_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries with at least one customer lacking a state."""
    return _t(spark, base_dir, "shopper").where(F.col("state").isNull()).select("country").distinct()


STATELESS_COUNTRIES_SQL = "SELECT DISTINCT country FROM shopper WHERE state IS NULL"


def us_customers_without_state(spark: SparkSession, base_dir: str, country: str = "USA") -> DataFrame:
    """Number of customers in a country with no state."""
    s = _t(spark, base_dir, "shopper")
    return s.agg(F.count_if((F.col("country") == country) & F.col("state").isNull())
                 .cast("bigint").alias("customers"))


US_CUSTOMERS_WITHOUT_STATE_SQL = """
SELECT count(*) FILTER (WHERE country = 'USA' AND state IS NULL) AS customers FROM shopper
"""


def employees_without_customers(spark: SparkSession, base_dir: str,
                                null_aware: bool = False) -> DataFrame:
    """Employees who support no customer (SQL NOT IN semantics with ``null_aware``)."""
    staff = _t(spark, base_dir, "staff").select("employee_id", "last_name", "first_name")
    shopper = _t(spark, base_dir, "shopper")
    return anti_join(staff, shopper, "employee_id", "support_rep_id", null_aware=null_aware)


EMPLOYEES_WITHOUT_CUSTOMERS_SQL = """
SELECT employee_id, last_name, first_name FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM shopper c WHERE c.support_rep_id = s.employee_id)
"""


def reps_without_local_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with customers, none of whom lives in the employee's city (ignoring case)."""
    staff = _t(spark, base_dir, "staff").select("employee_id", "city")
    shopper = _t(spark, base_dir, "shopper").select("support_rep_id", "city")
    reps = semi_join(staff, shopper, "employee_id", "support_rep_id")
    local = shopper.select(F.col("support_rep_id").alias("_rep"),
                           F.lower("city").alias("_city")).distinct()
    return reps.join(local, (F.col("employee_id") == F.col("_rep"))
                     & (F.lower(F.col("city")) == F.col("_city")), "left_anti")


REPS_WITHOUT_LOCAL_CUSTOMERS_SQL = """
SELECT employee_id, city FROM staff s
WHERE EXISTS (SELECT 1 FROM shopper c WHERE c.support_rep_id = s.employee_id)
  AND NOT EXISTS (SELECT 1 FROM shopper c WHERE c.support_rep_id = s.employee_id
                  AND lower(c.city) = lower(s.city))
"""


def youngest_employee(spark: SparkSession, base_dir: str, at_hire: bool = False) -> DataFrame:
    """Employees with the latest birth date, or the smallest age when hired; ties kept."""
    staff = _t(spark, base_dir, "staff").select(
        "employee_id", "birth_date", "hire_date",
        F.datediff("hire_date", "birth_date").cast("int").alias("age_days"))
    if at_hire:
        return top_with_ties(staff.where(F.col("age_days").isNotNull()), "age_days", highest=False)
    return top_with_ties(staff, "birth_date")


YOUNGEST_EMPLOYEE_SQL = """
SELECT employee_id, birth_date, hire_date, CAST(hire_date - birth_date AS INTEGER) AS age_days
FROM staff WHERE birth_date = (SELECT max(birth_date) FROM staff)
"""


# ---------------------------------------------------------------- sales

def revenue_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum of invoice totals per billing country."""
    inv = _t(spark, base_dir, "invoice")
    return inv.groupBy("billing_country").agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"))


REVENUE_BY_COUNTRY_SQL = """
SELECT billing_country, CAST(sum(total) AS DECIMAL(20,2)) AS revenue FROM invoice GROUP BY billing_country
"""


def top_revenue_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing countries with the highest revenue, ties kept."""
    return top_with_ties(revenue_by_country(spark, base_dir), "revenue")


TOP_REVENUE_COUNTRY_SQL = f"""
WITH r AS ({REVENUE_BY_COUNTRY_SQL}) SELECT * FROM r WHERE revenue = (SELECT max(revenue) FROM r)
"""


def average_invoice_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean invoice total per billing country, rounded to cents half away from zero.

    The mean is formed from the exact sum in cents and the count, so the
    rounding is exact however many invoices a country has.
    """
    inv = _t(spark, base_dir, "invoice")
    agg = inv.groupBy("billing_country").agg(
        (F.sum("total") * 100).cast("decimal(38,0)").alias("_cents"),
        F.count("total").alias("_n"))
    rounded = F.expr("IF(_cents >= 0, (2 * _cents + _n) div (2 * _n), "
                     "-((2 * (-_cents) + _n) div (2 * _n)))")
    return agg.select("billing_country",
                      (rounded.cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("average_total"))


AVERAGE_INVOICE_BY_COUNTRY_SQL = """
SELECT billing_country, CAST(round(sum(total)::DECIMAL(38,2) / count(total), 2) AS DECIMAL(12,2))
  AS average_total FROM invoice GROUP BY billing_country
"""


def album_totals_frame(spark, base_dir) -> DataFrame:
    track = _t(spark, base_dir, "track").where(F.col("album_id").isNotNull())
    # Aggregate tracks per album before joining the album and artist names.
    per_album = track.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum("unit_price").cast("decimal(20,2)").alias("total_price"))
    album = _t(spark, base_dir, "album").select("album_id", "title", "artist_id")
    artist = _t(spark, base_dir, "artist").select("artist_id", F.col("name").alias("artist_name"))
    return (album.join(per_album, "album_id").join(artist, "artist_id", "left")
            .select("album_id", "artist_name", "title", "tracks", "total_price"))


def album_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist, title, track count and total price of every album with tracks."""
    return album_totals_frame(spark, base_dir)


ALBUM_TOTALS_SQL = """
SELECT a.album_id, ar.name AS artist_name, a.title, count(*) AS tracks,
       CAST(sum(t.unit_price) AS DECIMAL(20,2)) AS total_price
FROM album a JOIN track t ON t.album_id = a.album_id LEFT JOIN artist ar ON ar.artist_id = a.artist_id
GROUP BY a.album_id, ar.name, a.title
"""


def shortest_album_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each artist's album with the least playing time; albums without tracks are skipped."""
    played = (_t(spark, base_dir, "track").where(F.col("album_id").isNotNull()).groupBy("album_id")
              .agg(F.sum("milliseconds").cast("bigint").alias("milliseconds"))
              .where(F.col("milliseconds").isNotNull()))
    album = _t(spark, base_dir, "album").select("album_id", "title", "artist_id").join(played, "album_id")
    least = album.groupBy("artist_id").agg(
        F.min(F.struct("milliseconds", "album_id", "title")).alias("a"))
    artist = _t(spark, base_dir, "artist").select("artist_id", F.col("name").alias("artist_name"))
    return artist.join(least, "artist_id").select(
        "artist_id", "artist_name", "a.album_id", "a.title", "a.milliseconds")


SHORTEST_ALBUM_BY_LENGTH_SQL = """
WITH p AS (SELECT al.artist_id, al.album_id, al.title, CAST(sum(t.milliseconds) AS BIGINT) AS milliseconds
           FROM album al JOIN track t ON t.album_id = al.album_id GROUP BY ALL)
SELECT ar.artist_id, ar.name AS artist_name, p.album_id, p.title, p.milliseconds
FROM artist ar JOIN p ON p.artist_id = ar.artist_id WHERE p.milliseconds IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ar.artist_id ORDER BY p.milliseconds, p.album_id) = 1
"""


def dearest_album(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums with the highest total track price, ties kept."""
    return top_with_ties(album_totals_frame(spark, base_dir), "total_price")


DEAREST_ALBUM_SQL = f"""
WITH t AS ({ALBUM_TOTALS_SQL}) SELECT * FROM t WHERE total_price = (SELECT max(total_price) FROM t)
"""


def customer_genre_frame(spark, base_dir) -> DataFrame:
    """Invoice lines per (customer, genre), pre-aggregated before each join.

    Lines are joined to their invoice (uniform keys, at most a few lines
    per invoice) and folded to (customer, track) counts before the track
    join, so a hit track on a tenth of all lines stops being a hot key.
    """
    line = _t(spark, base_dir, "invoice_line").select("invoice_id", "track_id")
    inv = _t(spark, base_dir, "invoice").select("invoice_id", "customer_id")
    track = _t(spark, base_dir, "track").where(F.col("genre_id").isNotNull()).select(
        "track_id", "genre_id")
    per_track = (line.join(inv, "invoice_id").groupBy("customer_id", "track_id")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (per_track.join(track, "track_id").groupBy("customer_id", "genre_id")
            .agg(F.sum("_n").cast("bigint").alias("lines")))


def customer_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice lines per customer and genre (quantities ignored)."""
    return customer_genre_frame(spark, base_dir)


CUSTOMER_GENRE_COUNTS_SQL = """
SELECT i.customer_id, t.genre_id, count(*) AS lines
FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id JOIN track t ON t.track_id = l.track_id
WHERE t.genre_id IS NOT NULL GROUP BY i.customer_id, t.genre_id
"""


def favourite_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most-bought genre by invoice lines; ties go to the lowest genre id."""
    counts = customer_genre_frame(spark, base_dir)
    return arg_max_per_group(counts, ["customer_id"], "lines", "genre_id").select(
        "customer_id", "genre_id", "lines")


FAVOURITE_GENRE_SQL = f"""
SELECT customer_id, genre_id, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, genre_id) AS rn
  FROM ({CUSTOMER_GENRE_COUNTS_SQL})) WHERE rn = 1
"""


def long_songs(spark: SparkSession, base_dir: str, minutes: int = 3) -> DataFrame:
    """Tracks longer than ``minutes`` (whole seconds, strictly), with the album artist's name."""
    track = _t(spark, base_dir, "track").select("track_id", "album_id",
                                                ms_to_seconds("milliseconds").alias("length"))
    album = _t(spark, base_dir, "album").select("album_id", "artist_id")
    artist = _t(spark, base_dir, "artist").select("artist_id", F.col("name").alias("artist_name"))
    long = track.where(F.col("length") > minutes * 60)
    with_album = left_join_nulls_aside(long, album, "album_id")
    return (left_join_nulls_aside(with_album, artist, "artist_id")
            .select("track_id", "length", "artist_name"))


# A track's whole-second length in DuckDB SQL: milliseconds rounded half away from zero.
LENGTH_SQL = ("CAST(CASE WHEN milliseconds >= 0 THEN (milliseconds + 500) // 1000 "
              "ELSE -((-milliseconds + 500) // 1000) END AS INTEGER)")

LONG_SONGS_SQL = f"""
SELECT t.track_id, t.length, ar.name AS artist_name
FROM (SELECT track_id, album_id, {LENGTH_SQL} AS length FROM track) t
LEFT JOIN album a ON a.album_id = t.album_id LEFT JOIN artist ar ON ar.artist_id = a.artist_id
WHERE t.length > 180
"""


# ---------------------------------------------------------------- further sales reports

def revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact invoice revenue per billing country and calendar year (undated invoices: NULL year)."""
    inv = _t(spark, base_dir, "invoice")
    return (inv.groupBy("billing_country", F.year("invoice_date").alias("year"))
            .agg(F.sum("total").cast("decimal(20,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("invoices")))


REVENUE_BY_YEAR_SQL = """
SELECT billing_country, CAST(year(invoice_date) AS INTEGER) AS year,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue, count(*) AS invoices
FROM invoice GROUP BY billing_country, year(invoice_date)
"""


def track_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per track from invoice lines, with the track's name and genre.

    Lines are summed per track before the track join; map-side partial
    aggregation keeps the store's hit single (on a tenth of all lines) from
    loading one task.
    """
    line = _t(spark, base_dir, "invoice_line")
    per_track = line.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(20,2)").alias("revenue"))
    track = _t(spark, base_dir, "track").select("track_id", "name", "genre_id")
    return per_track.join(track, "track_id", "left").select(
        "track_id", "name", "genre_id", "lines", "units", "revenue")


TRACK_SALES_SQL = """
SELECT l.track_id, t.name, t.genre_id, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
FROM invoice_line l LEFT JOIN track t ON t.track_id = l.track_id
GROUP BY l.track_id, t.name, t.genre_id
"""


def invoice_total_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices whose stored total differs from the sum of their lines (price x quantity).

    Invoices without lines count as a line sum of 0.00.
    """
    line = _t(spark, base_dir, "invoice_line")
    sums = line.groupBy("invoice_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(20,2)").alias("line_total"))
    inv = _t(spark, base_dir, "invoice").select("invoice_id", "customer_id", "total")
    out = inv.join(sums, "invoice_id", "left").withColumn(
        "line_total", F.coalesce("line_total", F.lit(0).cast("decimal(20,2)")))
    return (out.where(F.col("total") != F.col("line_total"))
            .select("invoice_id", "customer_id", "total", "line_total",
                    (F.col("total") - F.col("line_total")).cast("decimal(20,2)").alias("difference")))


INVOICE_TOTAL_MISMATCHES_SQL = """
WITH s AS (SELECT invoice_id, CAST(sum(unit_price * quantity) AS DECIMAL(20,2)) AS line_total
           FROM invoice_line GROUP BY invoice_id)
SELECT i.invoice_id, i.customer_id, i.total, coalesce(s.line_total, 0)::DECIMAL(20,2) AS line_total,
       CAST(i.total - coalesce(s.line_total, 0) AS DECIMAL(20,2)) AS difference
FROM invoice i LEFT JOIN s ON s.invoice_id = i.invoice_id
WHERE i.total <> coalesce(s.line_total, 0)
"""


def genre_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line revenue (unit_price x quantity) per genre and invoice year.

    Lines are summed per (year, track) before the track join, so the hit
    single does not become a hot join key. Lines of missing invoices or
    tracks drop out; undated invoices and tracks without a genre form NULL
    groups.
    """
    line = _t(spark, base_dir, "invoice_line").select(
        "invoice_id", "track_id", (F.col("unit_price") * F.col("quantity")).alias("_amount"))
    inv = _t(spark, base_dir, "invoice").select("invoice_id", F.year("invoice_date").alias("year"))
    per_track = line.join(inv, "invoice_id").groupBy("year", "track_id").agg(
        F.sum("_amount").alias("_rev"), F.count(F.lit(1)).alias("_lines"))
    track = _t(spark, base_dir, "track").select("track_id", "genre_id")
    return (per_track.join(track, "track_id").groupBy("genre_id", "year")
            .agg(F.sum("_rev").cast("decimal(20,2)").alias("revenue"),
                 F.sum("_lines").cast("bigint").alias("lines")))


GENRE_REVENUE_BY_YEAR_SQL = """
SELECT t.genre_id, CAST(year(i.invoice_date) AS INTEGER) AS year,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id JOIN track t ON t.track_id = l.track_id
GROUP BY t.genre_id, year(i.invoice_date)
"""


def playlist_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tracks and total whole seconds of every playlist (empty ones give 0).

    Entries pointing to missing tracks do not count.
    """
    pt = _t(spark, base_dir, "playlist_track")
    track = _t(spark, base_dir, "track").select("track_id", ms_to_seconds("milliseconds").alias("_s"))
    per_list = pt.join(track, "track_id").groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_s").alias("_sec"))
    playlist = _t(spark, base_dir, "playlist").select("playlist_id", "name")
    return (playlist.join(per_list, "playlist_id", "left")
            .select("playlist_id", "name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("tracks"),
                    F.coalesce("_sec", F.lit(0)).cast("bigint").alias("seconds")))


PLAYLIST_LENGTHS_SQL = f"""
WITH s AS (SELECT pt.playlist_id, count(*) AS n, sum({LENGTH_SQL}) AS sec
           FROM playlist_track pt JOIN track t ON t.track_id = pt.track_id GROUP BY pt.playlist_id)
SELECT p.playlist_id, p.name, coalesce(s.n, 0) AS tracks, CAST(coalesce(s.sec, 0) AS BIGINT) AS seconds
FROM playlist p LEFT JOIN s ON s.playlist_id = p.playlist_id
"""
