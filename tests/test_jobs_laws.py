"""Jobs whose result is not fixed exactly, checked by their laws or a brute-force version."""

from pyspark.sql import functions as F

from cadenza.functions.durations import duration_seconds
from cadenza.functions.randomness import hash_order, uniform
from cadenza.plans import catalogue, documents, feed
from cadenza.sources.tables import read_table


def test_split_by_group_laws(spark, sf001):
    out = catalogue.split_by_group(spark, sf001, p=0.8, seed=11)
    staged = catalogue.extract_music_tracks(spark, sf001)
    assert out.count() == staged.count() == out.select("track_id").distinct().count()
    per_group = out.groupBy("artist_name", "album_title").agg(F.count_distinct("part").alias("n"),
                                                              F.min("part").alias("part"))
    assert per_group.where("n > 1").count() == 0
    groups = per_group.count()
    assert per_group.where("part = 0").count() == int(groups * 0.8 + 0.5)


def test_normalise_catalogue_laws(spark, sf001):
    songs = catalogue.normalise_catalogue(spark, sf001).toPandas()
    assert songs.song_id.is_unique and sorted(songs.song_id) == list(range(1, len(songs) + 1))
    assert songs.groupby("band_name").band_id.nunique().max() == 1
    assert songs.groupby("band_id").band_name.nunique().max() == 1
    key = ["album_title", "genre_name", "band_id"]
    assert songs.groupby(key).album_id.nunique().max() == 1
    assert songs.groupby("album_id")[key].nunique().max().max() == 1
    assert (songs.length > 0).all()


def test_sample_albums_laws(spark, sf001):
    picked = catalogue.sample_albums(spark, sf001, k=4, seed=5).toPandas()
    assert len(picked) == 4 and not picked.duplicated(["artist_name", "album_title"]).any()
    assert picked.tracks.between(4, 25).all()
    assert picked.artist_name.nunique() > 1
    again = catalogue.sample_albums(spark, sf001, k=4, seed=5).toPandas()
    assert sorted(map(tuple, again.values.tolist())) == sorted(map(tuple, picked.values.tolist()))


def test_random_playlist_laws(spark, sf001):
    items = catalogue.random_playlist(spark, sf001, threshold=180, size=10, seed=2).toPandas()
    assert len(items) == 10 and items.track_id.is_unique and (items.length < 180).all()
    top = read_table(spark, sf001, "playlist").agg(F.max("playlist_id")).first()[0]
    assert (items.playlist_id == top + 1).all()


def test_random_size_playlists_laws(spark, sf001):
    requests = spark.createDataFrame([(1, 180), (2, 240), (3, 300), (4, 1)], "request_id long, thresh int")
    items = catalogue.random_size_playlists(spark, sf001, requests, seed=4).toPandas()
    lengths = catalogue.track_lengths(spark, sf001).toPandas()
    sizes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "request_id long").select(
        "request_id", F.round(25 * uniform(4, "request_id"), 0).cast("int").alias("size")).toPandas()
    keyed = catalogue.track_lengths(spark, sf001).withColumn("key", hash_order(4, "track_id")) \
        .toPandas().sort_values(["key", "track_id"])
    for req, thresh in [(1, 180), (2, 240), (3, 300), (4, 1)]:
        mine = items[items.request_id == req]
        eligible = (lengths.length < thresh).sum()
        size = int(sizes[sizes.request_id == req]["size"].iloc[0])
        assert len(mine) == min(size, eligible)
        assert mine.track_id.is_unique and (mine.length < thresh).all()
        # Brute force: the first `size` tracks under the threshold in the seeded order.
        want = keyed[keyed.length < thresh].track_id.head(size)
        assert sorted(mine.track_id) == sorted(want)


def test_band_profiles_match_brute_force(spark, odd):
    latest = documents.band_docs_latest(spark, odd)
    got = {r.band_id: r for r in documents.band_profiles(latest).collect()}
    docs = latest.select("band_id", "members").collect()
    bands_of = {}
    for d in docs:
        for m in d.members or []:
            bands_of.setdefault(m.person_id, set()).add(d.band_id)
    for d in docs:
        prof = got[d.band_id].members
        if d.members is None:
            assert prof is None
            continue
        first = {}
        for m in d.members:
            first.setdefault(m.person_id, m.name)
        want = [(pid, first[pid].split(" (")[0].strip(), len(bands_of[pid]) > 1)
                for pid in sorted(first, key=lambda p: (p is not None, p))]
        assert [(m.person_id, m.name, m.other_bands) for m in prof] == want


def test_explode_tracklists_laws(spark, odd):
    songs = documents.explode_tracklists(spark, odd, seed=1).toPandas()
    latest = documents.band_docs_latest(spark, odd)
    total = latest.select(F.explode("releases").alias("r")).select(
        F.sum(F.coalesce(F.size("r.tracklist"), F.lit(0)))).first()[0]
    total = total or 0
    assert len(songs) == total
    assert sorted(songs.song_id) == list(range(1, total + 1))
    assert songs.price.between(1, 5).all()


def test_draw_releases_laws(spark, sf001):
    drawn = documents.draw_releases(spark, sf001, n=15, seed=9).toPandas()
    assert len(drawn) <= 15 and drawn.release_id.is_unique and drawn.draw.is_unique
    latest = documents.band_docs_latest(spark, sf001).collect()
    masters = {d.band_id: [r.release_id for r in (d.releases or []) if r.is_master] for d in latest}
    for band, g in drawn.sort_values("draw").groupby("band_id"):
        assert list(g.release_id) == masters[band][:len(g)]


def test_store_to_catalogue_counts_and_references(spark, sf001):
    added, final = catalogue.run_catalogue_job(spark, sf001, seed=1)
    bands, albums, songs = (final[n].toPandas() for n in ("bands", "albums", "songs"))
    assert bands.id.is_unique and albums.id.is_unique and songs.id.is_unique
    recount = albums.groupby("band").size()
    assert (bands.set_index("id").no_albums == recount.reindex(bands.id).fillna(0).values).all()
    assert songs.album.isin(albums.id).all() and songs.band.isin(bands.id).all()
    new_rows = added["song_rows"].toPandas()
    assert 0 < new_rows.groupby(["band_name", "album_title"]).ngroups <= 4


def test_add_songs_laws(spark, odd):
    out = feed.add_songs(spark, odd).toPandas()
    subs = read_table(spark, odd, "song_feed").dropDuplicates(["submission_id"]).withColumn(
        "s", duration_seconds("length")).toPandas()
    valid = subs[subs.artist_name.fillna("").str.strip().ne("") & subs.album_name.fillna("").str.strip().ne("")
                 & subs.song_name.fillna("").str.strip().ne("") & (subs.s.fillna(0) > 0) & subs.price.notna()]
    assert sorted(out.submission_id) == sorted(valid.submission_id)
    top = read_table(spark, odd, "track").agg(F.max("track_id")).first()[0]
    assert sorted(out.track_id) == list(range(top + 1, top + 1 + len(out)))
    artists = read_table(spark, odd, "artist").toPandas().dropna(subset=["name"])
    artists["k"] = artists.name.str.strip().str.lower()
    lowest = artists.groupby("k").artist_id.min()
    for row in out.merge(valid[["submission_id", "artist_name"]], on="submission_id").itertuples():
        k = row.artist_name.strip().lower()
        if k in lowest.index:
            assert row.artist_id == lowest[k]
        else:
            assert row.artist_id > artists.artist_id.max()
