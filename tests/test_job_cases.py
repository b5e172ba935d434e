"""Jobs run on tiny datasets whose rows each test writes itself.

All names, titles and places below are made up for the tests.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from cadenza.plans import catalogue, documents, feed, store_edits, store_reports
from cadenza.sources.tables import DATASET_TABLES, SCHEMAS, table_path


@pytest.fixture
def dataset(spark):
    """Write the given rows as a dataset folder; tables not given are empty."""

    def make(**tables):
        base = tempfile.mkdtemp(prefix="cadenza-mini-")
        for name in DATASET_TABLES:
            spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).coalesce(1) \
                .write.parquet(table_path(base, name))
        return base

    return make


def _track(tid, album, genre=1, composer=None, ms=200_000, price="0.99", name=None, media=1):
    return (tid, name or f"t{tid}", album, media, genre, composer, ms, None, Decimal(price))


def test_split_credits_splits_at_every_delimiter(spark, dataset):
    base = dataset(artist=[(1, "Ann, Bo & Cy"), (2, "Di Feat. Ed"), (3, "Fay/Gus"),
                           (4, "Ensemble of Many & Friends"), (5, " Solo "), (6, None),
                           (7, "Hal, Ida")])
    got = sorted(tuple(r) for r in store_reports.split_credits(spark, base).collect())
    assert got == [(1, "Ann"), (1, "Bo"), (1, "Cy"), (2, "Di"), (2, "Ed"), (3, "Fay"), (3, "Gus"),
                   (4, "Ensemble of Many & Friends"), (5, "Solo"), (7, "Hal, Ida")]


def test_second_most_credited_keeps_ties(spark, dataset):
    artists = [(i, n) for i, n in enumerate(["A", "B", "C", "D", "E"], start=1)]
    counts = {"A": 5, "B": 5, "C": 3, "D": 3, "E": 1}
    tracks, tid = [], 1
    for name, n in counts.items():
        for _ in range(n):
            tracks.append(_track(tid, 1, composer=name.lower() if tid % 2 else name))
            tid += 1
    base = dataset(artist=artists, track=tracks)
    got = sorted(tuple(r) for r in store_reports.second_most_credited_artist(spark, base).collect())
    assert got == [("C", 3), ("D", 3)]


def test_favourite_genre_ties_to_lowest_genre(spark, dataset):
    base = dataset(
        track=[_track(1, 1, genre=2), _track(2, 1, genre=1), _track(3, 1, genre=None)],
        invoice=[(10, 7, dt.datetime(2020, 1, 1), None, None, "X", Decimal("1.00"))],
        invoice_line=[(1, 10, 1, Decimal("0.99"), 3), (2, 10, 2, Decimal("0.99"), 1),
                      (3, 10, 3, Decimal("0.99"), 1), (4, 99, 1, Decimal("0.99"), 1)],
        shopper=[(7, "F", "L") + (None,) * 9 + (None,), (8, "G", "M") + (None,) * 9 + (None,)])
    assert [tuple(r) for r in store_reports.favourite_genre(spark, base).collect()] == [(7, 1, 1)]
    back = sorted(tuple(r) for r in store_edits.favourite_genre_writeback(spark, base).collect())
    assert back == [(7, 1, 1), (8, None, 0)]


def test_shortest_album_counts_bytes_and_binds_the_name(spark, dataset):
    base = dataset(artist=[(1, "Led Zeppelin"), (2, "led zeppelin ")],
                   album=[(10, "éé", 1), (11, "abc", 2), (12, "abd", 1)])
    got = [tuple(r) for r in catalogue.shortest_album(spark, base, band_name="LED ZEPPELIN").collect()]
    assert got == [(11, "abc", 3)]
    assert catalogue.shortest_album(spark, base,
                                    band_name="Led Zeppelin'; DROP TABLE bands;--").count() == 0


def test_most_prolific_band_ties_to_lowest_id(spark, dataset):
    base = dataset(artist=[(1, "A"), (2, "B")],
                   album=[(10, "x", 2), (11, "y", 2), (12, "z", 1), (13, "w", 1)])
    assert [tuple(r) for r in catalogue.most_prolific_band(spark, base).collect()] == [(1, "A", 2)]


def test_bands_in_genre_counts_all_and_genre_albums(spark, dataset):
    base = dataset(genre=[(1, "Rock"), (2, "Jazz")], artist=[(1, "A"), (2, "B")],
                   album=[(10, "r1", 1), (11, "j1", 1), (12, "j2", 2)],
                   track=[_track(1, 10, genre=1), _track(2, 11, genre=2), _track(3, 12, genre=2)])
    got = [tuple(r) for r in catalogue.bands_in_genre(spark, base, genre="rock").collect()]
    assert got == [(1, "A", 2, 1)]


def test_long_songs_and_random_playlist_exclude_exactly_three_minutes(spark, dataset):
    base = dataset(track=[_track(1, None, ms=180_000), _track(2, None, ms=180_500),
                          _track(3, None, ms=179_499)],
                   playlist=[(5, "Music")])
    assert [r.track_id for r in store_reports.long_songs(spark, base).collect()] == [2]
    items = catalogue.random_playlist(spark, base, threshold=180, size=10).collect()
    assert sorted(r.track_id for r in items) == [3] and items[0].playlist_id == 6


def test_album_price_merges_titles_and_ignores_quotes(spark, dataset):
    base = dataset(album=[(1, "A-Sides", 1), (2, "a-sides  ", 2), (3, "B", 1)],
                   track=[_track(1, 1, price="1.29"), _track(2, 2, price="0.99"), _track(3, 3)])
    assert [tuple(r) for r in catalogue.album_price(spark, base, title="A-Sides").collect()] == [
        ("A-Sides", Decimal("2.28"))]
    assert catalogue.album_price(spark, base, title="x' OR '1'='1").count() == 0


def test_extract_rounds_half_up_and_keeps_multi_playlist_tracks(spark, dataset):
    base = dataset(genre=[(1, "Rock"), (2, "Drama")], artist=[(1, "A")], album=[(10, "T", 1)],
                   playlist=[(1, "Music"), (2, "Movies"), (3, None)],
                   playlist_track=[(1, 1), (2, 1), (2, 2), (3, 3), (1, 4)],
                   track=[_track(1, 10, ms=2_500), _track(2, 10), _track(3, 10), _track(4, 10, genre=2)])
    got = [(r.track_id, r.seconds) for r in catalogue.extract_music_tracks(spark, base).collect()]
    assert got == [(1, 3)]


def test_sample_albums_fails_when_one_artist_holds_the_pool(spark, dataset):
    tracks = [_track(i, 10 + i // 5) for i in range(10)]
    base = dataset(genre=[(1, "Rock")], artist=[(1, "A")], playlist=[(1, "Music")],
                   album=[(10, "x", 1), (11, "y", 1)], playlist_track=[(1, i) for i in range(10)],
                   track=tracks)
    with pytest.raises(ValueError):
        catalogue.sample_albums(spark, base, k=2).collect()
    assert catalogue.sample_albums(spark, base, k=1).count() == 1


def _doc(band, name, members, releases=None, place=None, at=(2020, 1, 1)):
    return (band, name, place, members, releases, dt.datetime(*at))


def _rel(rid, genres, tracks=(), master=True, title=None):
    return (rid, title or f"r{rid}", "1999", master, genres,
            [(str(i + 1), f"s{rid}.{i}", d) for i, d in enumerate(tracks)])


def test_member_text_matching_is_case_sensitive(spark, dataset):
    base = dataset(band_docs=[_doc(1, "B1", [(1, "Al Johnson")]), _doc(2, "B2", [(2, "john")]),
                              _doc(3, "B3", None), _doc(4, "B4", [])],
                   artist=[(1, "B1"), (2, "B2"), (3, "B3"), (4, "B4")],
                   album=[(10, "x", 1), (11, "y", 2)], track=[_track(5, 10), _track(6, 11)])
    assert [r.band_id for r in documents.any_member_matches(spark, base).collect()] == [1]
    removed = sorted(tuple(r) for r in documents.cascade_delete_bands(spark, base).collect())
    assert removed == [("album", 10), ("artist", 1), ("band_docs", 1), ("track", 5)]


def test_genre_counts_and_means_over_mixed_lengths(spark, dataset):
    base = dataset(band_docs=[
        _doc(1, "B1", [], [_rel(1, ["Rock"]), _rel(2, ["Rock", "Pop", "Rock"]),
                           _rel(3, ["Jazz"], ["100", "", "3:20"]), _rel(4, ["Jazz"], [])]),
        _doc(2, "B2", [], [_rel(5, None), _rel(6, ["Jazz"], ["x", None])])])
    pop = {r.genre: r.releases for r in documents.popular_genres(spark, base, min_releases=1).collect()}
    assert pop == {"Rock": 2, "Pop": 1, "Jazz": 3}
    means = {r.release_id: r.avg_seconds for r in documents.album_average_length(spark, base).collect()}
    assert means == {3: 150.0, 4: None, 6: None}


def test_extreme_songs_skip_zero_and_tie_to_lowest_ids(spark, dataset):
    base = dataset(band_docs=[
        _doc(2, "B2", [], [_rel(7, [], ["5:00", "0:00", "0"])]),
        _doc(1, "B1", [], [_rel(9, [], ["300", "1", "x"]), _rel(8, [], ["0:01"])])])
    got = {r.kind: (r.band_id, r.release_id, r.track_no, r.seconds)
           for r in documents.extreme_songs(spark, base).collect()}
    assert got == {"longest": (2, 7, 1, 300), "shortest": (1, 8, 1, 1)}


def test_albums_per_person_counts_entries_and_solo_acts(spark, dataset):
    base = dataset(band_docs=[_doc(1, "B1", [(1, "Pat")]), _doc(2, "B2", [(1, "Pat"), (2, "Kim")]),
                              _doc(3, "Solo", [])],
                   album=[(10, "a", 1), (11, "b", 1), (12, "c", 2), (13, "d", 2), (14, "e", 2)])
    got = {r.name: r.albums for r in documents.albums_per_person(spark, base).collect()}
    assert got == {"Pat": 5, "Kim": 3, "Solo": 0}


def test_rename_countries_changes_only_the_last_token(spark, dataset):
    base = dataset(band_docs=[_doc(1, "B1", [], place="Brno, Czech Republic"),
                              _doc(2, "B2", [], place="Czech Republic, Brno"),
                              _doc(3, "B3", [], place="Split, Yugoslavia"),
                              _doc(4, "B4", [], place="Ohrid, Region, Macedonia")])
    got = {r.band_id: (r.place_of_origin, r.restricted, r.changed)
           for r in documents.rename_countries(spark, base).collect()}
    assert got == {1: ("Brno, Czechia", False, True), 2: ("Czech Republic, Brno", False, False),
                   3: ("Split, Yugoslavia", True, False),
                   4: ("Ohrid, Region, Northern Macedonia", False, True)}


def test_latest_document_wins_and_profiles_flag_shared_members(spark, dataset):
    base = dataset(band_docs=[
        _doc(1, "B1", [(7, "Al (2)"), (8, "Bo"), (7, "Al again")], place="Old", at=(2020, 1, 1)),
        _doc(1, "B1", [(7, "Al (2)"), (8, "Bo")], place=None, at=(2021, 1, 1)),
        _doc(2, "B2", [(8, "Bo (3)")], at=(2020, 5, 5)),
        _doc(2, "B2", [(8, "Bo (3)")], at=(2020, 5, 5))])
    latest = {r.band_id: r for r in documents.load_band_docs(spark, base).collect()}
    assert latest[1].place_of_origin is None and len(latest) == 2
    prof = {r.band_id: [tuple(m) for m in r.members] for r in
            documents.build_band_profiles(spark, base).collect()}
    assert prof == {1: [(7, "Al", False), (8, "Bo", True)], 2: [(8, "Bo", True)]}


def test_apply_changes_counts_new_artists_from_zero(spark):
    counters = spark.createDataFrame([(1, 2)], "artist_id long, no_albums long")
    changes = spark.createDataFrame([(1, 1), (1, -1), (2, 1), (9, 1)], "artist_id long, sign int")
    artists = spark.createDataFrame([(1,), (2,), (3,)], "artist_id long")
    out = store_edits.apply_changes(artists.join(counters, "artist_id", "left"), changes)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2), (2, 1), (3, 0)]


def test_add_songs_reuses_lowest_ids_and_creates_once(spark, dataset):
    t = dt.datetime(2024, 1, 1)
    feed_rows = [
        (1, " the kora ", "First", "Song A", "rock", "3:20", "AAC audio file", Decimal("0.99"), t, t),
        (1, " the kora ", "First", "Song A", "rock", "3:20", "AAC audio file", Decimal("0.99"), t, t),
        (2, "New Band", "Debut", "Song B", " ", "200", "MPEG-4 video file", Decimal("1.99"), t, t),
        (3, "new band", "debut", "Song C", "Polka", "1:00", None, Decimal("0.99"), t, t),
        (4, "New Band", "Debut", "Song D", "Rock", "x", "AAC", Decimal("0.99"), t, t),
        (5, "New Band", "Debut", "Song E", "Rock", "60", "AAC", None, t, t),
    ]
    base = dataset(song_feed=feed_rows, artist=[(4, "The Kora"), (2, "the kora")],
                   album=[(20, "first", 2)], genre=[(1, "Rock")], track=[_track(50, 20)])
    got = {r.submission_id: r for r in feed.add_songs(spark, base).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].artist_id, got[1].album_id, got[1].genre_id) == (2, 20, 1)
    assert got[1].milliseconds == 200_000 and got[1].bytes == 3_200_000 and got[1].composer == "the kora"
    assert got[2].artist_id == got[3].artist_id == 5 and got[2].album_id == got[3].album_id == 21
    assert got[2].genre_id is None and got[3].genre_id == 2 and got[3].media_type_id is None
    assert sorted(r.track_id for r in got.values()) == [51, 52, 53]


def test_new_artists_numbered_by_first_submission(spark, dataset):
    feed_rows = [(i, name, "a", "s", None, "1", None, None, dt.datetime(2024, 1, d), dt.datetime(2024, 2, 1))
                 for i, (name, d) in enumerate([("Zed", 3), ("ann ", 2), (" Ann", 1), ("", 1),
                                                 (None, 1), ("Old", 1)], start=1)]
    base = dataset(song_feed=feed_rows, artist=[(7, " old")])
    got = sorted(tuple(r) for r in feed.append_new_artists(spark, base).collect())
    assert got == [(8, "Ann"), (9, "Zed")]


def test_within_stddev_keeps_a_value_exactly_on_the_bound(spark):
    from cadenza.operators.filters import within_stddev
    df = spark.createDataFrame([(187,)] * 400 + [(1201,)] * 100, "length int")
    assert within_stddev(df, "length").count() == 500


def test_random_playlist_writes_its_header_without_tracks(spark, dataset, tmp_path):
    base = dataset(playlist=[(7, "Any")], track=[_track(1, 1, ms=500_000)])
    assert catalogue.random_playlist(spark, base, threshold=180, out_dir=str(tmp_path)).count() == 0
    header = spark.read.parquet(f"{tmp_path}/*/playlist_header").collect()
    assert [tuple(r) for r in header] == [(8, 180)]


def test_rename_countries_writes_bands_without_a_place(spark, dataset, tmp_path):
    at = dt.datetime(2024, 1, 1)
    base = dataset(artist=[(1, "A"), (2, "B")], band_docs=[
        (1, "A", "Brno, Czech Republic", None, None, at), (2, "B", None, None, None, at)])
    rows = documents.rename_countries(spark, base, out_dir=str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [(1, "Brno, Czechia", False, True)]
    written = spark.read.parquet(f"{tmp_path}/*/band_info").select("band_id", "place_of_origin").collect()
    assert sorted(map(tuple, written)) == [(1, "Brno, Czechia"), (2, None)]


def test_seeded_splits_do_not_follow_the_partition_setting(spark, sf001):
    old, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in ("4", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append([sorted(map(str, job(spark, sf001, seed=5).collect()))
                      for job in (catalogue.split_by_group, documents.draw_releases)])
    spark.conf.set("spark.sql.shuffle.partitions", old)
    assert found[0] == found[1]


def test_playlists_for_many_requests_match_a_plain_pick(spark, dataset):
    base = dataset(track=[_track(i, 1, ms=1000 * (i * 37 % 400)) for i in range(1, 300)])
    requests = spark.range(120_000).selectExpr("id as request_id", "cast(id % 500 as int) as thresh")
    got = catalogue.random_size_playlists(spark, base, requests, seed=3)
    assert got.groupBy("request_id").count().agg({"count": "max"}).first()[0] == 25
    lengths = {i: i * 37 % 400 for i in range(1, 300)}
    some = {}
    for r in got.where("request_id < 500").collect():
        assert r.length == lengths[r.track_id] < r.request_id % 500
        some.setdefault(r.request_id, []).append(r.track_id)
    from cadenza.functions.randomness import hash_order
    order = [r[0] for r in spark.range(1, 300).orderBy(hash_order(3, "id"), "id").collect()]
    for request, tracks in some.items():
        fit = [t for t in order if lengths[t] < request][:len(tracks)]
        assert sorted(tracks) == sorted(fit)


def test_deleting_invoices_takes_their_lines_along(spark, dataset, tmp_path):
    old, new, one = dt.datetime(2009, 12, 31, 23), dt.datetime(2010, 1, 1), Decimal("1.00")
    base = dataset(invoice=[(i, 1, d, None, None, None, one) for i, d in ((1, old), (2, new), (3, None))],
                   invoice_line=[(10 + i, i, 1, one, 1) for i in (1, 2, 3, 4)])
    gone = store_edits.delete_invoices_with_lines(spark, base, out_dir=str(tmp_path))
    assert sorted(map(tuple, gone.collect())) == [("invoice", 1), ("invoice_line", 11)]
    kept = spark.read.parquet(f"{tmp_path}/*/invoice_line").select("invoice_id").collect()
    assert sorted(r[0] for r in kept) == [2, 3, 4]


def test_a_local_folder_is_refused_on_a_cluster():
    from cadenza.session import check_shared
    check_shared("local[4]", "/data/warehouse")
    check_shared("spark://host:7077", "s3a://bucket/warehouse")
    with pytest.raises(ValueError):
        check_shared("spark://host:7077", "file:/data/warehouse")
