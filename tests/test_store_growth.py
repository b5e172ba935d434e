"""Jobs that repair or extend the store: their results, written tables and second runs."""

import glob
import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from cadenza.operators import joins
from cadenza.operators.hierarchy import totals_below
from cadenza.plans import baskets, feed, release_imports, sales_teams, store_repairs
from cadenza.sources.tables import SCHEMAS, read_table, table_path
from compare import assert_same, duck


@pytest.fixture(params=["sf001", "odd"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (baskets.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    (sales_teams.team_sales, sales_teams.TEAM_SALES_SQL),
    (store_repairs.merge_duplicate_artists, store_repairs.MERGE_DUPLICATE_ARTISTS_SQL)],
    ids=["bought_together", "team_sales", "merge_duplicate_artists"])
def test_matches_sql(spark, store, job, sql):
    assert_same(job(spark, store), duck(store), sql)


def run_folder(tmp_path, job):
    return glob.glob(f"{tmp_path}/{job}-*")[0]


def test_merging_keeps_every_reference_and_is_final(spark, store, tmp_path):
    went = store_repairs.merge_duplicate_artists(spark, store, out_dir=str(tmp_path)).collect()
    new = run_folder(tmp_path, "merge_duplicate_artists")
    kept = {r.album_id: r.kept_album_id for r in went}
    albums = {r.album_id: r for r in read_table(spark, new, "album").collect()}
    assert albums.keys() == set(kept.values())
    assert all(albums[r.kept_album_id].artist_id == r.kept_artist_id for r in went)
    tracks = Counter((r.track_id, kept.get(r.album_id, r.album_id)) for r in read_table(spark, store, "track").collect())
    assert Counter((r.track_id, r.album_id) for r in read_table(spark, new, "track").collect()) == tracks
    names = Counter((r.name or "").strip(" ").lower() for r in read_table(spark, new, "artist").collect())
    assert all(n == 1 for name, n in names.items() if name)
    assert read_table(spark, new, "band_docs").count() == read_table(spark, store, "band_docs").count()
    again = store_repairs.merge_duplicate_artists(spark, new)
    assert again.where("album_id != kept_album_id").isEmpty()
    assert {(r.album_id, r.kept_artist_id) for r in again.collect()} == {(i, r.artist_id) for i, r in albums.items()}


def test_missing_releases_are_added_once(spark, store, tmp_path):
    made = release_imports.import_missing_releases(spark, store, out_dir=str(tmp_path))
    assert_same(made.drop("album_id"), duck(store), release_imports.CREATED_ALBUMS_SQL)
    new = run_folder(tmp_path, "import_missing_releases")
    rows, top = made.collect(), read_table(spark, store, "album").agg({"album_id": "max"}).first()[0]
    assert sorted(r.album_id for r in rows) == list(range(top + 1, top + 1 + len(rows)))
    for name, added in (("album", len(rows)), ("track", sum(r.tracks for r in rows))):
        old, now = read_table(spark, store, name), read_table(spark, new, name)
        assert now.count() == old.count() + added and old.exceptAll(now).isEmpty()
    songs = read_table(spark, new, "track").where(f"album_id > {top}")
    assert songs.where("name = '' or milliseconds < 1000 or unit_price not between 1 and 5").isEmpty()
    assert songs.selectExpr("sum(milliseconds)").first()[0] == 1000 * sum(r.seconds for r in rows)
    left = spark.read.parquet(f"{new}/songs_left_out")
    assert left.where("name != '' and seconds > 0").isEmpty() and left.count()
    for name in ("artist", "band_docs"):
        read_table(spark, store, name).write.parquet(table_path(new, name))
    assert release_imports.import_missing_releases(spark, new).isEmpty()


@pytest.mark.parametrize("bucket_tracks", [500, 7])
def test_partners_with_one_very_long_invoice(spark, bucket_tracks):
    rng = random.Random(6)
    lines = [(i, rng.randrange(60)) for i in range(200) for _ in range(rng.randint(1, 6))]
    lines += [(999, t) for t in range(1500)]
    held, baskets_of = defaultdict(set), defaultdict(set)
    for invoice, track in lines:
        held[track].add(invoice)
        baskets_of[invoice].add(track)
    want = Counter((a, b) for tracks in baskets_of.values() for a in tracks for b in tracks if a < b)
    rows = [(i, t, len(held[t])) for t in held for i in held[t]]
    got = baskets.shared_baskets(spark.createDataFrame(rows, "invoice_id long, track_id long, invoices long"),
                                 bucket_tracks)
    assert {(r.track_id, r.other_track_id): r.shared for r in got.collect()} == want


def test_invoices_are_dealt_out_once_for_their_pairs(spark, tmp_path):
    rng, price = random.Random(3), Decimal("0.99")
    ids = [(rng.choice([None, *range(1, 40)]), rng.choice([None, *range(1, 15)])) for _ in range(300)]
    rows = [(i, invoice, track, price, 1) for i, (invoice, track) in enumerate([*ids, *ids[:50]])]
    table, con = table_path(str(tmp_path), "invoice_line"), duckdb.connect()
    spark.createDataFrame(rows, SCHEMAS["invoice_line"]).write.parquet(table)
    con.execute(f"CREATE VIEW invoice_line AS SELECT * FROM read_parquet('{table}/*.parquet')")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    session.conf.set("spark.sql.shuffle.partitions", "8")
    got = baskets.bought_together(session, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert_same(got, con, baskets.BOUGHT_TOGETHER_SQL)
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("- Exchange hashpartitioning(invoice_id#") == 1, plan


def test_partners_of_many_lines_are_sought_by_many_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2000)
    got = baskets.bought_together(spark, sf001)
    assert_same(got, duck(sf001), baskets.BOUGHT_TOGETHER_SQL)
    plan = got._jdf.queryExecution().executedPlan().toString()
    tasks = re.findall(r"_i#\d+, _j#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert tasks and all(int(n) > 8 for n in tasks), plan


def test_teams_in_circles_and_long_chains(spark, tmp_path):
    rng, steps = random.Random(9), iter(range(10**6))
    parents = {0: None, 1: 1, 2: 3, 3: 4, 4: 2, 5: 4, 6: 5, 7: 99, 8: 1}  # 1 and 2-3-4 run in circles
    parents |= {i: i - 1 for i in range(10, 80)} | {i: rng.randrange(0, 120) for i in range(80, 120)}
    teams = defaultdict(set)
    for member in parents:
        boss = member
        while boss in parents and member not in teams[boss]:
            teams[boss].add(member)
            boss = parents[boss]
    for chosen in (parents, {i: p for i, p in parents.items() if 10 <= i < 80}):
        nodes = spark.createDataFrame([(i, p, i) for i, p in chosen.items()], "id long, parent long, worth long")

        def keep(df, name):
            path = f"{tmp_path}/{next(steps)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        got = {r.id: r.worth for r in totals_below(nodes, ["worth"], keep).collect()}
        assert got == {i: sum(teams[i] & chosen.keys()) for i in chosen}


@pytest.mark.parametrize("existing", [False, True])
def test_feed_rows_join_the_old_ones_in_one_table(spark, sf001, tmp_path, existing):
    tables = ("artist", "album", "genre", "track")
    old = {n: read_table(spark, sf001, n) for n in tables}
    target = None
    if existing:  # append to tables that are there already
        target = f"{tmp_path}/store"
        for name, df in old.items():
            df.write.parquet(table_path(target, name))
    songs = feed.add_songs(spark, sf001, out_dir=str(tmp_path), target_dir=target)
    now = {n: read_table(spark, target or run_folder(tmp_path, "add_songs"), n) for n in tables}
    assert all(df.exceptAll(now[n]).isEmpty() for n, df in old.items())
    assert now["track"].count() == old["track"].count() + songs.count()
    for name in ("artist", "album", "genre"):  # every song finds its rows, no id is given twice
        assert songs.where(f"{name}_id is not null").join(now[name], f"{name}_id", "left_anti").isEmpty()
        assert now[name].count() == now[name].select(f"{name}_id").distinct().count() > old[name].count()
    new = feed.append_new_artists(spark, sf001, out_dir=str(tmp_path), target_dir=target)
    now = read_table(spark, target or run_folder(tmp_path, "append_new_artists"), "artist")
    assert new.exceptAll(now).isEmpty() and old["artist"].exceptAll(now).isEmpty()


def test_a_blank_genre_is_no_genre(spark, tmp_path):
    rows = {"genre": [(1, "  "), (2, "Rock")], "artist": [], "album": [], "track": [],
            "song_feed": [(i, "A", "B", "C", g, "200", "AAC", Decimal("1"), datetime(2020, 1, 1), datetime(2020, 1, 2))
                          for i, g in enumerate([" ", "", None, " rock"])]}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    songs = feed.add_songs(spark, str(tmp_path), out_dir=str(tmp_path))
    assert {r.submission_id: r.genre_id for r in songs.collect()} == {0: None, 1: None, 2: None, 3: 2}
