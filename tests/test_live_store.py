"""Streams that follow the store give the batch result for any arrival order, split and restart."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadenza.plans.store_reports import FAVOURITE_GENRE_SQL
from cadenza.sources.tables import SCHEMAS, read_table, table_path
from cadenza.streaming import live_store, profiles
from cadenza.streaming.batch_log import BatchLog, summed
from compare import assert_same, duck


@pytest.fixture(params=["sf001", "odd"])
def store(request):
    return request.getfixturevalue(request.param)


def parts(df, n, *key):
    """The rows dealt at random into ``n`` parts."""
    place = F.pmod(F.xxhash64(F.lit("deal"), *key), F.lit(n))
    return [df.where(place == i).coalesce(1) for i in range(n)]


def test_results_of_one_run(spark, store):
    con = duck(store)
    assert_same(live_store.stream_album_changes(spark, store), con, live_store.STREAM_ALBUM_CHANGES_SQL)
    assert_same(live_store.stream_favourite_genre(spark, store), con, FAVOURITE_GENRE_SQL)


def test_album_changes_in_any_order_with_restarts(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchLog.__init__, "__defaults__", (3,))  # fold early
    source, run = f"{tmp_path}/in", f"{tmp_path}/run"
    changes = read_table(spark, sf001, "album_change")
    # Newest rows first; some arrive again later.
    arriving = [*reversed(parts(changes, 4, "change_id")), changes.where("change_id % 3 = 0").coalesce(1)]
    for some in arriving:
        some.write.mode("append").parquet(source)
        live_store.run_album_change_stream(spark, sf001, source, f"{run}/checkpoint", run, 1)
    # Simulate a crash after the last batch was written but before it was committed: it runs again.
    commits = tmp_path / "run/checkpoint/commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    live_store.run_album_change_stream(spark, sf001, source, f"{run}/checkpoint", run, 1)
    assert (commits / str(last)).exists()
    assert_same(live_store.current_album_counts(spark, sf001, run), duck(sf001), live_store.STREAM_ALBUM_CHANGES_SQL)


def test_favourites_wait_for_late_invoices(spark, odd, tmp_path):
    run, folders = f"{tmp_path}/run", {n: f"{tmp_path}/{n}" for n in ("invoice_line", "invoice")}
    line, invoice = (read_table(spark, odd, n) for n in folders)
    arriving = zip([*parts(line, 2, "invoice_line_id"), line.limit(0)],
                   [invoice.limit(0), *parts(invoice, 2, "invoice_id")])
    for rows in arriving:
        for df, folder in zip(rows, folders.values()):
            df.write.mode("append").parquet(folder)
        live_store.run_favourite_genre_stream(spark, odd, *folders.values(), f"{run}/checkpoint", run)
    got = live_store.favourite_log(spark, run).before().select("customer_id", "genre_id", "lines")
    assert_same(got, duck(odd), FAVOURITE_GENRE_SQL)


def test_favourites_after_each_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchLog.__init__, "__defaults__", (2,))  # fold early
    shuffles, write = [], BatchLog.write

    def counted(log, rows, batch_id):
        if log._path.endswith("favourites"):
            shuffles.append(rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return write(log, rows, batch_id)

    monkeypatch.setattr(BatchLog, "write", counted)
    base, run, price = str(tmp_path), f"{tmp_path}/run", Decimal("0.99")

    def add(table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(table_path(base, table))

    # Tracks 1 to 3 have the genre of the same number, track 4 has none.
    add("track", [(i, "A", None, None, i if i < 4 else None, None, 1000, None, price) for i in range(1, 5)])
    # Invoice 2 came twice, invoice 3 has no customer.
    add("invoice", [(i, c, None, None, None, None, price) for i, c in ((1, 7), (2, 8), (2, 8), (3, None))])
    steps = [
        ([(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (9, 1)], {7: (2, 2), 8: (3, 2), None: (1, 1)}),
        ([(1, 3), (1, 4), (2, 1)], {7: (2, 2), 8: (1, 2), None: (1, 1)}),  # ties go to the lowest genre, new or old
        ([(1, 1), (None, 1)], {7: (2, 2), 8: (1, 2), None: (1, 1)}),
        ([(1, 3), (2, 3)], {7: (3, 3), 8: (3, 4), None: (1, 1)})]
    for lines, want in steps:
        add("invoice_line", [(0, invoice, track, price, 1) for invoice, track in lines])
        live_store.run_favourite_genre_stream(spark, base, *(table_path(base, n) for n in ("invoice_line", "invoice")),
                                              f"{run}/checkpoint", run)
        got = live_store.favourite_log(spark, run).before().collect()
        assert {r.customer_id: (r.genre_id, r.lines) for r in got} == want
    # One shuffle for the batch's favourites and one for the earlier ones.
    assert shuffles == [2] * len(steps)


def test_profiles_read_each_file_once(spark, odd, tmp_path, monkeypatch):
    base, state, read = f"{tmp_path}/tables", f"{tmp_path}/state", []
    names = ["band_docs", "invoice"]
    original = profiles.profile_rows
    monkeypatch.setattr(profiles, "profile_rows", lambda df: read.append(df.count()) or original(df))
    split = {n: parts(read_table(spark, odd, n), 3, *SCHEMAS[n].fieldNames()[:2]) for n in names}
    for round_parts in zip(*split.values()):
        for name, df in zip(names, round_parts):
            df.write.mode("append").parquet(table_path(base, name))
        found = profiles.profile_new_files(spark, base, state, names).collect()
    assert profiles.profile_new_files(spark, base, state, names).exceptAll(
        spark.createDataFrame(found, "table_name string, column_name string, row_count long, null_count long, "
                                     "distinct_count double")).isEmpty()
    assert sum(read) == sum(read_table(spark, odd, n).count() for n in names)
    for name in names:
        df = read_table(spark, odd, name)
        rows = {r.column_name: r for r in found if r.table_name == name}
        assert list(map(str, sorted(rows))) == sorted(df.columns)
        for column in df.columns:
            r, values = rows[column], df.select(column).where(F.col(column).isNotNull())
            assert (r.row_count, r.null_count) == (df.count(), df.count() - values.count())
            exact = values.distinct().count()
            assert abs(r.distinct_count - exact) <= 0.05 * exact


def test_log_folds_and_replays(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", "k long, n long", summed("k", "n"), every=2)
    log.start()
    for batch_id in (0, 1, 1, 2, 3, 3, 4):  # 1 and 3 run twice
        log.write(spark.createDataFrame([(1, 1), (batch_id, 10)], "k long, n long"), batch_id)
    assert {r.k: r.n for r in log.before().collect()} == {0: 10, 1: 15, 2: 10, 3: 10, 4: 10}
    assert {r.k: r.n for r in log.before(2).collect()} == {0: 10, 1: 12}
