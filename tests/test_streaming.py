"""Streams survive a stop and a restart without losing or double-counting rows."""

import tempfile

from pyspark.sql import functions as F

from cadenza.plans.store_edits import album_counts
from cadenza.sources.tables import read_table
from cadenza.streaming import counters


def _scratch():
    return tempfile.mkdtemp(prefix="cadenza-stream-")


def test_album_counts_resume_after_restart(spark, odd):
    run = _scratch()
    source, ckpt, out = f"{run}/album_in", f"{run}/ckpt", f"{run}/out"
    album = read_table(spark, odd, "album")
    album.where("album_id % 2 = 0").repartition(3).write.parquet(source)
    counters.run_album_count_stream(spark, source, ckpt, out, max_files_per_trigger=1)
    # More albums arrive after the first run stopped.
    album.where("album_id % 2 = 1").repartition(2).write.mode("append").parquet(source)
    counters.run_album_count_stream(spark, source, ckpt, out, max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    counters.run_album_count_stream(spark, source, ckpt, out)
    artist = read_table(spark, odd, "artist")
    got = {r.artist_id: r.no_albums for r in counters.album_counters(spark, artist, out).collect()}
    want = {r.artist_id: r.no_albums for r in album_counts(artist, album).collect()}
    assert got == want


def test_new_songs_drop_copies_across_batches(spark, odd):
    run = _scratch()
    source = f"{run}/feed_in"
    feed = read_table(spark, odd, "song_feed")
    feed.repartition(4).write.parquet(source)
    counters.run_song_stream(spark, source, f"{run}/ckpt", run, max_files_per_trigger=1)
    # A redelivery of every row arrives later, in a new file.
    feed.coalesce(1).write.mode("append").parquet(source)
    counters.run_song_stream(spark, source, f"{run}/ckpt", run, max_files_per_trigger=1)
    songs = counters.accepted_songs(spark, run)
    assert songs.count() == songs.select("submission_id").distinct().count()
    batch = counters.normalised_feed(feed.dropDuplicates(["submission_id"]))
    want = batch.where(counters.accepted(batch)).select(*counters.SONG_COLUMNS)
    assert sorted(songs.collect()) == sorted(want.collect())


def test_genre_counts_match_batch(spark, odd):
    run = _scratch()
    source = f"{run}/feed_in"
    read_table(spark, odd, "song_feed").repartition(3).write.parquet(source)
    counters.run_genre_count_stream(spark, source, f"{run}/ckpt", f"{run}/out", max_files_per_trigger=1)
    got = {r.genre: r.songs for r in counters.genre_counts(spark, f"{run}/out").collect()}
    norm = counters.normalised_feed(read_table(spark, odd, "song_feed").dropDuplicates(["submission_id"]))
    want = {r.genre: r.n for r in norm.where(counters.accepted(norm)).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_invoice_revenue_resumes_and_matches_batch(spark, odd):
    run = _scratch()
    source = f"{run}/invoice_in"
    inv = read_table(spark, odd, "invoice")
    inv.where("invoice_id % 3 = 0").repartition(2).write.parquet(source)
    counters.run_revenue_stream(spark, source, f"{run}/ckpt", f"{run}/out", max_files_per_trigger=1)
    inv.where("invoice_id % 3 <> 0").repartition(3).write.mode("append").parquet(source)
    counters.run_revenue_stream(spark, source, f"{run}/ckpt", f"{run}/out", max_files_per_trigger=1)
    got = {r.billing_country: (r.revenue, r.invoices)
           for r in counters.country_revenue(spark, f"{run}/out").collect()}
    want = {r.billing_country: (r.revenue, r.invoices) for r in inv.groupBy("billing_country").agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("invoices")).collect()}
    assert got == want


def test_genre_counts_ignore_redelivery_after_restart(spark, odd):
    run = _scratch()
    source = f"{run}/feed_in"
    feed = read_table(spark, odd, "song_feed")
    feed.repartition(3).write.parquet(source)
    counters.run_genre_count_stream(spark, source, f"{run}/ckpt", f"{run}/out", max_files_per_trigger=1)
    first = {r.genre: r.songs for r in counters.genre_counts(spark, f"{run}/out").collect()}
    # Every submission is delivered again after the restart.
    feed.coalesce(1).write.mode("append").parquet(source)
    counters.run_genre_count_stream(spark, source, f"{run}/ckpt", f"{run}/out", max_files_per_trigger=1)
    assert {r.genre: r.songs for r in counters.genre_counts(spark, f"{run}/out").collect()} == first


def test_album_counts_survive_a_replayed_batch(spark, odd):
    import os
    run = _scratch()
    source, ckpt, out = f"{run}/album_in", f"{run}/ckpt", f"{run}/out"
    album = read_table(spark, odd, "album")
    album.repartition(3).write.parquet(source)
    counters.run_album_count_stream(spark, source, ckpt, out, max_files_per_trigger=1)
    # Simulate a crash after the last batch wrote its output but before it was committed:
    # without its commit marker, the restarted query runs that batch again.
    commits = sorted(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    counters.run_album_count_stream(spark, source, ckpt, out, max_files_per_trigger=1)
    artist = read_table(spark, odd, "artist")
    got = {r.artist_id: r.no_albums for r in counters.album_counters(spark, artist, out).collect()}
    want = {r.artist_id: r.no_albums for r in album_counts(artist, album).collect()}
    assert got == want


def test_feed_stream_splits_every_submission_once(spark, odd):
    run = _scratch()
    source = f"{run}/feed_in"
    feed = read_table(spark, odd, "song_feed")
    feed.repartition(2).write.parquet(source)
    counters.run_song_stream(spark, source, f"{run}/ckpt", run, max_files_per_trigger=1)
    accepted = counters.accepted_songs(spark, run).select("submission_id")
    rejected = spark.read.parquet(f"{run}/quarantine").select("submission_id")
    ids = feed.select("submission_id").distinct()
    assert accepted.join(rejected, "submission_id").count() == 0
    assert sorted(accepted.unionByName(rejected).collect()) == sorted(ids.collect())


def test_track_sales_wait_for_late_invoices_across_restarts(spark, tmp_path):
    from decimal import Decimal

    from cadenza.sources.tables import SCHEMAS
    from cadenza.streaming import counters
    lines, invoices, price = str(tmp_path / "lines"), str(tmp_path / "invoices"), Decimal("0.99")

    def add(path, table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(path)

    def run():
        counters.run_sales_stream(spark, lines, invoices, str(tmp_path / "cp"), str(tmp_path / "out"))
        return sorted(tuple(r) for r in counters._running_totals(spark, str(tmp_path / "out")).collect())

    add(lines, "invoice_line", [(1, 1, 5, price, 2), (2, 2, 5, price, 1)])
    add(invoices, "invoice", [(1, 1, None, None, None, None, price)])
    assert run() == [(5, 2, Decimal("1.98"))]
    assert run() == [(5, 2, Decimal("1.98"))]
    add(invoices, "invoice", [(2, 1, None, None, None, None, price)])
    assert run() == [(5, 3, Decimal("2.97"))]


def test_state_is_written_without_counting_its_rows(spark, tmp_path):
    from decimal import Decimal

    from cadenza.sources.tables import SCHEMAS
    lines, invoices, price = str(tmp_path / "lines"), str(tmp_path / "invoices"), Decimal("0.99")
    setting, counting, usual = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", *(
        spark.newSession() for _ in range(2))
    counting.conf.set(setting, "true")
    # State written by a session that counts is taken over by one that doesn't, and back again.
    # Repeated invoices count each time.
    for i, session in enumerate((counting, usual, counting)):
        session.createDataFrame([(i, 2 - i, 5, price, 1)], SCHEMAS["invoice_line"]).write.mode("append").parquet(lines)
        session.createDataFrame([(i, 1, None, None, None, None, price)] * 2, SCHEMAS["invoice"]).write.mode(
            "append").parquet(invoices)
        counters.run_sales_stream(session, lines, invoices, str(tmp_path / "cp"), str(tmp_path / "out"))
    assert [tuple(r) for r in counters._running_totals(spark, str(tmp_path / "out")).collect()] == [
        (5, 6, 6 * price)]
    assert (counting.conf.get(setting), usual.conf.get(setting)) == ("true", "false")
