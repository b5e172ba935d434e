"""Structured Streaming jobs: album counters and the song feed, kept current batch by batch.

Each job reads a table folder as a file stream, keeps its state in a
checkpoint and writes every micro-batch to a folder named after the
batch id. A batch replayed after a restart overwrites its own folder with
the same rows, and the counters are absolute values (not increments), so
a replay never counts twice. ``trigger(availableNow=True)`` processes
what has arrived and stops; the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.durations import duration_seconds
from cadenza.functions.media import media_type_id
from cadenza.functions.text import blank_to_null
from cadenza.session import new_run_dir
from cadenza.sources.tables import SCHEMAS, table_path, read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    """Keep large keyed state (every seen id) on disk rather than in executor memory.

    The total number of state rows is left out of progress reports: counting it costs another
    lookup for every row written. A session's own settings stay as they are.
    """
    store = "spark.sql.streaming.stateStore"
    for key, value in ((f"{store}.providerClass", ROCKSDB), (f"{store}.rocksdb.trackTotalNumberOfRows", "false")):
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A Parquet table as a file stream.

    A table stored as a folder (the usual layout on shared storage) streams
    every file that lands in it. A table stored as one local file is
    streamed from its folder, filtered to its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(os.path.abspath(local))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _latest_per_key(spark: SparkSession, out: str, key: str, schema: str) -> DataFrame:
    """The value from the newest batch for every key written by a counter stream."""
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(out)
    newest = F.max(F.struct("batch_id", *[c for c in rows.columns if c not in (key, "batch_id")]))
    agg = rows.groupBy(key).agg(newest.alias("_v"))
    return agg.select(key, *[F.col(f"_v.{c}").alias(c)
                             for c in rows.columns if c not in (key, "batch_id")])


def run_album_count_stream(spark: SparkSession, album_source: str, checkpoint: str, out: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Count albums per artist from a stream of album rows until the source is drained."""
    albums = stream_table(spark, album_source, SCHEMAS["album"], max_files_per_trigger)
    counts = albums.groupBy("artist_id").agg(F.count(F.lit(1)).alias("no_albums"))
    q = (counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def album_counters(spark: SparkSession, artist: DataFrame, out: str) -> DataFrame:
    """Current counter of every artist row, 0 for artists that have no album yet."""
    latest = _latest_per_key(spark, out, "artist_id", "artist_id long, no_albums long")
    return (artist.select("artist_id").join(latest, "artist_id", "left")
            .select("artist_id", F.coalesce("no_albums", F.lit(0)).cast("bigint").alias("no_albums")))


def stream_album_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every artist's album counter current while album rows arrive as a stream."""
    run = new_run_dir(spark, "stream_album_counts", out_dir)
    out = f"{run}/counters"
    run_album_count_stream(spark, table_path(base_dir, "album"), f"{run}/checkpoint", out,
                           max_files_per_trigger)
    return album_counters(spark, read_table(spark, base_dir, "artist"), out)


# ---------------------------------------------------------------- the song feed

def normalised_feed(rows: DataFrame) -> DataFrame:
    """Feed rows with trimmed names, parsed seconds, media id and acceptance."""
    return rows.select(
        "submission_id", F.trim("artist_name").alias("artist_name"),
        F.trim("song_name").alias("song_name"), duration_seconds("length").alias("seconds"),
        media_type_id("media").alias("media_type_id"), "received_at",
        F.lower(blank_to_null("genre_name")).alias("genre"))


def accepted(norm: DataFrame):
    return (F.coalesce(F.col("seconds") > 0, F.lit(False))
            & F.coalesce(F.col("artist_name") != "", F.lit(False))
            & F.coalesce(F.col("song_name") != "", F.lit(False)))


SONG_COLUMNS = ["submission_id", "artist_name", "song_name", "seconds", "media_type_id",
                "received_at"]


def _feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None):
    _use_disk_state(spark)
    rows = stream_table(spark, source, SCHEMAS["song_feed"], max_files_per_trigger)
    # Seen submission ids live in checkpointed state; a copy arriving in a
    # later batch is dropped there.
    return rows.dropDuplicates(["submission_id"])


def run_song_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Append accepted songs to ``out/accepted`` and rejected ones to ``out/quarantine``."""
    fresh = _feed_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        norm = normalised_feed(batch).persist()
        ok = accepted(norm)
        norm.where(ok).select(*SONG_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/accepted/batch_id={batch_id}")
        norm.where(~ok).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        norm.unpersist()

    q = (fresh.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def accepted_songs(spark: SparkSession, out: str) -> DataFrame:
    schema = ("submission_id long, artist_name string, song_name string, seconds int, "
              "media_type_id int, received_at timestamp_ntz, batch_id long")
    return spark.read.schema(schema).parquet(f"{out}/accepted").select(*SONG_COLUMNS)


def stream_new_songs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the song feed as a stream, dropping redelivered submissions; return accepted songs."""
    run = new_run_dir(spark, "stream_new_songs", out_dir)
    run_song_stream(spark, table_path(base_dir, "song_feed"), f"{run}/checkpoint", run,
                    max_files_per_trigger)
    return accepted_songs(spark, run)


def run_genre_count_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Count accepted distinct submissions per genre from the feed stream."""
    norm = normalised_feed(_feed_stream(spark, source, max_files_per_trigger))
    counts = norm.where(accepted(norm)).groupBy("genre").agg(F.count(F.lit(1)).alias("songs"))
    q = (counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def genre_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema("genre string, songs long, batch_id long").parquet(out)
    # NULL genre is a group of its own; the newest batch holds its current count.
    w = Window.partitionBy("genre").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("genre", F.col("songs").cast("bigint")))


def stream_genre_song_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-genre counts of accepted submitted songs, kept current as the feed streams in."""
    run = new_run_dir(spark, "stream_genre_song_counts", out_dir)
    out = f"{run}/counters"
    run_genre_count_stream(spark, table_path(base_dir, "song_feed"), f"{run}/checkpoint", out,
                           max_files_per_trigger)
    return genre_counts(spark, out)


# ---------------------------------------------------------------- invoice revenue

def run_revenue_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Sum invoice totals per billing country from a stream of invoice rows."""
    invoices = stream_table(spark, source, SCHEMAS["invoice"], max_files_per_trigger)
    revenue = invoices.groupBy("billing_country").agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("invoices"))
    q = (revenue.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def country_revenue(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema(
        "billing_country string, revenue decimal(20,2), invoices long, batch_id long").parquet(out)
    # A NULL country is a group of its own; the newest batch holds its current totals.
    w = Window.partitionBy("billing_country").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("billing_country", "revenue", "invoices"))


def stream_invoice_revenue(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-country revenue and invoice count, kept current while invoices arrive as a stream."""
    run = new_run_dir(spark, "stream_invoice_revenue", out_dir)
    out = f"{run}/counters"
    run_revenue_stream(spark, table_path(base_dir, "invoice"), f"{run}/checkpoint", out,
                       max_files_per_trigger)
    return country_revenue(spark, out)


STREAM_INVOICE_REVENUE_SQL = """
SELECT billing_country, CAST(sum(total) AS DECIMAL(20,2)) AS revenue, count(*) AS invoices
FROM invoice GROUP BY billing_country
"""


def _accepted_songs_sql() -> str:
    from cadenza.plans.feed import DUCK_MEDIA, DUCK_SECONDS
    return f"""
WITH s AS (SELECT DISTINCT * FROM song_feed),
n AS (SELECT submission_id, trim(artist_name) AS artist_name, trim(song_name) AS song_name,
             {DUCK_SECONDS.format(x='length')} AS seconds,
             CAST({DUCK_MEDIA.format(m='media')} AS INTEGER) AS media_type_id, received_at,
             lower(nullif(trim(genre_name), '')) AS genre FROM s)
SELECT * FROM n WHERE coalesce(seconds > 0, false) AND coalesce(artist_name <> '', false)
  AND coalesce(song_name <> '', false)
"""


STREAM_NEW_SONGS_SQL = f"""
SELECT submission_id, artist_name, song_name, seconds, media_type_id, received_at
FROM ({_accepted_songs_sql()})
"""

STREAM_GENRE_SONG_COUNTS_SQL = f"""
SELECT genre, count(*) AS songs FROM ({_accepted_songs_sql()}) GROUP BY genre
"""


# ---------------------------------------------------------------- track sales

_SALES = "track_id long, units long, revenue decimal(20,2)"


def _running_totals(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The newest totals, or the newest of a batch below ``before``."""
    rows = spark.read.schema(f"{_SALES}, batch_id long").parquet(out)
    batches = rows if before is None else rows.where(F.col("batch_id") < before)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == (-1 if newest is None else newest)).drop("batch_id")


def run_sales_stream(spark: SparkSession, lines: str, invoices: str, checkpoint: str, out: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Add up sold units and revenue per track once a line's invoice has arrived.

    The stream-stream join keeps lines of unknown invoices in its state, across
    restarts, until the invoice comes. Each batch writes the complete totals: those of
    the batch before plus its own lines. A replayed batch starts from the same
    earlier totals and overwrites its own folder.
    """
    _use_disk_state(spark)
    # Totals start from nothing; the folder of a later run holds this already.
    spark.createDataFrame([], _SALES).write.mode("ignore").parquet(f"{out}/batch_id=-1")
    line = stream_table(spark, lines, SCHEMAS["invoice_line"], max_files_per_trigger).select(
        "invoice_id", "track_id", "quantity", "unit_price")
    invoice = stream_table(spark, invoices, SCHEMAS["invoice"], max_files_per_trigger).select("invoice_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("track_id", F.col("quantity").cast("bigint").alias("units"),
                           (F.col("unit_price") * F.col("quantity")).cast("decimal(20,2)").alias("revenue"))
        old = _running_totals(spark, out, batch_id)
        (old.union(new).groupBy("track_id")
         .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    q = (line.join(invoice, "invoice_id").writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_track_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Units and revenue per track, kept current while invoices and their lines arrive as streams."""
    run = new_run_dir(spark, "stream_track_sales", out_dir)
    run_sales_stream(spark, table_path(base_dir, "invoice_line"), table_path(base_dir, "invoice"),
                     f"{run}/checkpoint", f"{run}/totals", max_files_per_trigger)
    return _running_totals(spark, f"{run}/totals")


STREAM_TRACK_SALES_SQL = """
SELECT l.track_id, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id GROUP BY l.track_id
"""
