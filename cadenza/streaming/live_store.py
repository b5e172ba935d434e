"""Reports that follow the store while its changes and sales arrive as streams, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.ranking import arg_max_per_group
from cadenza.session import new_run_dir
from cadenza.sources.tables import SCHEMAS, read_table, table_path
from cadenza.streaming.batch_log import BatchLog, newest, summed
from cadenza.streaming.counters import _use_disk_state, stream_table


def _drain(stream: DataFrame, write, checkpoint: str) -> None:
    """Handle all that has arrived, batch by batch, and stop."""
    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- album changes

def album_counter_log(spark: SparkSession, out: str) -> BatchLog:
    """Albums per artist: the counts at the start and what every batch added or took away."""
    return BatchLog(spark, f"{out}/counters", "artist_id long, no_albums long", summed("artist_id", "no_albums"))


def run_album_change_stream(spark: SparkSession, base_dir: str, source: str, checkpoint: str, out: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Adjust album counters by a stream of album changes.

    For each album the newest change seen is kept. A batch only acts on albums for which it brings a
    newer one: the album leaves the artist that had it and joins the new one, if any. Late and
    repeated changes are older than what is kept or equal to it, so they do nothing.
    """
    album = read_table(spark, base_dir, "album").select("album_id", F.col("artist_id").alias("first_owner"))
    owners = BatchLog(spark, f"{out}/owners", "album_id long, change_id long, artist_id long, left_artist long",
                      newest("album_id", "change_id"))
    counters = album_counter_log(spark, out)
    owners.start()
    counters.start(read_table(spark, base_dir, "album").groupBy("artist_id").agg(F.count(F.lit(1)).alias("no_albums")))

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = newest("album_id", "change_id")(batch.select("album_id", "change_id", "artist_id"))
        known = owners.before(batch_id).select("album_id", F.col("change_id").alias("known_change"),
                                               F.col("artist_id").alias("known_owner"))
        left = F.when(F.col("known_change").isNull(), F.col("first_owner")).otherwise(F.col("known_owner"))
        moved = owners.write(
            changes.join(known, "album_id", "left").where("known_change is null or change_id > known_change")
            .join(album, "album_id", "left").select("album_id", "change_id", "artist_id", left.alias("left_artist")),
            batch_id)
        steps = (moved.select("artist_id", F.lit(1).alias("n")).union(moved.select("left_artist", F.lit(-1)))
                 .where(F.col("artist_id").isNotNull()))
        counters.write(steps.groupBy("artist_id").agg(F.sum("n").alias("no_albums")).where("no_albums != 0"), batch_id)

    changes = stream_table(spark, source, SCHEMAS["album_change"], max_files_per_trigger)
    _drain(changes.select("album_id", "change_id", "artist_id"), write, checkpoint)


def stream_album_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Every artist's album counter after a stream of changes with deletions, moves and late rows."""
    run = new_run_dir(spark, "stream_album_changes", out_dir)
    run_album_change_stream(spark, base_dir, table_path(base_dir, "album_change"), f"{run}/checkpoint", run,
                            max_files_per_trigger)
    return current_album_counts(spark, base_dir, run)


def current_album_counts(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """The counters as of the last batch, 0 for artists without albums."""
    return (read_table(spark, base_dir, "artist").select("artist_id")
            .join(album_counter_log(spark, out).before(), "artist_id", "left")
            .select("artist_id", F.coalesce("no_albums", F.lit(0)).cast("long").alias("no_albums")))


STREAM_ALBUM_CHANGES_SQL = """
WITH last AS (SELECT album_id, arg_max(struct_pack(a := artist_id), change_id).a AS artist_id
              FROM album_change GROUP BY album_id),
now AS (SELECT artist_id FROM last UNION ALL
        SELECT artist_id FROM album WHERE album_id NOT IN (SELECT album_id FROM last))
SELECT a.artist_id, count(n.artist_id) AS no_albums FROM artist a LEFT JOIN now n ON n.artist_id = a.artist_id
GROUP BY a.artist_id
"""


# ---------------------------------------------------------------- favourite genres

def favourite_log(spark: SparkSession, out: str) -> BatchLog:
    """Each customer's favourite genre as of the last batch that held lines of theirs."""
    return BatchLog(spark, f"{out}/favourites", "customer_id long, as_of long, genre_id int, lines long",
                    newest("customer_id", "as_of"))


def run_favourite_genre_stream(spark: SparkSession, base_dir: str, lines: str, invoices: str, checkpoint: str,
                               out: str, max_files_per_trigger: int | None = None) -> None:
    """Keep each customer's most-bought genre while invoices and their lines arrive.

    The join of the two streams holds lines back in its state until their invoice comes. Counts only
    grow, so a customer's favourite is either the earlier one or a genre whose count the batch raised.
    """
    _use_disk_state(spark)
    genre = read_table(spark, base_dir, "track").where("genre_id is not null").select("track_id", "genre_id")
    pair = ["customer_id", "genre_id"]
    counts = BatchLog(spark, f"{out}/counts", "customer_id long, genre_id int, lines long, total long",
                      summed(pair, "lines"))
    favourites = favourite_log(spark, out)
    counts.start()
    favourites.start()

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.join(genre, "track_id").groupBy(pair).agg(F.count(F.lit(1)).alias("lines"))
        earlier = counts.before(batch_id).withColumnRenamed("lines", "earlier")
        total = F.col("lines") + F.coalesce("earlier", F.lit(0))
        raised = counts.write(new.join(earlier, pair, "left").select(*pair, "lines", total.alias("total")), batch_id)
        best = arg_max_per_group(raised, ["customer_id"], "total", "genre_id")
        known = favourites.before(batch_id).select("customer_id", F.col("genre_id").alias("known_genre"),
                                                   F.col("lines").alias("known_lines"))
        stays = F.expr("known_lines > total or (known_lines = total and known_genre < genre_id)")
        favourites.write(best.join(known, "customer_id", "left").select(
            "customer_id", F.lit(batch_id).cast("long").alias("as_of"),
            F.when(stays, F.col("known_genre")).otherwise(F.col("genre_id")).alias("genre_id"),
            F.when(stays, F.col("known_lines")).otherwise(F.col("total")).alias("lines")), batch_id)

    line = stream_table(spark, lines, SCHEMAS["invoice_line"], max_files_per_trigger).select("invoice_id", "track_id")
    invoice = stream_table(spark, invoices, SCHEMAS["invoice"], max_files_per_trigger).select("invoice_id", "customer_id")
    _drain(line.join(invoice, "invoice_id").select("customer_id", "track_id"), write, checkpoint)


def stream_favourite_genre(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each customer's most-bought genre, kept current while invoices and their lines arrive as streams."""
    run = new_run_dir(spark, "stream_favourite_genre", out_dir)
    run_favourite_genre_stream(spark, base_dir, table_path(base_dir, "invoice_line"), table_path(base_dir, "invoice"),
                               f"{run}/checkpoint", run, max_files_per_trigger)
    return favourite_log(spark, run).before().select("customer_id", "genre_id", "lines")
