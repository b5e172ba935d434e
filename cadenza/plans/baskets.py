"""What customers buy together: tracks that share invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import spread
from cadenza.operators.ranking import top_n_per_group
from cadenza.session import new_run_dir
from cadenza.sources.sinks import stage
from cadenza.sources.tables import read_table


def shared_baskets(held: DataFrame, bucket_tracks: int = 500) -> DataFrame:
    """Per pair of tracks (``track_id`` < ``other_track_id``) how many invoices hold both.

    ``held`` has one row per invoice and track, with the number of ``invoices`` that hold the
    track. It is dealt out by invoice once, and each invoice is joined with itself there. Only a very
    long invoice's tracks are dealt into buckets of about ``bucket_tracks``, and each pair of buckets
    is joined on its own, so the invoice's pairs spread over many tasks.
    ``held`` is counted first, so it should be a stored table.
    """
    rows, cell = held.count(), ["invoice_id", "_i", "_j"]
    buckets = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("invoice_id")) / bucket_tracks).cast("int")
    held = spread(held, rows, "invoice_id").withColumn("_n", buckets)
    short, long = held.where("_n = 1").drop("_n"), held.where("_n > 1")
    bucket = F.pmod(F.xxhash64("track_id"), F.col("_n")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    first = long.select(*short.columns, bucket.alias("_i"), every.alias("_j"))
    second = long.select(*short.columns, every.alias("_i"), bucket.alias("_j"))
    other = {"track_id": "other_track_id", "invoices": "other_invoices"}
    pairs = short.join(short.withColumnsRenamed(other), "invoice_id").unionByName(
        spread(first, rows, *cell).join(spread(second.withColumnsRenamed(other), rows, *cell), cell).drop("_i", "_j"))
    return (pairs.where("track_id < other_track_id")
            .groupBy("track_id", "other_track_id", "invoices", "other_invoices")
            .agg(F.count(F.lit(1)).alias("shared")))


def basket_partners(line: DataFrame, min_shared: int, keep) -> DataFrame:
    """Every pair of tracks with at least ``min_shared`` common invoices, in both directions.

    ``similarity`` is the share of common invoices among those that hold either track.
    Tracks on too few invoices to have partners are left out before pairs are made.
    """
    rows = line.count()
    held = spread(line.select("invoice_id", "track_id"), rows, "invoice_id").distinct()
    often = held.groupBy("track_id").agg(F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") >= min_shared)
    # Only the tracks are held in memory, not the lines of a track that very many invoices have.
    pairs = shared_baskets(keep(spread(held, rows, "track_id").join(often.hint("shuffle_hash"), "track_id"))).where(F.col("shared") >= min_shared)
    either = F.col("invoices") + F.col("other_invoices") - F.col("shared")
    ways = F.explode(F.array(*[F.struct(F.col(a).alias("track_id"), F.col(b).alias("other_track_id"))
                               for a, b in (("track_id", "other_track_id"), ("other_track_id", "track_id"))]))
    return (pairs.select(ways.alias("_way"), "shared", (F.col("shared") / either).alias("similarity"))
            .select("_way.*", "shared", "similarity"))


def bought_together(spark: SparkSession, base_dir: str, k: int = 10, min_shared: int = 2,
                    out_dir: str | None = None) -> DataFrame:
    """The ``k`` tracks most typically bought on the same invoice as each track.

    They rank by similarity, equal ones by the lowest track id.
    """
    run = new_run_dir(spark, "bought_together", out_dir)
    partners = basket_partners(read_table(spark, base_dir, "invoice_line"), min_shared,
                               lambda held: stage(held, f"{run}/held"))
    best = top_n_per_group(partners, ["track_id"], [F.desc("similarity"), F.asc("other_track_id")], k, "rank")
    return best.select("track_id", "other_track_id", "rank", "shared", "similarity")


BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT invoice_id, track_id FROM invoice_line),
often AS (SELECT track_id, count(*) AS n FROM held GROUP BY track_id),
pairs AS (SELECT a.track_id, b.track_id AS other_track_id, count(*) AS shared FROM held a JOIN held b
          ON a.invoice_id = b.invoice_id AND a.track_id <> b.track_id GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity FROM pairs p
           JOIN often x ON x.track_id = p.track_id JOIN often y ON y.track_id = p.other_track_id)
SELECT track_id, other_track_id, CAST(row_number() OVER (
         PARTITION BY track_id ORDER BY similarity DESC, other_track_id) AS INTEGER) AS rank, shared, similarity
FROM scored QUALIFY rank <= 10
"""
