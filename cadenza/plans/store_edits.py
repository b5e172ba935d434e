"""Edits to the store: write-backs, deletes and recomputed counters.

Tables are Parquet, so an edit never changes files in place: each job
computes the new table, writes it to a fresh folder under the shared
output location (``out_dir``, else the session's shared folder) and
returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.edits import delete_unreferenced, delete_where, update_from
from cadenza.plans.store_reports import customer_genre_frame
from cadenza.operators.ranking import arg_max_per_group
from cadenza.session import new_run_dir
from cadenza.sources.sinks import stage, write_tables
from cadenza.sources.tables import read_table


def _t(spark, base_dir, name) -> DataFrame:
    return read_table(spark, base_dir, name)


def favourite_genre_writeback(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add each customer's most-bought genre to the customer table as a last column.

    The favourite genres are written once and read back, so the customer
    table and the returned report share one computation.
    """
    run = new_run_dir(spark, "favourite_genre_writeback", out_dir)
    counts = customer_genre_frame(spark, base_dir)
    fav = arg_max_per_group(counts, ["customer_id"], "lines", "genre_id")
    fav = stage(fav, f"{run}/favourite_genre")
    shopper = _t(spark, base_dir, "shopper")
    customer = update_from(shopper, fav, ["customer_id"], {"fav_genre_id": "genre_id"},
                           new_columns={"fav_genre_id": "int"})
    customer = stage(customer, f"{run}/customer")
    return (customer.select("customer_id", "fav_genre_id")
            .join(fav.select("customer_id", F.col("lines").alias("_lines")), "customer_id", "left")
            .select("customer_id", "fav_genre_id",
                    F.coalesce("_lines", F.lit(0)).cast("bigint").alias("fav_genre_lines")))


FAVOURITE_GENRE_WRITEBACK_SQL = """
WITH c AS (
  SELECT i.customer_id, t.genre_id, count(*) AS lines
  FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id JOIN track t ON t.track_id = l.track_id
  WHERE t.genre_id IS NOT NULL GROUP BY i.customer_id, t.genre_id),
f AS (SELECT customer_id, genre_id, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, genre_id) AS rn FROM c)
  WHERE rn = 1)
SELECT s.customer_id, f.genre_id AS fav_genre_id, coalesce(f.lines, 0) AS fav_genre_lines
FROM shopper s LEFT JOIN f ON f.customer_id = s.customer_id
"""


def _before_year(year: int):
    # Compare the bare column with a timestamp so the filter reaches the scan.
    return F.col("invoice_date") < F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")


def delete_invoices_before(spark: SparkSession, base_dir: str, year: int = 2010,
                           out_dir: str | None = None) -> DataFrame:
    """Drop invoices dated before 1 January of ``year``; undated invoices stay."""
    run = new_run_dir(spark, "delete_invoices_before", out_dir)
    kept = delete_where(_t(spark, base_dir, "invoice"), _before_year(year))
    kept = stage(kept, f"{run}/invoice")
    return kept.select("invoice_id", "customer_id", "invoice_date", "total")


DELETE_INVOICES_BEFORE_SQL = """
SELECT invoice_id, customer_id, invoice_date, total FROM invoice
WHERE invoice_date IS NULL OR invoice_date >= TIMESTAMP '2010-01-01 00:00:00'
"""


def delete_invoices_with_lines(spark: SparkSession, base_dir: str, year: int = 2010,
                               out_dir: str | None = None) -> DataFrame:
    """Drop invoices dated before ``year`` together with their lines; list the deleted rows.

    Undated invoices stay with their lines, and so do lines whose invoice was missing before.
    """
    run = new_run_dir(spark, "delete_invoices_with_lines", out_dir)
    invoice, line = _t(spark, base_dir, "invoice"), _t(spark, base_dir, "invoice_line")
    old = invoice.where(_before_year(year)).select("invoice_id").distinct()
    write_tables({"invoice": (delete_where(invoice, _before_year(year)), f"{run}/invoice"),
                  "invoice_line": (line.join(old, "invoice_id", "left_anti"), f"{run}/invoice_line")})
    lines = line.join(old, "invoice_id", "left_semi")
    return old.select(F.lit("invoice").alias("table_name"), F.col("invoice_id").alias("id")).union(
        lines.select(F.lit("invoice_line"), "invoice_line_id"))


DELETE_INVOICES_WITH_LINES_SQL = """
WITH old AS (SELECT invoice_id FROM invoice WHERE invoice_date < TIMESTAMP '2010-01-01 00:00:00')
SELECT 'invoice' AS table_name, invoice_id AS id FROM old
UNION ALL SELECT 'invoice_line', invoice_line_id FROM invoice_line WHERE invoice_id IN (SELECT invoice_id FROM old)
"""


def delete_customers_without_invoices(spark: SparkSession, base_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Keep only customers referenced by at least one invoice."""
    run = new_run_dir(spark, "delete_customers_without_invoices", out_dir)
    kept = delete_unreferenced(_t(spark, base_dir, "shopper"), _t(spark, base_dir, "invoice"),
                               "customer_id", "customer_id")
    kept = stage(kept, f"{run}/customer")
    return kept.select("customer_id", "country")


DELETE_CUSTOMERS_WITHOUT_INVOICES_SQL = """
SELECT customer_id, country FROM shopper s
WHERE EXISTS (SELECT 1 FROM invoice i WHERE i.customer_id = s.customer_id)
"""


def purge_old_invoices_and_customers(spark: SparkSession, base_dir: str, year: int = 2010,
                                     out_dir: str | None = None) -> DataFrame:
    """Delete invoices before ``year``, then the customers left with none."""
    run = new_run_dir(spark, "purge_old_invoices_and_customers", out_dir)
    invoices = delete_where(_t(spark, base_dir, "invoice"), _before_year(year))
    invoices = stage(invoices, f"{run}/invoice")
    per_customer = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("remaining_invoices"))
    shopper = _t(spark, base_dir, "shopper")
    customers = delete_unreferenced(shopper, invoices, "customer_id", "customer_id")
    customers = stage(customers, f"{run}/customer")
    return customers.select("customer_id").join(per_customer, "customer_id")


PURGE_OLD_INVOICES_AND_CUSTOMERS_SQL = """
WITH i AS (SELECT * FROM invoice WHERE invoice_date IS NULL OR invoice_date >= TIMESTAMP '2010-01-01')
SELECT s.customer_id, c.n AS remaining_invoices
FROM shopper s JOIN (SELECT customer_id, count(*) AS n FROM i GROUP BY customer_id) c
  ON c.customer_id = s.customer_id
"""


def album_counts(artist: DataFrame, album: DataFrame, only=None) -> DataFrame:
    """Album rows per artist row, 0 for artists without albums."""
    counts = album.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_n"))
    if only is not None:
        artist = artist.where(F.col("artist_id").isin(list(only)))
    return (artist.select("artist_id").join(counts, "artist_id", "left")
            .select("artist_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("no_albums")))


def refresh_album_counts(spark: SparkSession, base_dir: str, only=None,
                         out_dir: str | None = None) -> DataFrame:
    """Recount every artist's albums (or only the listed artists') and write the counters."""
    run = new_run_dir(spark, "refresh_album_counts", out_dir)
    counts = album_counts(_t(spark, base_dir, "artist"), _t(spark, base_dir, "album"), only)
    return stage(counts, f"{run}/artist_album_counts")


REFRESH_ALBUM_COUNTS_SQL = """
SELECT a.artist_id, coalesce(c.n, 0) AS no_albums FROM artist a
LEFT JOIN (SELECT artist_id, count(*) AS n FROM album GROUP BY artist_id) c ON c.artist_id = a.artist_id
"""


def apply_changes(counters: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a batch of signed album changes (+1 insert, -1 delete) to stored counters.

    Changes are summed per artist first, so the join sees one row per artist;
    changes for artists without a counter row are dropped.
    """
    delta = changes.groupBy("artist_id").agg(F.sum("sign").cast("bigint").alias("_d"))
    return (counters.join(delta, "artist_id", "left")
            .select("artist_id", (F.coalesce("no_albums", F.lit(0))
                                  + F.coalesce("_d", F.lit(0))).cast("bigint").alias("no_albums")))


def apply_album_changes(spark: SparkSession, base_dir: str, counters: DataFrame,
                        changes: DataFrame) -> DataFrame:
    """Adjust stored album counters by a batch of album changes instead of recounting.

    ``counters`` holds (artist_id, no_albums); ``changes`` holds
    (artist_id, sign). Artists of the store without a counter start at 0.
    """
    artist = _t(spark, base_dir, "artist").select("artist_id")
    start = artist.join(counters, "artist_id", "left")
    return apply_changes(start, changes)
