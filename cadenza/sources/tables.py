"""Reading the store's tables with declared schemas.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reading
with the declared schema keeps types fixed (money stays decimal(10,2))
and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MEMBER = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
])
_TRACK_ENTRY = T.StructType([
    T.StructField("position", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.StringType()),
])
_RELEASE = T.StructType([
    T.StructField("release_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("is_master", T.BooleanType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("tracklist", T.ArrayType(_TRACK_ENTRY)),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "genre": _schema(("genre_id", I), ("name", S)),
    "playlist": _schema(("playlist_id", L), ("name", S)),
    "artist": _schema(("artist_id", L), ("name", S)),
    "album": _schema(("album_id", L), ("title", S), ("artist_id", L)),
    "track": _schema(("track_id", L), ("name", S), ("album_id", L), ("media_type_id", I),
                     ("genre_id", I), ("composer", S), ("milliseconds", I), ("bytes", L),
                     ("unit_price", MONEY)),
    "playlist_track": _schema(("playlist_id", L), ("track_id", L)),
    "staff": _schema(("employee_id", L), ("last_name", S), ("first_name", S), ("title", S),
                     ("reports_to", L), ("birth_date", D), ("hire_date", D), ("city", S),
                     ("country", S), ("email", S)),
    "shopper": _schema(("customer_id", L), ("first_name", S), ("last_name", S), ("company", S),
                       ("address", S), ("city", S), ("state", S), ("country", S),
                       ("postal_code", S), ("phone", S), ("fax", S), ("email", S),
                       ("support_rep_id", L)),
    "invoice": _schema(("invoice_id", L), ("customer_id", L), ("invoice_date", TS),
                       ("billing_city", S), ("billing_state", S), ("billing_country", S),
                       ("total", MONEY)),
    "invoice_line": _schema(("invoice_line_id", L), ("invoice_id", L), ("track_id", L),
                            ("unit_price", MONEY), ("quantity", I)),
    "song_feed": _schema(("submission_id", L), ("artist_name", S), ("album_name", S),
                         ("song_name", S), ("genre_name", S), ("length", S), ("media", S),
                         ("price", MONEY), ("submitted_at", TS), ("received_at", TS)),
    "band_docs": _schema(("band_id", L), ("band_name", S), ("place_of_origin", S),
                         ("members", T.ArrayType(_MEMBER)), ("releases", T.ArrayType(_RELEASE)),
                         ("fetched_at", TS)),
    "album_change": _schema(("change_id", L), ("album_id", L), ("title", S), ("artist_id", L), ("changed_at", TS)),
    "artist_import": _schema(("import_id", L), ("name", S), ("shop", S)),
}

# The tables that make up the dataset, in the order reports list them.
DATASET_TABLES = ["genre", "playlist", "artist", "album", "track", "playlist_track", "staff",
                  "shopper", "invoice", "invoice_line", "song_feed", "band_docs"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema (or the given one)."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    """A dataset as a dict of lazily scanned tables."""
    return {n: read_table(spark, base_dir, n) for n in (names or DATASET_TABLES)}


def register_views(spark: SparkSession, base_dir: str, names=None) -> list[str]:
    """Name each table as a temporary view so SQL (and views over views) can use it."""
    names = list(names or DATASET_TABLES)
    for n in names:
        read_table(spark, base_dir, n).createOrReplaceTempView(n)
    return names
