"""Document files: a top-level JSON array of objects, loaded as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_array(spark: SparkSession, path: str, schema: T.StructType,
                    with_index: bool = True) -> DataFrame:
    """Rows of every JSON array file under ``path``, with a 0-based ``index`` in file order.

    A JSON array cannot be split, so each file is parsed by one task; many
    files are read in parallel. Large feeds should arrive as JSON Lines,
    which ``spark.read.json`` splits freely. Fields missing from an object
    are NULL; a field holding a string in one object and a list in another
    can be declared as ``variant`` and normalised afterwards.
    """
    text = spark.read.text(path, wholetext=True)
    docs = text.select(F.input_file_name().alias("_file"),
                       F.from_json("value", T.ArrayType(schema)).alias("_docs"))
    rows = docs.select("_file", F.posexplode("_docs").alias("index", "_d"))
    cols = [F.col(f"_d.{f.name}").alias(f.name) for f in schema.fields]
    if with_index:
        cols = [F.col("index").cast("long")] + cols
    return rows.select(*cols)
