"""Reading document files and querying the tables through SQL views."""

import json
import os
import tempfile

from pyspark.sql import types as T

from cadenza.functions.genres import genre_list
from cadenza.plans import store_reports
from cadenza.sources.documents import read_json_array
from cadenza.sources.tables import register_views
from compare import spark_rows


def test_json_array_keeps_file_order_and_mixed_fields(spark):
    # The albums are made up for the test.
    folder = tempfile.mkdtemp(prefix="cadenza-json-")
    docs = [{"id": 3, "band": 1, "title": "Z", "genre": "Rock"},
            {"id": 1, "band": 1, "title": "A", "genre": ["Rock", "Pop"]},
            {"id": 2, "band": 2, "title": "M"}]
    with open(os.path.join(folder, "albums.json"), "w") as fh:
        json.dump(docs, fh, indent=2)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("band", T.LongType()),
                           T.StructField("title", T.StringType()),
                           T.StructField("genre", T.VariantType())])
    rows = read_json_array(spark, folder, schema).withColumn("genres", genre_list("genre")) \
        .select("index", "id", "title", "genres").orderBy("index").collect()
    assert [tuple(r) for r in rows] == [(0, 3, "Z", ["Rock"]), (1, 1, "A", ["Rock", "Pop"]),
                                        (2, 2, "M", None)]


def test_sql_views_give_the_same_answer(spark, sf001):
    register_views(spark, sf001, ["artist", "album"])
    spark.sql("""CREATE OR REPLACE TEMPORARY VIEW joint_credits AS
                 SELECT artist_id, name FROM artist
                 WHERE name IS NOT NULL AND NOT lower(name) <=> lower('Ensemble of Many & Friends')
                   AND (name ILIKE '%&%' OR name ILIKE '%feat.%' OR name ILIKE '%/%')""")
    via_sql = spark.sql("""SELECT album_id, title, artist_id FROM album
                           WHERE artist_id IN (SELECT artist_id FROM joint_credits)""")
    assert spark_rows(via_sql) == spark_rows(store_reports.collaboration_albums(spark, sf001))
