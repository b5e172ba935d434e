"""Physical plans stay inside the JVM: no Python evaluation, no cartesian products."""

import pytest

from cadenza.plans import catalogue, documents, feed, store_reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    (store_reports, "favourite_genre"), (store_reports, "customer_genre_counts"),
    (store_reports, "shared_album_titles"), (store_reports, "playlist_tracks"),
    (store_reports, "tracks_per_credited_artist"), (store_reports, "composer_ranking"),
    (store_reports, "second_most_credited_artist"), (store_reports, "average_invoice_by_country"),
    (store_reports, "employees_without_customers"), (store_reports, "track_sales"),
    (store_reports, "genre_revenue_by_year"), (store_reports, "playlist_lengths"),
    (catalogue, "tracks_with_artists"),
    (catalogue, "extract_music_tracks"), (catalogue, "compare_to_aggregate"),
    (catalogue, "within_stddev"), (catalogue, "bands_in_genre"), (catalogue, "random_prices"),
    (documents, "popular_genres"), (documents, "album_average_length"),
    (documents, "extreme_songs"), (documents, "albums_per_person"), (documents, "member_other_bands"),
    (feed, "names_exist"), (feed, "estimate_bytes"),
]


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_python_or_cartesian_nodes(spark, sf001, mod, name):
    plan = getattr(mod, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan], plan


def test_filters_reach_the_scan(spark, sf001):
    from cadenza.plans.store_edits import _before_year
    from cadenza.sources.tables import read_table
    df = read_table(spark, sf001, "invoice").where(_before_year(2010)).select("invoice_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(invoice_date" in plan and "ReadSchema: struct<invoice_id:bigint,invoice_date" in plan


@pytest.mark.parametrize("name,unread", [
    ("any_member_matches", "releases"), ("clean_member_name", "releases"),
    ("member_other_bands", "releases"), ("albums_per_person", "releases"),
    ("popular_genres", "tracklist")])
def test_band_documents_are_read_in_part(spark, sf001, name, unread):
    plan = getattr(documents, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "band_docs" in line]
    assert schemas and not [line for line in schemas if unread in line], plan


@pytest.mark.parametrize("mod,name,table", [
    (store_reports, "split_credits", "artist"), (store_reports, "credited_artist_albums", "artist"),
    (store_reports, "long_songs", "track"), (catalogue, "tracks_with_artists", "track")])
def test_large_tables_are_read_once(spark, sf001, mod, name, table):
    plan = getattr(mod, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]) == 1, plan


def test_rows_without_a_key_are_dealt_over_all_tasks(spark):
    from cadenza.operators.joins import left_join_nulls_aside

    left = spark.range(10).selectExpr("id", "nullif(id % 3, 0) as k")
    right = spark.range(5).selectExpr("nullif(id, 4) as k", "id as v").hint("merge")
    plan = left_join_nulls_aside(left, right, "k")._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and all("_cz_task" in line for line in exchanges), plan
