"""General operators on small hand-built tables with ties, NULLs and repeats."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.operators.edits import append_with_ids, delete_where, update_from
from cadenza.operators.filters import compare_to_aggregate, pattern_exclude, within_stddev
from cadenza.operators.joins import anti_join
from cadenza.operators.keys import global_rank, with_dense_ids
from cadenza.operators.ranking import arg_max_per_group, nth_highest, top_with_ties
from cadenza.operators.sampling import split_by_group


def test_pattern_exclude_needs_spaces_and_drops_nulls(spark):
    df = spark.createDataFrame([(1, "Queen"), (2, "a Queen b"), (3, None), (4, "x queen y"),
                                (5, "Freddie Queen")], "id int, composer string")
    kept = sorted(r.id for r in pattern_exclude(df, "composer", "% Queen %").collect())
    assert kept == [1, 5]
    kept = sorted(r.id for r in pattern_exclude(df, "composer", "% Queen %", keep_nulls=True).collect())
    assert kept == [1, 3, 5]


def test_within_stddev_uses_population_deviation(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10, 10, 10, 10, 14, 20])],
                               "id int, length int")
    assert sorted(r.length for r in within_stddev(df, "length").collect()) == [10, 10, 10, 10, 14]


def test_compare_to_aggregate_rejects_bad_arguments(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 9)], "id int, length int")
    assert [r.id for r in compare_to_aggregate(df, "length", "<=", "min").collect()] == [1]
    assert sorted(r.id for r in compare_to_aggregate(df, "length", ">", "AVG").collect()) == [3]
    for rel, agg in [("!=", "AVG"), (">", "std"), ("> 0 OR 1=1 --", "AVG")]:
        with pytest.raises(ValueError):
            compare_to_aggregate(df, "length", rel, agg)


def test_anti_join_null_handling(spark):
    emp = spark.createDataFrame([(1,), (2,)], "employee_id long")
    reps = spark.createDataFrame([(1,), (None,)], "rep long")
    assert [r[0] for r in anti_join(emp, reps, "employee_id", "rep").collect()] == [2]
    assert anti_join(emp, reps, "employee_id", "rep", null_aware=True).count() == 0
    empty = spark.createDataFrame([], "rep long")
    assert anti_join(emp, empty, "employee_id", "rep", null_aware=True).count() == 2


def test_nth_highest_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 3), ("e", 1)], "n string, c int")
    assert sorted(r.n for r in nth_highest(df, "c", 2).collect()) == ["c", "d"]
    assert nth_highest(df, "c", 4).count() == 0
    assert sorted(r.n for r in top_with_ties(df, "c").collect()) == ["a", "b"]


def test_arg_max_ties_go_to_lowest(spark):
    df = spark.createDataFrame([(1, 2, 4), (1, 1, 4), (1, 3, 1), (2, 5, 1)],
                               "customer_id long, genre_id int, lines long")
    got = {r.customer_id: (r.genre_id, r.lines) for r in
           arg_max_per_group(df, ["customer_id"], "lines", "genre_id").collect()}
    assert got == {1: (1, 4), 2: (5, 1)}


def test_dense_ids_equal_row_number_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 613).alias("k"), "id")
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(
        Window.orderBy("k", "id")).alias("rn")).collect()}
    for parts in (1, 3, 11):
        got = {r.id: r.x for r in with_dense_ids(df.repartition(parts), "x", ["k", "id"],
                                                  partitions=parts + 2).collect()}
        assert got == want


def test_append_with_ids_continues_from_maximum(spark):
    empty = spark.createDataFrame([], "id long, name string")
    rows = spark.createDataFrame([("b",), ("a",)], "name string")
    assert sorted((r.id, r.name) for r in append_with_ids(empty, rows, "id", ["name"]).collect()) == [
        (1, "a"), (2, "b")]
    target = spark.createDataFrame([(1, "x"), (9, "y")], "id long, name string")
    assert [r.id for r in append_with_ids(target, rows, "id", ["name"]).orderBy("id").collect()] == [
        10, 11]


def test_global_rank_is_competition_rank(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1)], "n string, c long")
    got = {r.n: r.pos for r in global_rank(df, "c", "pos").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_delete_where_keeps_null_predicate(spark):
    df = spark.createDataFrame([(1, 2005), (2, None), (3, 2015)], "id int, y int")
    assert sorted(r.id for r in delete_where(df, F.col("y") < 2010).collect()) == [2, 3]


def test_update_from_adds_column_and_keeps_unmatched(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "customer_id long, name string")
    s = spark.createDataFrame([(1, 7)], "customer_id long, genre_id int")
    out = update_from(t, s, ["customer_id"], {"fav": "genre_id"}, new_columns={"fav": "int"})
    assert out.columns == ["customer_id", "name", "fav"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 7), (2, "b", None)]


def test_split_by_group_is_exact_whole_and_stable(spark):
    # Ten albums, two of which share a title under different artists.
    rows = [(i * 10 + j, f"artist{i}", f"title{i}" if i != 9 else "title0")
            for i in range(10) for j in range(1 + i % 3)]
    df = spark.createDataFrame(rows, "track_id long, artist_name string, album_title string")
    keys = ["artist_name", "album_title"]
    out = split_by_group(df, keys, 0.8, seed=3)
    assert out.count() == df.count()
    parts = {tuple(r[:2]): r[2] for r in out.select(*keys, "part").distinct().collect()}
    assert len(parts) == 10
    assert sum(1 for v in parts.values() if v == 0) == 8
    again = split_by_group(df.repartition(5), keys, 0.8, seed=3)
    assert {tuple(r[:2]): r[2] for r in again.select(*keys, "part").distinct().collect()} == parts


def test_ids_dense_on_shuffled_input(spark):
    # Join output arrives in no fixed order; ids must still be dense and unique.
    left = spark.range(0, 4000).repartition(9).select((F.col("id") % 500).alias("g"), "id")
    right = spark.range(0, 500).repartition(4).select(F.col("id").alias("g"), (F.col("id") * 3).alias("w"))
    joined = left.join(right, "g")
    from cadenza.operators.keys import with_hashed_ids
    for out in (with_hashed_ids(joined, "x", ["id"], start=10),
                with_dense_ids(joined, "x", ["w", "id"], start=10)):
        ids = sorted(r.x for r in out.collect())
        assert ids == list(range(11, 4011))


def test_shared_titles_salting_gives_the_same_pairs(spark, sf001):
    from cadenza.plans.store_reports import shared_album_titles
    from compare import spark_rows
    plain = shared_album_titles(spark, sf001)
    salted = shared_album_titles(spark, sf001, bucket_names=3)
    assert spark_rows(salted) == spark_rows(plain)
    assert plain.count() == plain.distinct().count()


def test_names_of_a_common_title_are_sent_a_bounded_number_of_times(spark):
    from cadenza.plans.store_reports import _title_buckets
    named = spark.range(900).selectExpr("if(id < 800, 'Live', 'Debut') as title", "id as name")
    got = {r.title: r._buckets for r in _title_buckets(named, bucket_names=10, most_buckets=32).collect()}
    assert got == {"Live": 32, "Debut": 10}


def test_left_join_nulls_aside_matches_plain_left_join(spark):
    from cadenza.operators.joins import left_join_nulls_aside
    from compare import spark_rows
    left = spark.createDataFrame([(1, 10), (2, None), (3, 11), (4, None), (5, 99)], "id int, k int")
    right = spark.createDataFrame([(10, "a"), (11, "b"), (11, "c")], "k int, v string")
    got = left_join_nulls_aside(left, right, "k")
    assert got.columns == ["k", "id", "v"]
    assert spark_rows(got) == spark_rows(left.join(right, "k", "left"))


def test_find_where_pattern_search_and_exclude_values(spark):
    from cadenza.operators.filters import exclude_values, find_where, pattern_search
    # The customers and tracks are made up for the test.
    df = spark.createDataFrame([(1, "USA", None, "Velvet Road"), (2, "USA", "CA", "velvet"),
                                (3, "Brazil", None, "Road"), (4, None, None, None)],
                               "id int, country string, state string, name string")
    got = find_where(df, {"country": "USA"}, is_null=["state"], columns={"cid": "id"}).collect()
    assert [tuple(r) for r in got] == [(1,)]
    found = pattern_search(df, "name", "%VELVET%", order_by=["id"]).collect()
    assert [r.id for r in found] == [1, 2]
    kept = exclude_values(df, "country", ["usa"], ignore_case=True).collect()
    assert [r.id for r in kept] == [3]
