"""Column functions on small hand-built rows, including awkward ones."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.functions.durations import duration_seconds, ms_to_seconds
from cadenza.functions.genres import genre_list_from_json
from cadenza.functions.media import estimate_bytes, media_type_id
from cadenza.functions.randomness import uniform
from cadenza.functions.text import clean_member_name, email_domain, split_token
from cadenza.operators.sampling import random_cents


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_split_token(spark):
    got = _one(spark, ["a & b", "a & b & c", "a &  & c", None, "solo"],
               lambda c: split_token(c, " & ", 2))
    assert got == ["b", "b", None, None, None]
    assert _one(spark, ["a & b"], lambda c: split_token(c, " & ", 3)) == [None]


def test_email_domain(spark):
    # The addresses are made up for the test.
    got = _one(spark, ["a.b@shop.co.test", "a@mail.shop.test", "a@host", "no.at", None,
                       "X@Shop.Example"], email_domain)
    assert got == ["shop", "mail", "", "no", None, "Shop"]


def test_media_and_bytes(spark):
    media = ["Protected AAC audio file", "mpeg audio file", "MPEG-4 video file", "FLAC audio file",
             "", None, "AAC"]
    assert _one(spark, media, media_type_id) == [2, 1, 3, None, None, None, 2]
    df = spark.createDataFrame([(2000, "MPEG-4 video file"), (200, "AAC"), (None, "AAC"),
                                (10, "FLAC")], "s int, m string")
    got = [r[0] for r in df.select(estimate_bytes("s", "m")).collect()]
    assert got == [2_500_000_000, 3_200_000, None, None]


def test_duration_seconds(spark):
    values = ["200", "3:20", "75:00", "0:00", "", "x", " 200 ", "3:7", "1:02:05", "-5", "2.5",
              "n/a", None, "0:60", "10:59"]
    assert _one(spark, values, duration_seconds) == [
        200, 200, 4500, 0, None, None, 200, None, None, None, None, None, None, None, 659]


def _python_seconds(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t.isascii() and t.isdigit():
        v = int(t)
        return v if v < 2**31 else None
    parts = t.split(":")
    if (len(parts) == 2 and parts[0].isascii() and parts[0].isdigit() and len(parts[1]) == 2
            and parts[1].isascii() and parts[1].isdigit() and int(parts[1]) < 60):
        v = int(parts[0]) * 60 + int(parts[1])
        return v if v < 2**31 else None
    return None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 0123456789:x.-", max_size=8)),
                min_size=1, max_size=40))
def test_duration_seconds_matches_plain_python(spark, values):
    assert _one(spark, values, duration_seconds) == [_python_seconds(v) for v in values]


def test_ms_to_seconds_rounds_half_away_from_zero(spark):
    got = _one(spark, [2500, 2499, 1500, 0, 999, -2500, 180_000], ms_to_seconds, "int")
    assert got == [3, 2, 2, 0, 1, -3, 180]


def test_clean_member_name(spark):
    assert _one(spark, ["Al Ray (2)", "Al Ray", None, "A (b) (c)", "(x)"],
                clean_member_name) == ["Al Ray", "Al Ray", None, "A", "(x)"]


def test_genre_list(spark):
    got = _one(spark, ['"Rock"', '["Rock", "Pop"]', "[]", "null", None], genre_list_from_json)
    assert got == [["Rock"], ["Rock", "Pop"], [], None, None]


def test_uniform_depends_on_key_not_partitioning(spark):
    df = spark.range(0, 2000)
    a = {r.id: r.u for r in df.repartition(7).select("id", uniform(5, "id").alias("u")).collect()}
    b = {r.id: r.u for r in df.repartition(2).select("id", uniform(5, "id").alias("u")).collect()}
    assert a == b
    assert all(0 <= v < 1 for v in a.values())
    assert 0.4 < sum(a.values()) / len(a) < 0.6


def test_random_cents_bounds(spark):
    prices = [r[0] for r in spark.range(0, 3000).select(random_cents(1, ["id"])).collect()]
    assert all(Decimal("1.00") <= p <= Decimal("5.00") for p in prices)
    assert all(p == p.quantize(Decimal("0.01")) for p in prices)
    assert len(set(prices)) > 300
