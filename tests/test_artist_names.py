"""Spellings of artist names, against plain versions that compare every pair."""

from collections import Counter

import pytest

from cadenza.plans import artist_names
from cadenza.sources.tables import read_table


def test_bare_names():
    assert artist_names.bare_name("Zoé/Bram!") == artist_names.bare_name("ZOE & BRAM") == "zoebram"
    assert artist_names.bare_name("Bjørn 2") == "bjørn2" and artist_names.bare_name(" -! ") == ""


def entries(spark, base):
    return [("artist", r.artist_id, r.name) for r in read_table(spark, base, "artist").collect()] + [
        ("artist_import", r.import_id, r.name) for r in read_table(spark, base, "artist_import").collect()]


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_similar_names(spark, store, request):
    base = request.getfixturevalue(store)
    kept, want = {}, Counter()
    for source, i, name in sorted(entries(spark, base), key=lambda e: e[:2]):
        key = artist_names.bare_name(name or "")
        if key and kept.setdefault(key, (source, i)) != (source, i):
            want[source, i, *kept[key]] += 1
    got = artist_names.merge_similar_names(spark, base)
    assert got.columns == ["source", "entry_id", "kept_source", "kept_id"]
    assert want and Counter(map(tuple, got.collect())) == want


def one_error(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return (a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]
            or (a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:]))


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_misspelt_names(spark, store, request):
    base = request.getfixturevalue(store)
    lowest, imported = {}, []
    for source, i, name in entries(spark, base):
        key = artist_names.bare_name(name or "")
        if source == "artist" and key:
            lowest[key] = min(i, lowest.get(key, i))
        elif key:
            imported.append((i, key))
    want = {}
    for i, key in imported:
        near = [] if key in lowest else [k for k in lowest if one_error(key, k)]
        if near:
            want[i] = (min(map(lowest.get, near)), len(near))
    got = artist_names.match_misspelt_artists(spark, base).collect()
    assert want and {r.import_id: (r.artist_id, r.candidates) for r in got} == want and len(got) == len(want)


def test_every_kind_of_typing_error(spark):
    names = ["abcd", "bacd", "abdc", "abc", "abcde", "xabcd", "abxd", "acbd", "dbca", "aabb", "abab", "aab", "", "a"]
    keys = spark.createDataFrame([(n,) for n in names], "key string")
    got = Counter(map(tuple, artist_names.one_error_apart(keys, keys).collect()))
    assert got == Counter((a, b) for a in names for b in names if one_error(a, b))
