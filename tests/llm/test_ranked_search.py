"""Ranked search against scoring every text for every query."""

import math
import random
import re
from collections import Counter

import pytest

from cadenza.llm import ranked_search


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def plain_search(queries, docs, k=10):
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    total = sum(sum(c.values()) for _, c in docs)
    n_texts, spread = sum(1 for _, c in docs if c), Counter(t for _, c in docs for t in c)
    out = Counter()
    for item, text in queries:
        scored = []
        for i, own in docs:
            long = 25 + 75 * sum(own.values()) * n_texts // max(1, total)
            score = sum(times * math.floor(1000 * math.log((2 * n_texts + 2) / (2 * spread[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * long)) for t, times in terms(text).items() if t in own)
            if score > 0:
                scored.append((-score, i))
        out.update((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1))
    return out


@pytest.mark.parametrize("at_once", [10_000, 7])
def test_search_equals_scoring_everything(spark, odd_texts, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["Über", "ÜBER", "x-y", "É"]
    weights = [1 / (i + 1) for i in range(len(words))]  # a few words are in nearly every text
    docs = [(i, t) for i, t, _ in odd_texts]
    docs += [(1000 + i, " ".join(rng.choices(words, weights, k=rng.randint(1, 120)))) for i in range(900)]
    docs += docs[-30:]  # repeated rows tie
    queries = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 30)))) for i in range(20)]
    queries += [(3, "w0 w0 w250"), (None, "w7"), (50, None), (51, "..."), (52, "unheard"), (53, "quick the")]
    got = ranked_search.search_texts(spark.createDataFrame(queries, "item_id long, text string"),
                                     spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == plain_search(queries, docs)


def test_search_without_texts_or_queries(spark, odd_docs):
    queries = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert ranked_search.search_texts(queries, odd_docs.limit(0)).count() == 0
    assert ranked_search.search_texts(queries.limit(0), odd_docs).count() == 0
