"""Operators that compare rows with each other, against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from cadenza.llm import inputs, near_duplicates, repeated_spans, source_mixing, url_rules, vector_slices


def plain_repeats(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p:p + length] for _, b in texts for p in range(len(b) - length + 1))
    out = Counter()
    for i, b in texts:
        gone = set()
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone.update(range(p, p + length))
        runs = sum(p - 1 not in gone for p in gone)
        out[i, len(b), len(gone), runs, bytes(c for p, c in enumerate(b) if p not in gone)] += 1
    return out


@pytest.mark.parametrize("length,max_group", [(100, 4096), (64, 2)])
def test_repeated_passages(spark, odd_texts, monkeypatch, length, max_group):
    monkeypatch.setattr(repeated_spans.repeated_ranges, "__defaults__", (length, max_group))
    rng = random.Random(length)
    parts = ["".join(rng.choice("ab\0é") for _ in range(rng.randint(0, 200))) for _ in range(6)]
    rows = [(i, t) for i, t, _ in odd_texts]
    rows += [(100 + i, "".join(rng.choices(parts, k=4)) + "q" * i) for i in range(60)]
    got = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=length)
    found = Counter((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept))
                    for r in got.collect())
    assert found == plain_repeats(rows, length)


def test_texts_without_repeats_are_not_shuffled_for_removal(spark):
    passage = " ".join(f"shared{i}" for i in range(80))
    texts = [f"{i} " + (passage if i < 2 else f"text {i} alone") for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = repeated_spans.remove_repeats(docs)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan
    rows = cleaned.collect()
    assert sorted(r.doc_id for r in rows) == list(range(50))
    assert {r.doc_id for r in rows if r.spans} == {0, 1}
    assert all(r.kept == texts[r.doc_id].encode() for r in rows if r.doc_id > 1)


def test_near_duplicate_classes_equal_exact_similarity(spark, odd_texts):
    rng = random.Random(1)
    rows = [(i, t) for i, (_, t, _) in enumerate(odd_texts)]
    for group in range(15):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)}

    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    want, got = defaultdict(list), defaultdict(list)
    for i, x in enumerate(label):
        want[x].append(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in near_duplicates.near_duplicate_classes(docs).collect():
        got[r.class_id].append(r.doc_id)
    assert sorted(want.values()) == sorted(map(sorted, got.values()))
    assert near_duplicates.drop_near_duplicates(docs).count() == len(want)


def test_copies_are_found_among_texts_around_one_long_passage(spark):
    rng = random.Random(3)
    passage, texts = [f"p{i}" for i in range(150)], []
    for group in range(300):
        own = [f"g{group}w{i}" for i in range(50)]
        for copy in "ab":  # two copies of an absent original: 80-82% alike, others at most 60%
            edited = list(own)
            for at in rng.sample(range(5, 45, 6), 2):
                edited[at] = f"{copy}{at}"
            texts.append(" ".join(passage + edited))
    pairs = [[{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts[i:i + 2])]
             for i in range(0, len(texts), 2)]
    assert all(len(a & b) >= 0.8 * len(a | b) for a, b in pairs)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: (i // 2 * 2, 2) for i in range(len(texts))}


def test_marks_never_rule_out_similar_texts_and_keep_most_unlike_ones_apart(spark):
    rng = random.Random(5)
    base, texts = [f"w{rng.randrange(5000)}" for _ in range(200)], []
    for n in range(60):  # one text with ever more words replaced: from alike to unlike
        base = list(base)
        base[rng.randrange(200)] = f"new{n}"
        texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    described = near_duplicates._describe(docs, "doc_id", "text").cache()
    key, words = ({r.text_id: r[c] for r in described.collect()} for c in ("key", "words"))
    split = {i: np.frombuffer(w, "<u4").astype(np.uint64) for i, w in words.items()}
    every = [(a, b) for a in key for b in key if a < b]
    alike = {p for p in every if near_duplicates.similar(*(split[i] for i in p))}
    left = near_duplicates._plausible(spark.createDataFrame(every, "a long, b long"), described, 0.8)
    kept = set(map(tuple, left.collect()))
    assert alike <= kept and len(kept - alike) < 0.2 * len(every) and len(alike) < 0.5 * len(every)


def test_chosen_texts_leave_others_out_before_the_shuffle(spark):
    texts = spark.range(20_000).selectExpr("id * 7 - 70000 as text_id", "'some words' as words")
    ids = texts.filter("text_id % 10 = 0").select("text_id")
    chosen = near_duplicates._chosen(texts, ids)
    assert sorted(chosen.collect()) == sorted(texts.filter("text_id % 10 = 0").collect())
    assert "BroadcastHashJoin" in chosen._jdf.queryExecution().executedPlan().toString()


def test_free_memory_is_given_back_after_every_batch(monkeypatch):
    given_back = []

    class Pool:
        def release_unused(self):
            given_back.append(len(seen))

    seen = []
    batches = [pa.RecordBatch.from_pydict({"text": ["some words"] * 30}) for _ in range(2)]
    monkeypatch.setattr(inputs.pa, "default_memory_pool", Pool)
    for part in inputs.small_batches(iter(batches), most_rows=10):
        seen.append(part.num_rows)
    assert seen == [10] * 6 and given_back == [3, 6]


def test_moved_paragraphs_are_still_duplicates():
    words = np.random.default_rng(0).integers(0, 2**32, 3000).astype(np.uint64)
    assert near_duplicates.similar(words, np.concatenate((words[1500:], words[:1500])))
    assert not near_duplicates.similar(words, words[:2000])


def test_mixture_stays_within_one_block(spark):
    rows = [(i, s) for s, n in (("a", 700), ("b", 200), (None, 90), ("c", 1)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 0.5, "b": 0.3, "(none)": 0.2}
    got = [r.mixture for r in source_mixing.mix_sources(docs, weights=weights, block_docs=2).collect()]
    assert len(got) == len(rows) and len({(m.slot, m.seat) for m in got}) == len(rows)
    assert all(m.release <= m.slot < m.deadline for m in got)
    order = [m.source for m in sorted(got, key=lambda m: m.slot) if m.seat == 0]
    assert order[-1] == "c"
    counts = Counter()
    for slot, source in enumerate(order[:200], 1):
        counts[source] += 1
        assert all(abs(counts[s] - w * slot) < 1 for s, w in weights.items())


@pytest.mark.parametrize("weights", [
    {"a": Fraction(1, 3), "b": Fraction(1, 3), "c": Fraction(1, 3)},
    {"a": 1 / 3, "b": 2 / 3 - 0.0001, "c": 0.0001}, {"a": 0.7, "b": 0.2, "c": 0.1}])
def test_shares_stay_exact_over_long_schedules(weights):
    counts, total = Counter(), sum(weights.values())
    blocks = {s: int(w * 60_000) + 1 for s, w in weights.items()}
    for source, block, slot, release, deadline in islice(source_mixing.schedule_blocks(blocks, weights), 60_000):
        assert block == counts[source] and release <= slot < deadline
        counts[source] += 1
        assert all(abs(counts[s] - w / total * (slot + 1)) < 1 + 1e-9 for s, w in weights.items())


def test_each_of_many_sources_has_its_own_share(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('site', id % 600) as source")
    weights = {f"site{i}": 1 + i % 2 for i in range(600)}
    for given in (None, weights):
        got = [r.mixture for r in source_mixing.mix_sources(docs, weights=given, block_docs=1).collect()]
        assert sorted(m.slot for m in got) == list(range(3000))
        assert len({m.source for m in got}) == 600
        assert all(m.release <= m.slot < m.deadline for m in got)
        if given is None:
            assert len({m.source for m in got if m.slot < 600}) == 600


def test_mixture_keeps_odd_rows_and_their_columns(odd_docs):
    mixed = source_mixing.in_mixture_order(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, odd_docs.collect()))
    assert source_mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_url_verdicts(spark):
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/a.jpg": ("x.org", "/fr/a.jpg", "org/fr/", "allow"),
        "http://x.org/a.jpg": ("x.org", "/a.jpg", None, "block"),
        "http://x.org/a.jpg.html": ("x.org", "/a.jpg.html", None, "allow"),
        "ftp://x.org/cart": ("x.org", "/cart", None, "block"),
    }
    pages = spark.createDataFrame([(1, u, "own") for u in urls for _ in range(2)],
                                  "page_id long, url string, url_verdict string")
    judged = url_rules.judge_urls(pages, "url")
    assert judged.columns == ["page_id", "url", "url_verdict", "_url_verdict"]
    assert Counter((r.url, tuple(r[3])) for r in judged.collect()) == Counter(
        {(u, v): 2 for u, v in urls.items()})
    assert url_rules.judge_urls(pages.limit(0), "url").count() == 0


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    rows += [(300 + i, [0.5] * 6) for i in range(20)]
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [1.0, 2.0]), (404, []), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "id long, v array<double>").repartition(3)
    queries = df.filter("id % 10 = 0")
    got = vector_slices.top_products(queries, df, "id", "v", k=4, query_batch=7).collect()
    ids, parts = np.array([i for i, _ in rows]), np.floor(256 * np.array([v for _, v in rows])).astype(int)
    want = set()
    for q in range(0, 320, 10):
        scores = parts @ parts[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:4]
        want |= {(q, r, int(ids[i]), int(scores[i])) for r, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_tables(spark, empty_base):
    for job in (repeated_spans.document_repeats, near_duplicates.document_classes, source_mixing.document_mixture):
        assert job(spark, empty_base).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(2)
    clean = [" ".join(f"word{rng.randrange(9999)}" for _ in range(80)) for _ in range(12)]
    rows = [(i, t, "s") for i, t in enumerate(clean + clean[:3])] + [(99, "too short", "s"), (98, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.text for r in out) == sorted(clean)
    assert all(r.token_ids for r in out)


def test_pipeline_result_is_in_mixture_order(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(5)
    # The files are split by source, so their sizes differ and none follows the mixture.
    rows = [(i, " ".join(f"word{rng.randrange(99999)}" for _ in range(80 if i % 3 else 900)), f"s{min(i % 7, 2)}")
            for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    mixed.repartition(5, "source").write.parquet(f"{tmp_path}/mixed")
    corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").write.parquet(f"{tmp_path}/out")
    files = sorted(tmp_path.glob("out/*.parquet"))
    found = [(r.mixture.slot, r.mixture.seat) for f in files for r in spark.read.parquet(str(f)).collect()]
    assert len(found) == len(set(found)) == len(rows) and found == sorted(found)
