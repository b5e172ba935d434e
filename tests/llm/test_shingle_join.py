"""Components of documents with nearly the same shingles, against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from cadenza.llm import shingle_join


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def plain_components(rows, percent):
    sets, label = [shingle_set(t) for _, t in rows], [i for i, _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), x) for (i, _), s, x in zip(rows, sets, label)}


def edited(words, rng, most):
    words = list(words)
    for _ in range(rng.randint(0, most)):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [f"new{rng.randrange(40)}"], [words[at], "more"]])
    return " ".join(words)


@pytest.mark.parametrize("percent,piece", [(90, 4096), (90, 16), (75, 4096)])
def test_components_equal_comparing_all_pairs(spark, odd_texts, monkeypatch, percent, piece):
    monkeypatch.setattr(shingle_join, "PIECE", piece)  # small pieces: texts of many fragments
    rng = random.Random(percent + piece)
    texts = [t for i, t, _ in odd_texts]
    for size, copies, most in ((12, 8, 1), (40, 12, 3), (150, 60, 9), (600, 10, 40)):
        words = [f"{size}w{rng.randrange(2000)}" for _ in range(size)]
        texts += [edited(words, rng, most) for _ in range(copies)]
    texts += [t.upper() for t in texts[-5:]]
    rows = list(enumerate(texts, 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_join.shingle_components(docs, percent=percent).collect()}
    assert got == plain_components(rows, percent)


@pytest.mark.parametrize("size,larger", [(10, 10), (10, 11), (19, 21), (57, 57), (300, 333), (5000, 5000)])
def test_similar_sets_share_a_signature(size, larger):
    rng = np.random.default_rng(size)
    both = -(-90 * (size + larger) // 190)  # as few common shingles as links may have
    for _ in range(40):
        found = rng.integers(0, 2**64, size + larger - both, dtype=np.uint64)
        x, y = np.sort(found[:size]), np.sort(found[size - both:])
        assert len(y) == larger
        assert len(np.intersect1d(shingle_join.signatures(x), shingle_join.signatures(y)))


def test_copies_that_drifted_apart_are_not_paired(spark, monkeypatch):
    """Pairs must not grow with the square of a family's size."""
    pairs, stage = {}, shingle_join.stage_step

    def counted(df, step):
        out = stage(df, step)
        pairs.setdefault(step, []).append(out.count() if step.endswith("-pairs") else 0)
        return out

    monkeypatch.setattr(shingle_join, "stage_step", counted)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(150)]
    for n in (150, 600):
        docs = spark.createDataFrame([(i, edited(words, rng, 12)) for i in range(n)], "doc_id long, text string")
        assert shingle_join.shingle_components(docs).count() == n
    for few, many in (pairs["star-pairs"], pairs["remaining-pairs"]):
        assert many <= 8 * max(few, 60)


def test_empty_table(spark, empty_base):
    assert shingle_join.document_components(spark, empty_base).count() == 0
