"""Operators on single texts against plain Python versions of what they compute."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import pairwise, starmap

import numpy as np

from cadenza.llm import byte_pairs, ngram_filter, quality_rules, secret_formats, token_records

WORDS = r"[^\x20\x09-\x0D]+"


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_quality_measurements(spark, base, odd_texts):
    def plain(text):
        text = text or ""
        words = re.findall(WORDS, text)
        lines = [x for x in text.split("\n") if re.search(WORDS, x)]
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts, covered = Counter(triples), set()
        for i, t in enumerate(triples):
            covered |= {i, i + 1, i + 2} if counts[t] > 1 else set()
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered),
                len(words) < 50 or 100 * len(covered) > 50 * len(words))

    got = quality_rules.document_quality(spark, base)
    assert rows_of(got.drop("kept", "failures")) == Counter((i, *plain(t)) for i, t, _ in odd_texts)
    kept = {r.doc_id for r in got.filter("kept").collect()}
    assert {8, 9} <= kept and not kept & {0, 3, 10, 11}


def test_quality_filter_and_ablation(odd_docs):
    kept = quality_rules.keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns and kept.filter("doc_id = 8").count() == 1
    ablation = {r["rule"]: r for r in quality_rules.rule_ablation(odd_docs).collect()}
    assert ablation["symbol_noise"].failed == 1
    assert all(r.removed_alone <= r.failed for r in ablation.values())


def test_language_model_scores(spark, base, odd_texts):
    def tokens(text):
        return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    def held_out(key):
        return zlib.crc32(("" if key is None else str(key)).encode()) % 7 == 2

    counts = Counter(w for i, t, _ in odd_texts if not held_out(i) for w in tokens(t))
    total, size = counts.total(), len(counts)
    pairs = Counter(p for i, t, _ in odd_texts if not held_out(i) for p in pairwise([None, *tokens(t)]))

    def log_chance(v, w):
        if (v, w) in pairs:
            return math.log10(0.6 * 2 ** (pairs[v, w].bit_length() - 1) / (counts[v] + 1))
        return math.log10(0.4 * (counts[w] + 1) / (total + size + 1))

    want, scores = Counter(), Counter()
    for i, t, _ in odd_texts:
        ws = tokens(t)
        base_score = sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in ws)
        want[i, held_out(i), len(ws), sum(counts[w] > 0 for w in ws), total, round(base_score, 6)] += 1
        scores[i, round(sum(starmap(log_chance, pairwise([None, *ws]))), 6)] += 1
    rows = ngram_filter.document_scores(spark, base).collect()
    assert Counter((*r[:5], round(r.base_score, 6)) for r in rows) == want
    # A false hit of the filter may change a text's score.
    assert (scores - Counter((r.doc_id, round(r.score, 6)) for r in rows)).total() <= 1


def test_filter_parts_and_listed_words_do_not_change_scores(odd_docs):
    scores = []
    for listed, filter_bytes in ((1 << 18, 1 << 27), (4, 1 << 27), (4, 9000)):
        model = ngram_filter.train(odd_docs.select("text"), listed_words=listed)
        assert len(model.listed[0]) <= listed and (len(model.parts(filter_bytes)) > 2) == (filter_bytes == 9000)
        rows = ngram_filter.score_texts(odd_docs, model, filter_bytes=filter_bytes).collect()
        scores.append(Counter((r.doc_id, r.source, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6))
                              for r in rows))
    assert scores[0] == scores[1] == scores[2]


def test_scores_without_training_texts(spark, tmp_path):
    held_out = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)
    spark.createDataFrame([(held_out, "two words")], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    row = ngram_filter.document_scores(spark, str(tmp_path)).first()
    assert row[:6] == (held_out, True, 3, 0, 0, 0.0) and row.score < 0


def test_scored_tables_may_use_the_same_column_names(spark):
    docs = spark.createDataFrame([("a b", 7, 8, "x"), (None, None, None, None)],
                                 "text string, row int, wanted int, score string")
    got = ngram_filter.score_texts(docs, ngram_filter.train(docs))
    assert got.columns == ["row", "wanted", "n_tokens", "n_known", "base_score", "score"]
    assert {(r.row, r.wanted, r.n_tokens, r.n_known) for r in got.collect()} == {(7, 8, 3, 3), (None, None, 1, 1)}


def test_known_secrets_and_learned_formats(spark, tmp_path):
    # All credentials below are made up for the test.
    rows = [(i, f'note {i} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and internationalisierung'
             f'{"abcdefghijklmnopqrstuvwxyz"[i % 26]}{"qrstuvwxyz"[i // 26]}wortes') for i in range(120)]
    rows += [(500, "é token=token:abcdef1 AKIA" + "B" * 16 + " " + "0a" * 12), (501, None), (502, ""),
             (503, "left alone: " + hashlib.md5(b"x").hexdigest()[:18])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_formats.document_secrets(spark, str(tmp_path)).collect()}
    assert (got[500].n_assign, got[500].n_access, got[500].n_hex) == (0, 1, 1)
    assert got[500].base_sha256 == hashlib.sha256(b"access:22:42,hex:43:67").hexdigest()
    assert got[501].spans == got[502].spans == ""
    assert got[503].spans == "format:12:30"
    clean = secret_formats.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert clean.filter("doc_id = 3").first().text.startswith('note 3 token = "[secret]" and')


def test_byte_pairs_match_the_tokenizer_library(spark, base, odd_docs, odd_texts):
    import tiktoken

    path = byte_pairs.vocabulary_path()
    with open(path, "rb") as f:
        coder = byte_pairs.BytePairCoder(f.read())
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=coder.ranks, special_tokens={})
    want = Counter()
    for i, t, _ in odd_texts:
        ids = own.encode_ordinary(t or "")
        want[i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
             hashlib.sha256((t or "").encode()).hexdigest()] += 1
    assert rows_of(byte_pairs.document_token_digests(spark, base)) == want
    docs = odd_docs.select("doc_id", "text")
    back = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path)
    assert back.filter("decoded != cast(coalesce(text, '') as binary)").count() == 0


def test_token_records_round_trip(spark, base, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_records.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for i, t, _ in odd_texts:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        want[i, len(ids), zlib.crc32(ids.tobytes())] += 1
    rows = sorted(token_records.document_token_records(spark, base).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_damaged_records_are_noticed():
    import pytest

    frame = token_records.pack_record(4, np.array([1, 70000], "<u4")) + b"\n"
    key, ids, end = token_records.read_record(frame)
    assert (key, ids.tolist(), end) == (4, [1, 70000], len(frame))
    with pytest.raises(ValueError):
        token_records.read_record(frame[:20] + b"?" + frame[21:])


def test_empty_tables(spark, empty_base):
    for job in (quality_rules.document_quality, ngram_filter.document_scores, secret_formats.document_secrets,
                byte_pairs.document_token_digests, token_records.document_token_records):
        assert job(spark, empty_base).count() == 0
