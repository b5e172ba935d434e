"""Alignment of two tokenizers against a walk over the tokens of whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest

from cadenza.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    """Both tokenizers as their own libraries give them, with the bytes of every token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, f) for f in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_MODEL)]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    return a, b, token_alignment.Aligner(*token_alignment._load(*paths))


def walk(text, a, b, aligner):
    """The ids of both sides, their groups and links, one token after the other."""
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    parts = [[t[i] for i in own] for t, own in zip((aligner.bytes_a, aligner.bytes_b), ids)]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], [], "", []
    ends, groups, links, at, current = [0, 0], [], [], [0, 0], [[], []]
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        sides = [0, 1] if ends[0] == ends[1] else [0] if ends[0] < ends[1] else [1]
        for s in sides:
            current[s].append(str(ids[s][at[s]]))
            ends[s] += len(parts[s][at[s]])
            at[s] += 1
        links.append((ids[0][at[0] - 1], ids[1][at[1] - 1]))
        if ends[0] == ends[1]:
            groups.append("|".join(map(",".join, current)))
            current = [[], []]
    return *ids, ";".join(groups), links


def made_up_texts():
    """Invented texts with odd characters, among them some that one tokenizer can't give back."""
    rng = random.Random(8)
    parts = ["a", "Zürich", " ", "  ", "\n", "\t", "𒀀𒀁", "é", "é", "中文", "😀!", "don't", "<s>", "<|endoftext|>",
             "<0x41>", "1234", "\x00", " ", "\xa0", "the", "ing"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)] + ["x▁y", "▁", " ", "a ", " a"]


def test_alignment_equals_a_walk_over_whole_texts(tokenizers, odd_texts):
    texts = made_up_texts() + [t for _, t, _ in odd_texts]
    for text, (a, b, groups) in zip(texts, tokenizers[2](texts)):
        want = walk(text, *tokenizers)
        assert (token_alignment.np.frombuffer(a, "<i4").tolist(), groups) == (want[0], want[2]), repr(text)
        assert token_alignment.np.frombuffer(b, "<i4").tolist() == want[1]


@pytest.mark.parametrize("kinds", [4_000_000, 50])
def test_document_alignment(spark, base, odd_texts, tokenizers, monkeypatch, kinds):
    monkeypatch.setattr(token_alignment, "LINK_KINDS", kinds)  # few at once: many passes
    walked = [(key, *walk(text, *tokenizers)) for key, text, _ in odd_texts]
    counts = Counter(link for row in walked for link in row[4])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = Counter(
        (key, len(a), len(b), len(groups.split(";")) if groups else 0, len(links),
         sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for key, a, b, groups, links in walked)
    assert Counter(map(tuple, token_alignment.document_alignment(spark, base).collect())) == want


def test_alignment_keeps_columns_and_takes_empty_tables(spark, odd_docs, empty_base):
    folder = os.environ["TOKENIZER_DIR"]
    docs = odd_docs.withColumnRenamed("mixture", "alignment")
    out = token_alignment.align_tokens(docs, *(os.path.join(folder, f) for f in (
        token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_MODEL)))
    assert out.columns == [*docs.columns, "_alignment"]
    assert Counter(map(tuple, out.drop("_alignment").collect())) == Counter(map(tuple, docs.collect()))
    assert token_alignment.document_alignment(spark, empty_base).count() == 0


def test_tokenizers_are_asked_for_ids_alone(tokenizers, monkeypatch):
    """Spans would take longer to make than the ids, and the tokens' bytes tell the same."""
    a, b, aligner = tokenizers

    class IdsAlone:
        def encode(self, parts, num_threads=1):
            return b.encode(parts, num_threads=num_threads)

    monkeypatch.setattr(aligner, "_b", IdsAlone())
    text = "words that no other text here holds: Überflug, 東京!"
    assert aligner([text])[0][2] == walk(text, a, b, aligner)[2]
