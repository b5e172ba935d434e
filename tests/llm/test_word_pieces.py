"""Encoding texts by their words against the library's own walk over whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cadenza.llm.token_records import TOKENIZER
from cadenza.llm.word_pieces import TextEncoder, byte_level_encoder, unpack

# Signs, scripts and white space for invented texts.
PARTS = ["a", "the", "ing", "Zürich", "é", "中文", "😀!", "don't", "'s", "...", "1234", "<|endoftext|>", "\x00", "\x1c",
         " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0"]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("limit", [400_000, 20])
def test_texts_encode_as_the_library_encodes_them(tokenizer, limit):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 20))) for _ in range(3000)] + ["", " ", "a ", " a", "a\n b\n"]
    encoder = TextEncoder(byte_level_encoder(tokenizer), limit=limit)
    got = [unpack(ids) for i in range(0, len(texts), 100) for ids in encoder(texts[i:i + 100])]
    assert got == [coded.ids for coded in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder([]) == []


def test_words_met_before_are_not_encoded_again(tokenizer):
    asked, encode = [], byte_level_encoder(tokenizer)
    encoder = TextEncoder(lambda pieces: asked.extend(pieces) or encode(pieces))
    for text in ("first some words, then a line end\n", "first words, a line end\n", "first end\n then some"):
        assert unpack(encoder([text])[0]) == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(asked) == len(set(asked))
