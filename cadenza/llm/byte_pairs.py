"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A piece starts as single bytes. The leaves of the tree hold, for each live
token, the rank of the pair it forms with its right neighbour; every inner
node holds the least of its children, and since a leaf also carries its
position, the root names the leftmost pair of the lowest rank. A merge
changes three leaves and the paths above them, so a piece of n bytes costs
n log n steps, however long it is. Short pieces of similar length are merged
side by side, one array row per piece.

Ranks come from a vocabulary file (one base64 token and its rank per line).
A NULL text is encoded as an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.llm.inputs import free_name, read_corpus_table, small_batches
from cadenza.llm.word_pieces import TextEncoder, unpack

VOCABULARY = "byte_bpe_50k.tiktoken"
_NO_PAIR = 1 << 62
_SHIFT = 32


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class BytePairCoder:
    """Encodes text to token ids and back, given the lines of a rank file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._digits = {rank: str(rank) for rank in self.tokens}
        self._pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self._pairs[left << _SHIFT | right] = rank
        self._keys = np.array(sorted(self._pairs), np.int64)
        self._merged = np.array([self._pairs[k] for k in self._keys.tolist()], np.int64)
        self._bytes = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        self._encoder = TextEncoder(self.encode_pieces)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The packed ids of each piece; pieces of up to 63 bytes are merged side by side."""
        raw = [piece.encode() for piece in pieces]
        out: list = [None] * len(raw)
        sizes: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) < 64:
                sizes.setdefault(max(8, 1 << len(piece).bit_length()), []).append(i)
            else:
                out[i] = np.array(self.encode_piece(piece), "<u4").tobytes()
        for width, rows in sizes.items():
            for start in range(0, len(rows), 20_000):
                block = rows[start:start + 20_000]
                for i, ids in zip(block, self._merge_rows([raw[i] for i in block], width)):
                    out[i] = ids
        return out

    def _pair_leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaf values of the pairs: rank and position, or the mark for no pair."""
        key = left << _SHIFT | right
        k = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[k] == key, self._merged[k] << _SHIFT | at, _NO_PAIR)

    def _merge_rows(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """``encode_piece`` for many pieces, each shorter than ``width`` bytes.

        Position 0 of a row and the one behind its last byte are borders
        that form no pair.
        """
        n, border = len(pieces), max(self.tokens) + 1
        length = np.fromiter(map(len, pieces), np.int64, n)
        padded = b"".join(piece.ljust(width, b"\0") for piece in pieces)
        ids = np.full((n, width + 1), border, np.int64)
        ids[:, 1:] = self._bytes[np.frombuffer(padded, np.uint8).reshape(n, width)]
        places = np.arange(width + 1)
        live = (places > 0) & (places <= length[:, None])
        ids[~live] = border
        after = np.tile(places + 1, (n, 1))
        before = np.tile(places - 1, (n, 1))
        levels = [self._pair_leaves(ids[:, :-1], ids[:, 1:], places[:-1])]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        rows = np.arange(n)
        while True:
            rows = rows[levels[-1][rows, 0] != _NO_PAIR]
            if not len(rows):
                break
            root = levels[-1][rows, 0]
            merged, i = root >> _SHIFT, root & 0xFFFFFFFF
            gone, left = after[rows, i], before[rows, i]
            right = after[rows, gone]
            ids[rows, i], live[rows, gone] = merged, False
            after[rows, i], before[rows, right] = right, i
            levels[0][rows, gone % width] = _NO_PAIR
            levels[0][rows, i] = self._pair_leaves(merged, ids[rows, right], i)
            levels[0][rows, left] = self._pair_leaves(ids[rows, left], merged, left)
            changed, node = np.tile(rows, 3), np.concatenate((gone % width, i, left))
            for below, level in zip(levels, levels[1:]):
                node = node >> 1
                level[changed, node] = np.minimum(below[changed, 2 * node],
                                                  below[changed, 2 * node + 1])
        flat, ends = ids[live].astype("<u4").tobytes(), (4 * np.cumsum(live.sum(1))).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends))

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Merge the piece's bytes, always the leftmost pair of the lowest rank."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        n, pairs = len(piece), self._pairs
        ids = [self.ranks[piece[i:i + 1]] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        size = 1 << (n - 1).bit_length()
        tree = [_NO_PAIR] * (2 * size)
        for i in range(n - 1):
            rank = pairs.get(ids[i] << _SHIFT | ids[i + 1])
            if rank is not None:
                tree[size + i] = rank << _SHIFT | i
        for node in range(size - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b

        def update(i: int, rank: int | None) -> None:
            node = size + i
            tree[node] = _NO_PAIR if rank is None else rank << _SHIFT | i
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                least = a if a < b else b
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] != _NO_PAIR:
            merged, i = tree[1] >> _SHIFT, tree[1] & 0xFFFFFFFF
            gone = after[i]
            right, left = after[gone], before[i]
            ids[i], ids[gone], after[i] = merged, None, right
            if gone < n - 1:
                update(gone, None)
            if right < n:
                before[right] = i
                update(i, pairs.get(merged << _SHIFT | ids[right]))
            else:
                update(i, None)
            if left >= 0:
                update(left, pairs.get(ids[left] << _SHIFT | merged))
        return tuple(x for x in ids if x is not None)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        return self._encoder(texts)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def digits(self, ids: Iterable[int]) -> str:
        """The ids in decimal, joined by one space."""
        return " ".join(map(self._digits.__getitem__, ids))


@lru_cache(maxsize=1)
def _kept_coder(rank_file: bytes) -> BytePairCoder:
    """A worker process keeps its coder, so its next tasks find the pieces already worked out."""
    return BytePairCoder(rank_file)


def _coder_source(spark: SparkSession, rank_path: str):
    """Share the rank file, which the driver reads once; the result gives a worker its coder."""
    with open(rank_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    return lambda: _kept_coder(shared.value)


def _with_field(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with an added column ``token_ids`` (array of int)."""
    coder, out = _coder_source(docs.sparkSession, rank_path), free_name(docs, "token_ids")
    at, names = docs.columns.index(text), [*docs.columns, out]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = coder().encode
        for part in small_batches(batches, most_bytes=1_000_000):
            packed = encode_texts([t or "" for t in part.column(at).to_pylist()])
            bounds = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), ids)], names)

    return docs.mapInArrow(encode, _with_field(docs, out, T.ArrayType(T.IntegerType())))


def decode_documents(docs: DataFrame, rank_path: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with an added column ``decoded``: the bytes its token ids stand for."""
    coder, out = _coder_source(docs.sparkSession, rank_path), free_name(docs, "decoded")
    at, names = docs.columns.index(ids), [*docs.columns, out]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = coder().decode
        for part in small_batches(batches):
            texts = [decode_ids(x or []) for x in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(texts, pa.binary())], names)

    return docs.mapInArrow(decode, _with_field(docs, out, T.BinaryType()))


def document_token_digests(spark: SparkSession, base_dir: str,
                           rank_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoding.

    The digests are taken where the ids are made, so neither crosses back
    to Spark; comparing ``decoded_sha256`` with the text's own digest proves the round trip.
    """
    coder = _coder_source(spark, rank_path or vocabulary_path())
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder()
        for part in small_batches(batches):
            counts, digits_sha, bytes_sha = [], [], []
            for packed in own.encode([t or "" for t in part.column(1).to_pylist()]):
                ids = unpack(packed)
                counts.append(len(ids))
                digits_sha.append(hashlib.sha256(own.digits(ids).encode()).hexdigest())
                bytes_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(digits_sha, pa.string()),
                 pa.array(bytes_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
