"""How the tokens of two tokenizers line up, text by text and over a whole corpus.

Both tokenizers read the same bytes: a space and the text. The bytes that each
token stands for say where it ends.
Where tokens of both end at the same byte, a group ends; within it, tokens whose
bytes overlap are linked.

Neither tokenizer joins a visible character to a space behind it, so texts are cut
there and each part is aligned once, however many texts hold it.
A NULL or empty text, or one that a tokenizer doesn't give back byte for byte,
has no tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cadenza.llm.inputs import free_name, read_corpus_table, small_batches, stage_step
from cadenza.llm.word_pieces import byte_letters, byte_level_encoder, splitter

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Kinds of links that are sent to the workers at once.
LINK_KINDS = 4_000_000
_cut = re.compile(r"(?<=\S) (?!\Z)").split
_NONE = (b"", b"", "", False)
_NOTHING = ((), (), (), ())


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes, limit: int = 200_000):
        from sentencepiece import SentencePieceProcessor

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._a = byte_level_encoder(tokenizer)
        self._b = SentencePieceProcessor(model_proto=piece_model)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else b""
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i)
                        else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.vocab_size())))]
        self.lengths = [np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b)]
        self._names = [str(i) for i in range(max(map(len, (self.bytes_a, self.bytes_b))))]
        self._known: dict[str, tuple[bytes, bytes, str, bool]] = {}
        self._limit = limit

    def __call__(self, texts: Iterable[str | None]) -> list[tuple[bytes, bytes, str]]:
        """Per text the ids of A and B (packed, 32 bits each) and its groups as text."""
        cut = [_cut(text) if text else [] for text in texts]
        known = self._known
        new = list(set(chain.from_iterable(cut)).difference(known))
        for start in range(0, len(new), 5000):
            some = new[start:start + 5000]
            known.update(zip(some, self._align(some)))
        out = []
        for parts in cut:
            a, b, groups, same = zip(*map(known.__getitem__, parts)) if parts else _NOTHING
            out.append((b"".join(a), b"".join(b), ";".join(groups)) if all(same) else _NONE[:3])
        # Frequent parts come early and stay; long ones and those beyond the limit are left out again.
        room = max(0, self._limit - (len(known) - len(new)))
        for part in chain((p for p in new[:room] if len(p) > 64), new[room:]):
            del known[part]
        return out

    def _align(self, parts: list[str]) -> list[tuple[bytes, bytes, str, bool]]:
        """The same for parts of texts, each read with a space before it."""
        spaced = [" " + part for part in parts]
        cut = list(map(splitter(), spaced))
        pieces = self._a(list(chain.from_iterable(cut)))
        own_b = self._b.encode(parts, num_threads=1)
        ids = [np.frombuffer(b"".join(pieces), "<u4").astype(int), np.array(list(chain.from_iterable(own_b)), int)]
        # How many tokens each piece of A makes, added up to the parts.
        upto = np.append(0, np.cumsum(list(map(len, pieces)), dtype=int) // 4)[np.append(0, np.cumsum(list(map(len, cut))))]
        bounds = [upto, np.append(0, np.cumsum(list(map(len, own_b)), dtype=int))]
        of = [np.repeat(np.arange(len(parts)), np.diff(bound)) for bound in bounds]
        raw = [s.encode() for s in spaced]
        sizes = np.array(list(map(len, raw)))
        starts, whole = np.cumsum(sizes) - sizes, b"".join(raw)
        ends, same = [], np.ones(len(parts), bool)
        for own, part, bound, length, table in zip(ids, of, bounds, self.lengths, (self.bytes_a, self.bytes_b)):
            total = np.append(0, np.cumsum(length[own]))
            ends.append(total[1:] + (starts - total[bound[:-1]])[part])
            tokens = list(map(table.__getitem__, own.tolist()))
            if b"".join(tokens) != whole:
                same &= [b"".join(tokens[i:j]) == r for (i, j), r in zip(pairwise(bound.tolist()), raw)]
        groups = self._groups(ids, of, ends, same)
        packed = [i.astype("<u4").tobytes() for i in ids]
        return [(packed[0][4 * a:4 * b], packed[1][4 * c:4 * d], g, True) if ok else _NONE
                for (a, b), (c, d), g, ok in zip(*(pairwise(x.tolist()) for x in bounds), groups, same.tolist())]

    def _groups(self, ids, of, ends, same) -> list[str]:
        """Each part's groups: the ids of A and of B, groups apart."""
        kept = [same[part] for part in of]
        (ids_a, ids_b), (end_a, end_b) = ([v[k] for v, k in zip(x, kept)] for x in (ids, ends))
        if not len(end_a):
            return [""] * len(same)
        common = end_a[np.isin(end_a, end_b, assume_unique=False)]
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        group = np.concatenate((2 * group_a, 2 * group_b + 1))[order]
        part = np.concatenate([v[k] for v, k in zip(of, kept)])[order]
        # The sign behind each id: the next id of the same list, B's ids, or the next group.
        sign = np.where(np.append(group[1:], -1) == group, 0, 1 + group % 2)
        names = map(self._names.__getitem__, np.concatenate((ids_a, ids_b))[order].tolist())
        words = [name + ",|;"[s] for name, s in zip(names, sign.tolist())]
        bounds = np.searchsorted(part, np.arange(len(same) + 1)).tolist()
        return ["".join(words[i:j])[:-1] for i, j in pairwise(bounds)]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """A worker process keeps it, so its next tasks find the parts already aligned."""
    return Aligner(tokenizer_json, piece_model)


def _load(tokenizer_path: str, piece_path: str) -> tuple[str, bytes]:
    with open(tokenizer_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        return a.read(), b.read()


def _id_lists(packed: list[bytes]) -> pa.Array:
    values = np.frombuffer(b"".join(packed), "<i4")
    bounds = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def align_tokens(docs: DataFrame, tokenizer_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """``docs`` with an added column ``alignment``: the tokens of both sides and their groups.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of A and of B, group by group.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_load(tokenizer_path, piece_path))
    out, at = free_name(docs, "alignment"), docs.columns.index(text)
    names = [*docs.columns, out]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for part in small_batches(batches):
            a, b, groups = zip(*aligner(part.column(at).to_pylist()))
            tokens = pa.StructArray.from_arrays([_id_lists(a), _id_lists(b), pa.array(groups, pa.string())],
                                                ["a_ids", "b_ids", "groups"])
            yield pa.RecordBatch.from_arrays([*part.columns, tokens], names)

    ids = T.ArrayType(T.IntegerType())
    kind = T.StructType().add("a_ids", ids).add("b_ids", ids).add("groups", T.StringType())
    return docs.mapInArrow(align, T.StructType([*docs.schema.fields, T.StructField(out, kind)]))


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Lists of ids as bytes, two for each id: half as large on the way to and from the workers."""
    ends = 2 * ids.offsets.to_numpy().astype(np.int32)
    values = ids.values.to_numpy()
    if len(values) and values.max() > 0xFFFF:
        raise ValueError("links are counted for vocabularies of up to 65,536 ids")
    values = values.astype("<u2")
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of packed lists in a row, and where each list ends."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 2
    data = column.buffers()[2]
    ids = np.frombuffer(data, "<u2", count=ends[-1])[ends[0]:] if data is not None and ends[-1] else np.zeros(0, "<u2")
    return ids, ends[1:] - ends[0]


def _links(a_ids: pa.Array, b_ids: pa.Array, lengths: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every link as one number (A's id, then B's in the lower half), and where each text's links end.

    Both sides cover the same bytes, so each stretch between two neighbouring ends is one link.
    """
    (own_a, last), (own_b, _) = map(_unpacked, (a_ids, b_ids))
    ends = [np.cumsum(length[i]) for length, i in zip(lengths, (own_a, own_b))]
    size = int(ends[0][-1]) + 1 if len(own_a) else 1
    marks = np.zeros((2, size), bool)
    for mark, end in zip(marks, ends):
        mark[end] = True
    either = marks[0] | marks[1]
    stops = np.flatnonzero(either)
    # Before each stop, as many tokens have ended as its own token's number says.
    a, b = (i[(np.cumsum(mark, dtype=np.int32) - mark)[stops]].astype(np.int64)
            for i, mark in zip((own_a, own_b), marks))
    return a << 32 | b, np.cumsum(either, dtype=np.int32)[np.append(0, ends[0])[last]]


def count_links(aligned: DataFrame, lengths: list[np.ndarray]) -> DataFrame:
    """How often each A id and B id are linked in all texts, and if that is B's highest number.

    ``aligned`` holds ``a_ids`` and ``b_ids``, packed. The kinds of links are bounded by the vocabularies;
    a task adds up its own and hands them on whenever it holds many.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in small_batches(batches):
            own, own_n = np.unique(_links(part.column(0), part.column(1), lengths)[0], return_counts=True)
            both = np.concatenate((kinds, own))
            order = np.argsort(both, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(both[order]) != 0)) if len(both) else order
            kinds, n = both[order][first], np.add.reduceat(np.concatenate((n, own_n))[order], first) if len(both) else n
            if len(kinds) > LINK_KINDS:
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], ["kind", "n"])
                kinds, n = kinds[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], ["kind", "n"])

    counts = (aligned.select("a_ids", "b_ids").mapInArrow(count, "kind long, n long")
              .groupBy("kind").agg(F.sum("n").alias("n")).withColumn("b_id", F.col("kind").bitwiseAND(0xFFFFFFFF)))
    highest = counts.groupBy("b_id").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b_id").select("kind", "n", (F.col("n") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, row: str, lengths: list[np.ndarray]) -> DataFrame:
    """Per ``row`` the number of links that are their B id's most frequent, and the sum of all links' counts.

    The counts go to the workers in parts of at most ``LINK_KINDS``, one pass over the tokens each.
    """
    spark = aligned.sparkSession
    counts = stage_step(count_links(aligned, lengths), "link-counts")
    parts = max(1, -(-counts.count() // LINK_KINDS))
    passes = []
    for i in range(parts):
        some = counts.where(F.pmod(F.xxhash64("kind"), F.lit(parts)) == i).orderBy("kind").toArrow()
        shared = spark.sparkContext.broadcast(tuple(some[c].to_numpy() for c in ("kind", "n", "best")))

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            kinds, n, best = shared.value
            for part in small_batches(batches):
                links, bounds = _links(part.column(1), part.column(2), lengths)
                at = np.minimum(np.searchsorted(kinds, links), max(0, len(kinds) - 1))
                known = kinds[at] == links if len(kinds) else np.zeros(len(links), bool)
                at, sums = at[known], []
                for values in (best, n):
                    each = np.zeros(len(links) + 1, np.int64)
                    each[1:][known] = values[at]
                    sums.append(pa.array(np.diff(np.cumsum(each)[bounds], prepend=0)))
                yield pa.RecordBatch.from_arrays([part.column(0), *sums], ["row", "n_best", "count_sum"])

        passes.append(aligned.select(F.col(row).alias("row"), "a_ids", "b_ids")
                      .mapInArrow(score, "row long, n_best long, count_sum long"))
    return (reduce(DataFrame.union, passes).groupBy(F.col("row").alias(row))
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def document_alignment(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None,
                       piece_path: str | None = None) -> DataFrame:
    """How each document's tokens line up, and how usual its links are in all documents."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = tokenizer_path or os.path.join(folder, BYTE_TOKENIZER), piece_path or os.path.join(folder, PIECE_MODEL)
    shared = spark.sparkContext.broadcast(_load(*paths))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for part in small_batches(batches, most_bytes=2_000_000):
            a, b, groups = zip(*aligner(part.column(1).to_pylist()))
            numbers = pa.array([g.count(";") + 1 if g else 0 for g in groups], pa.int64())
            digests = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), pack_ids(_id_lists(a)), pack_ids(_id_lists(b)), numbers, digests],
                                             ["doc_id", "a_ids", "b_ids", "n_groups", "groups_sha256"])

    # Digests are taken where the groups are made. The rows are written once, so every later step sees the
    # same row numbers, whatever ids the documents have.
    aligned = stage_step(
        read_corpus_table(spark, base_dir, "documents").select("doc_id", "text").mapInArrow(
            digest, "doc_id long, a_ids binary, b_ids binary, n_groups long, groups_sha256 string")
        .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    scores = score_links(aligned, "row", Aligner(*_load(*paths)).lengths)
    n_a, n_b = ((F.octet_length(c) / 2).cast("long") for c in ("a_ids", "b_ids"))
    return (aligned.select("row", "doc_id", n_a.alias("n_a"), n_b.alias("n_b"), "n_groups",
                           (n_a + n_b - F.col("n_groups")).alias("n_links"), "groups_sha256")
            .join(scores, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                        "groups_sha256"))
