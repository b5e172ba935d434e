"""Language-model scores from a log-frequency Bloom filter.

Word pairs are counted over the whole training part of the corpus, and every
counted pair enters the filter: once per power of two its count reaches. Asking
for levels 1, 2, 3 ... until one is missing thus gives the count rounded down to a
power of two. The filter grows with the corpus. It is cut into segments by
the pairs' hashes and broadcast in parts of at most ``FILTER_BYTES``, each of which takes
one pass over the texts. A token's pair lies in exactly one part, so a text's
score is the sum over all passes.

With c(v, w) as the filter gives it, a word follows another with probability

    p(w | v) = PAIR_SHARE * c(v, w) / (c(v) + 1)           if the pair is known,
               (1 - PAIR_SHARE) * (c(w) + 1) / (N + V + 1)  otherwise.

The two lines add up to at most one over all words, but for the filter's rare false hits.
Counts of single words are exact: those of the most frequent words are broadcast, a
list of fixed size, and the others are joined. Their logarithms are plain
terms of the score, so it does not matter which way a word's count arrives.

Letters A-Z count as lower case; each text ends with an end mark, which is
a token and also precedes the first word. A NULL text is empty. Without any training
text nothing is known: the base score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.inputs import free_name, read_corpus_table, small_batches, stage_step
from cadenza.llm.word_hashes import hash_words, mix

FILTER_BYTES = 1 << 27
LISTED_WORDS = 1 << 18
BITS_PER_ENTRY = 16
PAIR_SHARE = 0.6
RESULTS = ["n_tokens", "n_known", "base_score", "score"]
_PROBES = 4
_SEGMENT_TOKENS = 1 << 20
_LEAST_BITS = 1 << 13  # probes of one entry would often meet in a smaller segment
_END = np.uint64(4)
# The two lowest bits of a word's hash are free to say what its count is wanted for.
_ROLE_BITS = 3
_KNOWN_PAIR, _UNKNOWN_PAIR, _BEFORE_KNOWN_PAIR = 1, 2, 3


class WordIndex:
    """Finds 64-bit hashes in a sorted list of words."""

    def __init__(self, words: np.ndarray):
        bits = max(1, int(len(words)).bit_length() + 1)
        self._shift = np.uint64(64 - bits)
        self._first = np.searchsorted(words, np.arange(1 << bits, dtype=np.uint64) << self._shift)
        self._deepest = int(np.diff(np.append(self._first, len(words))).max(initial=0))
        self._words = np.append(words, np.uint64(2**64 - 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place in the list, or -1."""
        at = self._first[hashes >> self._shift]
        for _ in range(self._deepest):
            at = at + (self._words[at] < hashes)
        found = (self._words[at] == hashes) & (at < len(self._words) - 1)
        return np.where(found, at, -1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end mark behind each text; the places of the marks."""
    words, bounds = hash_words(texts, fold_case=True)
    ends = bounds[1:] + np.arange(len(texts))
    tokens = np.insert(words & ~np.uint64(_ROLE_BITS), bounds[1:], _END)
    return tokens, ends


def _before(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The token before each token; the end mark precedes a text's first word."""
    return np.concatenate((tokens[ends[:1]], tokens[:-1]))


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(mix(before) + tokens)


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in counts])
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    totals = np.concatenate([c for _, c in counts])[order]
    return keys[heads], np.add.reduceat(totals, heads) if len(heads) else totals


def _task_counts(texts: DataFrame, keys_of) -> DataFrame:
    """Counts of 64-bit keys (``key``, ``n``) within each task, to be added up over the corpus."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in small_batches(batches):
            keys, n = np.unique(keys_of(*_tokens(part.column(0))), return_counts=True)
            held.append((keys, n))
            size += len(keys)
            if size > 4_000_000:  # about 64 MB: hand over what has gathered
                yield _count_batch(_merged(held))
                held, size = [], 0
        if held:
            yield _count_batch(_merged(held))

    return texts.mapInArrow(local, "key long, n long")


def _count_batch(counts: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts[0].view(np.int64)), pa.array(counts[1].astype(np.int64))], ["key", "n"])


def _level(n: Column) -> Column:
    """One more than the whole binary logarithm: how often a count enters the filter."""
    return F.length(F.bin(n))


def _probes(keys: np.ndarray, level: int, bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """The bit numbers, below ``bits``, that stand for each pair at a level."""
    h = mix(keys + np.uint64(level))
    step = mix(h) | np.uint64(1)
    for _ in range(_PROBES):
        yield (h >> np.uint64(32)) * bits >> np.uint64(32)
        h = h + step


def _fill_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's segments from rows of (segment, key, level), each as large as its entries ask for."""
    held = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches if batch.num_rows]
    if not held:
        return
    segment, keys, levels = (np.concatenate(c) for c in zip(*held))
    held.clear()
    order = np.argsort(segment, kind="stable")
    found, starts = np.unique(segment[order], return_index=True)
    for s, rows in zip(found, np.split(order, starts[1:])):
        key, level = keys[rows].view(np.uint64), levels[rows]
        bits = np.zeros(max(_LEAST_BITS, ceil(int(level.sum()) * BITS_PER_ENTRY / 8) * 8), bool)
        for n in range(1, int(level.max()) + 1):
            key, level = key[level >= n], level[level >= n]
            for at in _probes(key, n, np.uint64(len(bits))):
                bits[at] = True
        packed = np.packbits(bits, bitorder="little")
        yield pa.RecordBatch.from_arrays(
            [pa.array([s], pa.int32()), pa.array([len(packed)], pa.int64()), pa.array([packed.tobytes()], pa.binary())],
            ["segment", "size", "bits"])


class FilterPart:
    """The segments ``first`` to ``last`` - 1 of the filter, for look-ups on the workers."""

    def __init__(self, segments: DataFrame, segment_bits: int, first: int, last: int):
        self._shift, self._first, self._last = np.uint64(64 - segment_bits), first, last
        here = segments.filter(F.col("segment").between(first, last - 1))
        sizes = np.ones(last - first, np.int64)  # a segment without pairs is one empty byte
        for r in here.select("segment", "size").collect():
            sizes[r["segment"] - first] = r["size"]
        self._starts = np.cumsum(sizes) - sizes
        self._bits = sizes.astype(np.uint64) * np.uint64(8)
        self._data = np.zeros(int(sizes.sum()), np.uint8)
        for r in here.select("segment", "bits").toLocalIterator():
            start = self._starts[r["segment"] - first]
            self._data[start:start + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)

    def covers(self, keys: np.ndarray) -> np.ndarray:
        segment = keys >> self._shift
        return (segment >= self._first) & (segment < self._last)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts of covered pairs rounded down to a power of two, 0 for unknown pairs."""
        out, live, level = np.zeros(len(keys)), np.arange(len(keys)), 1
        while len(live):
            key = keys[live]
            segment = (key >> self._shift).astype(np.int64) - self._first
            start, hits = self._starts[segment], np.ones(len(live), np.uint8)
            for at in _probes(key, level, self._bits[segment]):
                byte = self._data[start + (at >> np.uint64(3)).astype(np.int64)]
                hits &= byte >> (at & np.uint64(7)).astype(np.uint8)
            live = live[hits == 1]
            out[live] = 2.0 ** (level - 1)
            level += 1
        return out


@dataclass
class PairModel:
    """A trained model. Both tables lie in the shared folder; only ``listed`` is held in memory."""

    words: DataFrame  # key, n: the count of every word
    listed: tuple[np.ndarray, np.ndarray]  # the most frequent words' hashes, sorted, and their counts
    tokens: int
    distinct: int
    segments: DataFrame  # segment, size, bits: the filter
    segment_bits: int

    def parts(self, filter_bytes: int) -> list[tuple[int, int]]:
        """Ranges of segments that hold about ``filter_bytes`` each."""
        size = self.segments.agg(F.sum("size")).first()[0] or 0
        n = 1 << self.segment_bits
        step = ceil(n / max(1, ceil(size / filter_bytes)))
        return [(first, min(n, first + step)) for first in range(0, n, step)]


def train(docs: DataFrame, text: str = "text", listed_words: int = LISTED_WORDS) -> PairModel:
    """Count all words and word pairs of the texts and put every pair into the filter."""
    texts = docs.select(docs[text])
    words = stage_step(_task_counts(texts, lambda tokens, ends: tokens).groupBy("key")
                       .agg(F.sum("n").alias("n")), "word-counts")
    levels = words.groupBy(_level("n").alias("level")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).collect()
    tokens, distinct = sum(r["tokens"] for r in levels), sum(r["words"] for r in levels)
    least = _lowest_level({r["level"]: r["words"] for r in levels}, listed_words - 1)
    listed = words.filter((_level("n") >= least) | (F.col("key") == int(_END))).toArrow()
    keys, counts = (listed[c].to_numpy() for c in ("key", "n"))
    order = np.argsort(keys.view(np.uint64))

    segment_bits = max(6, (tokens // _SEGMENT_TOKENS).bit_length())
    pairs = (_task_counts(texts, lambda tokens, ends: _pair_keys(_before(tokens, ends), tokens))
             .withColumn("segment", F.shiftrightunsigned("key", 64 - segment_bits).cast("int"))
             .repartition("segment").groupBy("segment", "key").agg(_level(F.sum("n")).alias("level")))
    segments = stage_step(pairs.mapInArrow(_fill_segments, "segment int, size long, bits binary"), "pair-filter")
    return PairModel(words, (keys.view(np.uint64)[order], counts[order]), tokens, distinct, segments, segment_bits)


def _lowest_level(sizes: dict[int, int], room: int) -> int:
    """The lowest count level from which on everything fits."""
    level = max(sizes, default=0) + 1
    while level > 1 and sizes.get(level - 1, 0) <= room:
        level -= 1
        room -= sizes.get(level, 0)
    return level


def score_texts(docs: DataFrame, model: PairModel, text: str = "text",
                filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every row's other columns with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Columns of ``docs`` that bear one of these four names are replaced.
    """
    spark = docs.sparkSession
    row, wanted = free_name(docs, "row"), free_name(docs, "wanted")
    others = [c for c in docs.columns if c.lower() not in (text.lower(), *RESULTS)]
    numbered = docs.select(text, *others, F.monotonically_increasing_id().alias(row))
    parts = model.parts(filter_bytes)
    if len(parts) > 1:  # all passes must see the same numbers
        numbered = stage_step(numbered, "numbered-texts")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != text),
                        f"n_tokens long, n_known long, base_score double, score double, `{wanted}` array<long>"])
    scored = None
    for first, last in parts:
        shared = spark.sparkContext.broadcast((FilterPart(model.segments, model.segment_bits, first, last),
                                               *model.listed))
        found = stage_step(numbered.mapInArrow(_scorer(shared, model.tokens + model.distinct + 1, wanted), schema),
                           "text-scores")
        shared.unpersist()
        scored = found if scored is None else scored.unionByName(found)

    role, part = F.col("entry").bitwiseAND(_ROLE_BITS), F.log10(F.col("n") + 1)
    joined = (scored.select(row, F.explode(wanted).alias("entry"))
              .withColumn("key", F.col("entry").bitwiseAND(~_ROLE_BITS)).join(model.words, "key")
              .groupBy(row).agg(
                  F.count_if(role != _BEFORE_KNOWN_PAIR).alias("n_known"),
                  F.sum(F.when(role != _BEFORE_KNOWN_PAIR, part).otherwise(0.0)).alias("base_score"),
                  F.sum(F.when(role == _UNKNOWN_PAIR, part).when(role == _BEFORE_KNOWN_PAIR, -part)
                        .otherwise(0.0)).alias("score")))
    return (scored.drop(wanted).unionByName(joined, allowMissingColumns=True)
            .groupBy(row).agg(*[F.any_value(f"`{c}`", True).alias(c) for c in others],
                              *[F.sum(c).alias(c) for c in RESULTS]).drop(row))


def _scorer(shared, total: int, wanted: str):
    """Scores the tokens whose pairs the shared part of the filter covers.

    Words off the list are handed on with the role that their counts play in the sums.
    """
    index = {}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words, counts = shared.value
        if not index:
            index[0] = WordIndex(words)
        logs = np.log10(np.append(counts, 0) + 1.0)  # the last one serves words off the list
        for part in small_batches(batches):
            tokens, ends = _tokens(part.column(0))
            before, at = _before(tokens, ends), index[0].find(tokens)
            at_before = np.concatenate((at[ends[:1]], at[:-1]))
            keys = _pair_keys(before, tokens)
            here = pairs.covers(keys)
            count = np.zeros(len(tokens))
            count[here] = pairs.counts(keys[here])
            known = count > 0
            base = logs[at] - np.log10(total)
            score = np.where(known, np.log10(PAIR_SHARE * np.maximum(count, 1)) - logs[at_before],
                             np.log10(1 - PAIR_SHARE) + base)
            own, context = np.flatnonzero(here & (at < 0)), np.flatnonzero(known & (at_before < 0))
            entries = np.concatenate((
                tokens[own] | np.where(known[own], _KNOWN_PAIR, _UNKNOWN_PAIR).astype(np.uint64),
                before[context] | np.uint64(_BEFORE_KNOWN_PAIR)))
            places = np.concatenate((own, context))
            order = np.argsort(places, kind="stable")
            starts = np.concatenate(([0], ends[:-1] + 1))
            bounds = np.searchsorted(places[order], np.append(starts, len(tokens)))
            sums = [np.add.reduceat(np.where(here, x, 0), starts)
                    for x in (np.ones(len(tokens), np.int64), (at >= 0).astype(np.int64), base, score)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[1:], *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(entries[order].view(np.int64)))],
                [*part.schema.names[1:], *RESULTS, wanted])

    return score


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents under a model of those outside the held-out seventh."""
    docs = read_corpus_table(spark, base_dir, "documents")
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    model = train(docs.filter(~F.col("held_out")))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
