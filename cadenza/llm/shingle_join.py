"""Documents linked by nearly the same three-word shingles, found without comparing all pairs.

All shingles have one global order, that of their hashes, and the order is cut into
fragments. Two sets that are similar enough differ in few shingles; with more fragments than
differences, they agree on all shingles of at least one. So texts
meet only where a whole fragment of theirs is equal. How many fragments it takes depends on the
sets' sizes, so sizes are dealt into classes, and a text also joins in the class
below its own, where it may have partners too.

The similarity itself is counted fragment by fragment: the shingles a pair shares are counted in
each fragment apart, and the partial counts are added up per pair. Longer texts
have more fragments, so no task holds a whole one of any length beside another.

Where many texts agree on a fragment, each is first compared with the one text that most agree with. Texts that
then still lie in different classes are searched exactly: cut into fragments of about one
shingle, a text shows every change as a fragment that few or no others have. If more of its fragments
than the allowed differences are its own, it has no partner; others look for partners by their
rarest fragments. So copies that drifted too far apart fall out without being paired.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.inputs import read_corpus_table, small_batches, stage_step
from cadenza.llm.near_duplicates import connected
from cadenza.llm.word_hashes import hash_words, mix, powers

WORDS = 3
PERCENT = 90
#: Most shingles of a text that are compared at once.
PIECE = 4096
#: Numbers of 64 bits that sum up a set for a first comparison.
MARKS = 8
_PLACES = mix(np.arange(201, 201 + WORDS, dtype=np.uint64)) | np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)


def shingles(words: np.ndarray) -> np.ndarray:
    """The different shingles of short word hashes, in order; fewer than three words are one shingle."""
    if not len(words):
        return words
    if len(words) < WORDS:
        return mix((words * _PLACES[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - WORDS + 1
    return np.unique(mix(sum(words[i:i + n] * p for i, p in enumerate(_PLACES))))


class SizeClasses:
    """Classes of set sizes such that similar sets lie in the same or in neighbouring ones."""

    def __init__(self, percent: int):
        if not 70 <= percent <= 100:
            raise ValueError("less similar sets differ in too many shingles to agree on a whole fragment")
        self.percent, self.starts, self._cuts = percent, [1], {}

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return bisect_right(self.starts, size) - 1

    def differences(self, number: int) -> int:
        """The most shingles in which two similar sets differ, if the smaller one lies in this class."""
        largest = self.starts[number + 1] - 1
        return (largest + largest * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)

    def cut(self, number: int) -> tuple[int, int]:
        """Into how many fragments this class is cut, and how many of them may be empty."""
        if number not in self._cuts:
            spare = 0
            while True:
                count = self.differences(number) + 1 + spare
                if count * math.exp(-self.starts[number] / count) <= 0.9 * spare + 0.5:  # as many are to be expected
                    break
                spare += 1 + spare // 8
            self._cuts[number] = count, spare
        return self._cuts[number]


@cache
def _classes(percent: int) -> SizeClasses:
    return SizeClasses(percent)


def _fragments(found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The fragments that hold shingles, and a hash of each one's shingles; ``found`` is in order."""
    of = ((found >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    return of[first], mix(np.add.reduceat(mix(found + _PLACES[0]), first) + of[first])


def signatures(found: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of fragments, at least one of which equals one of every similar but different set.

    A fragment may be empty in both sets, which says nothing. Some fragments are added to make up for
    that; if more of them are empty, the shingles are put in another order and cut once more.
    """
    classes, out = _classes(percent), []
    own = classes.of(len(found))
    for number in range(max(0, own - 1), own + 1):
        if not classes.differences(number):
            continue
        (count, spare), order, turn = classes.cut(number), found, 0
        while True:
            of, hashes = _fragments(order, count)
            out.append(mix(hashes + np.uint64(number << 20 | turn)))
            if count - len(of) <= spare:
                break
            turn += 1
            order = np.sort(mix(found + np.uint64(turn)))
    return np.concatenate(out) if out else found[:0]


def _short_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32 bits tell words apart well enough: a wrong match takes three words in a row that all share theirs."""
    words, bounds = hash_words(texts, fold_case=True)
    return words >> np.uint64(32), bounds


def _describe(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Per row: its key, an id for its set of shingles, the set's size and its signatures."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            words, bounds = _short_hashes(part.column(1))
            ids, sizes, found = [], [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = shingles(words[a:b])
                ids.append(_set_id(own))
                sizes.append(len(own))
                found.append(signatures(own, percent).view(np.int64) if len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(found, pa.list_(pa.int64()))], ["key", "set_id", "size", "signatures"])

    return (docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
            .mapInArrow(describe, "key long, set_id long, size long, signatures array<long>"))


def _set_id(found: np.ndarray) -> int:
    total = mix((found * powers(len(found))[0][:len(found)]).sum(keepdims=True) + np.uint64(len(found)))
    return int(total.view(np.int64)[0])


def _sets(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """The words of one text for each of the wanted sets, read from the texts again."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            words, bounds = _short_hashes(part.column(0))
            own = [words[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(shingles(w)) for w in own], pa.int64()),
                 pa.array([w.astype("<u4").tobytes() for w in own], pa.binary())], ["set_id", "words"])

    every = docs.select(docs[text]).mapInArrow(read, "set_id long, words binary")
    # Copies are set aside before the shuffle, however many there are.
    return every.groupBy("set_id").agg(F.first("words").alias("words")).join(wanted, "set_id", "left_semi")


def _packed_words(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(w, "<u4").astype(np.uint64) for w in column.to_pylist()]


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b`` with their sizes) that are similar enough, by shingles counted per fragment."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, most_bytes=1_000_000):
            rows, places, pieces = [], [], []
            for row, (words, bits) in enumerate(zip(_packed_words(part.column(2)), part.column(1).to_pylist())):
                found = shingles(words)
                of = (found >> np.uint64(63 - bits)) >> np.uint64(1)
                short = ((found << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
                first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                for start, end in zip(first.tolist(), [*first[1:].tolist(), len(found)]):
                    rows.append(row)
                    places.append(int(of[start]))
                    pieces.append(short[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows, pa.int64())) for c in part.columns[:2]), pa.array(places, pa.int64()),
                 pa.array(pieces, pa.binary())], ["set_id", "bits", "place", "piece"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            shared = [len(np.intersect1d(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")))
                      for x, y in zip(*(c.to_pylist() for c in part.columns[3:]))]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(shared, pa.int64())],
                                             ["a", "b", "total", "shared"])

    # Both texts of a pair are cut alike: into a power of two of fragments, by the larger one's size.
    bits = F.ceil(F.log2(F.greatest("size_a", "size_b") / F.lit(PIECE))).cast("int")
    pairs = pairs.withColumn("bits", F.greatest(bits, F.lit(0))).withColumn("total", F.col("size_a") + F.col("size_b"))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id"), "bits").distinct()
    pieces = stage_step(sets.join(needed, "set_id").select("set_id", "bits", "words")
                        .mapInArrow(cut, "set_id long, bits int, place long, piece binary"), "set-fragments")
    # Pairs take little room but much work: a fixed number of tasks keeps them apart.
    spread = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    met = (spread.join(pieces.select(F.col("set_id").alias("a"), "bits", "place", F.col("piece").alias("x")), ["a", "bits"])
           .join(pieces.select(F.col("set_id").alias("b"), "bits", "place", F.col("piece").alias("y")),
                 ["b", "bits", "place"]))
    counts = met.select("a", "b", "total", "x", "y").mapInArrow(count, "a long, b long, total long, shared long")
    return (counts.groupBy("a", "b", "total").agg(F.sum("shared").alias("shared"))
            .where(F.col("shared") * (100 + percent) >= F.col("total") * percent).select("a", "b"))


def _star_pairs(members: DataFrame) -> DataFrame:
    """Each set with the one of its fragment's sets that agrees with most others everywhere."""
    weight = members.groupBy("set_id").agg(F.sum("n").alias("weight"))
    centre = (members.join(weight, "set_id").groupBy("fragment")
              .agg(F.max(F.struct("weight", "set_id", "size")).alias("centre")))
    other = F.col("centre.set_id")
    return (members.join(centre, "fragment").where(F.col("set_id") != other)
            .select(F.least("set_id", other).alias("a"), F.greatest("set_id", other).alias("b"),
                    F.when(F.col("set_id") < other, F.col("size")).otherwise(F.col("centre.size")).alias("size_a"),
                    F.when(F.col("set_id") < other, F.col("centre.size")).otherwise(F.col("size")).alias("size_b"))
            .distinct())


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The sets of those fragments whose sets still lie in different classes; a pair is settled."""
    large = (members.where("n > 2").join(labels, "set_id", "left")
             .select("fragment", "set_id", "size", F.coalesce("label", "set_id").alias("label")))
    mixed = (large.groupBy("fragment").agg(F.min("label").alias("least"), F.max("label").alias("most"))
             .where("least < most").select("fragment"))
    return large.join(mixed, "fragment").select("set_id", "size", "label").distinct()


def _odd_marks(sets: DataFrame) -> DataFrame:
    """Per set a row of bits (``odd_0`` ...), each telling if an odd number of its shingles fall there.

    Two sets differ in at least as many shingles as they do in bits.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            bits = [np.bincount((shingles(w) & np.uint64(64 * MARKS - 1)).astype(int), minlength=64 * MARKS) % 2
                    for w in _packed_words(part.column(1))]
            marks = np.packbits(np.array(bits, np.uint8).reshape(-1, 64 * MARKS), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, marks.T.copy())],
                                             ["set_id", *(f"odd_{i}" for i in range(MARKS))])

    return sets.select("set_id", "words").mapInArrow(
        mark, "set_id long, " + ", ".join(f"odd_{i} long" for i in range(MARKS)))


def _rare_fragments(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's rarest fine fragments, as many as may differ from a partner's and one more.

    ``place`` counts the set's rarer fragments, those that no other set has included.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _classes(percent)
        for part in small_batches(batches, most_bytes=500_000):
            rows, most, held, hashes, empties = [], [], [], [], []
            for row, words in enumerate(_packed_words(part.column(1))):
                found = shingles(words)
                own = classes.of(len(found))
                for number in range(max(0, own - 1), own + 1):
                    size = classes.starts[number + 1]
                    of, filled = _fragments(found, size)
                    allowed = classes.differences(number)
                    empty = np.zeros(0, np.uint64)
                    if len(of) <= allowed:  # too few to go by: the empty ones follow
                        empty = np.setdiff1d(np.arange(size, dtype=np.uint64), of)
                    empties.append(np.repeat([False, True], [len(filled), len(empty)]))
                    filled = np.append(filled, mix(empty))
                    rows.append(np.full(len(filled), row))
                    most.append(np.full(len(filled), allowed))
                    held.append(np.full(len(filled), len(filled)))
                    hashes.append(mix(filled + np.uint64(number)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(rows))),
                     *(pa.array(np.concatenate(x).astype(np.int64)) for x in (most, held)),
                     pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(empties))],
                    ["set_id", "most", "held", "fragment", "empty"])

    every = sets.select("set_id", "words").mapInArrow(split, "set_id long, most long, held long, fragment long, empty boolean")
    shared = every.groupBy("fragment").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = Window.partitionBy("set_id", "most")
    return (every.join(shared, "fragment")
            .withColumn("place", F.col("held") - F.count(F.lit(1)).over(own)
                        + F.row_number().over(own.orderBy("empty", "n", "fragment")) - 1)
            .where("place <= most").select("set_id", "fragment", "place"))


def _remaining_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different classes that share a rare fragment and may be similar enough."""
    classes = rare.groupBy("fragment", "label").agg(F.count(F.lit(1)).alias("n"))
    met = (classes.groupBy("fragment").agg(F.max(F.struct("n", "label"))["label"].alias("main"),
                                           F.count(F.lit(1)).alias("classes")).where("classes > 1").drop("classes"))
    rows = stage_step(rare.join(met, "fragment"), "rare-fragments")
    marks = [f"odd_{i}" for i in range(MARKS)]
    other = rows.select("fragment", "main",
                        *[F.col(c).alias(f"{c}_2") for c in ("set_id", "size", "label", "place", *marks)])
    # Sets of a fragment's largest class never meet each other, however many they are.
    pairs = rows.where("label != main").join(other, ["fragment", "main"])
    differ = (F.col("size") + F.col("size_2")) * (100 - percent) / (100 + percent) + 1e-6
    odd = reduce(Column.__add__, [F.bit_count(F.col(m).bitwiseXOR(F.col(f"{m}_2"))) for m in marks])
    first = F.col("set_id") < F.col("set_id_2")
    return (pairs.where((F.col("label") != F.col("label_2")) & (F.greatest("place", "place_2") <= differ) & (odd <= differ)
                        & (F.abs(F.col("size") - F.col("size_2")) <= differ))
            .select(F.least("set_id", "set_id_2").alias("a"), F.greatest("set_id", "set_id_2").alias("b"),
                    F.when(first, F.col("size")).otherwise(F.col("size_2")).alias("size_a"),
                    F.when(first, F.col("size_2")).otherwise(F.col("size")).alias("size_b")).distinct())


def shingle_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       percent: int = PERCENT) -> DataFrame:
    """Every row's key, ``n_shingles`` and ``component_id``, the least key that links lead to.

    Two texts link if they share at least ``percent`` per cent of all shingles that either has. Texts
    without words, NULL included, link with nothing and keep their own key.
    """
    texts = stage_step(_describe(docs, key, text, percent), "shingle-signatures")
    # Copies become one before their signatures are dealt out.
    unique = texts.groupBy("set_id").agg(F.first("size").alias("size"), F.first("signatures").alias("signatures"))
    fragments = unique.select("set_id", "size", F.explode(F.array_distinct("signatures")).alias("fragment"))
    shared = fragments.groupBy("fragment").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stage_step(fragments.join(shared, "fragment"), "fragment-members")
    sets = stage_step(_sets(docs, text, members.select("set_id").distinct()), "candidate-sets")
    links = stage_step(_similar(stage_step(_star_pairs(members), "star-pairs"), sets, percent), "shingle-links")
    labels = connected(links).toDF("set_id", "label")
    unsettled = stage_step(_unsettled(members, labels), "unsettled-sets")
    open_sets = stage_step(sets.join(unsettled, "set_id", "left_semi"), "open-sets")
    known = unsettled.join(_odd_marks(open_sets), "set_id")
    pairs = stage_step(_remaining_pairs(_rare_fragments(open_sets, percent).join(known, "set_id"), percent),
                       "remaining-pairs")
    more = stage_step(_similar(pairs, sets, percent), "further-links")
    if not more.isEmpty():
        labels = connected(links.union(more)).toDF("set_id", "label")
    rows = (texts.select("key", "set_id", "size").join(labels, "set_id", "left")
            .select("key", "size", F.coalesce("label", "set_id").alias("label")))
    least = rows.groupBy("label").agg(F.min("key").alias("least"))
    return (rows.join(least, "label")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id")))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of every document among those linked by their shingles."""
    return shingle_components(read_corpus_table(spark, base_dir, "documents"))
