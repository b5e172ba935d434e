"""Near-duplicate texts by order-sensitive min-hashing.

Texts are compared as windows of five words. For each of several hash
functions a sketch takes the two least windows, each labelled with how many times it
occurred before, and keeps them in text order, so sketches agree where the same
windows stand in the same order. Texts that share a sketch are candidates.
Within such a bucket texts are compared with two leaders, not with each
other: the text that shares most sketches corpus-wide (the original that copies
were made from) and one drawn by hash, another in each bucket. A bucket
of any size thus yields at most two pairs per text.

A bucket whose texts do not all end up in one class may hide more links, say
between copies in a bucket that a common passage filled with unlike texts. The texts of
such buckets are searched exactly: each text's windows are put in order of how
many texts have them, rarest first, and two texts at the threshold must share one
near the front of both lists.

Candidates are verified on their whole texts: a banded alignment counts the windows
that match with little displacement; where that does not settle it, say after
a paragraph moved, all windows are compared as sets. Texts at or above the
threshold are linked, and linked texts form a class.

Texts with the same words are one text throughout, so thousands of exact
copies cost no more than one. Texts of fewer than five words count as a
single window; NULL, empty and blank texts are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.inputs import free_name, may_be_among, read_corpus_table, small_batches, stage_step
from cadenza.llm.word_hashes import hash_words, mix, powers

WINDOW = 5
SIMILARITY = 0.8
SKETCHES = 12
BAND = 32
#: Numbers of 64 bits that mark a text's windows.
MARKS = 8
_FACTORS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(101, 101 + WINDOW, dtype=np.uint64)) | np.uint64(1)
_TOP = np.uint64(2**64 - 1)


def windows(words: np.ndarray) -> np.ndarray:
    """Hashes of all five-word windows in order; one window if there are fewer words."""
    if len(words) < WINDOW:
        return mix((words * _PLACES[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - WINDOW + 1
    return mix(sum(words[i:i + n] * p for i, p in enumerate(_PLACES)))


def _labelled(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows told apart by how often they occurred before, and which are first occurrences."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    if len(first) == len(found):
        return found, np.ones(len(found), bool)
    seen = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    out = np.empty_like(found)
    out[order] = np.where(seen > 0, mix(ordered + seen.astype(np.uint64)), ordered)
    once = np.empty(len(found), bool)
    once[order] = seen == 0
    return out, once


def sketches(words: np.ndarray) -> np.ndarray:
    """A text's sketches; if it repeats windows, also those of each window's first occurrence.

    The latter let it meet texts that repeat the same windows more or less often.
    """
    found, once = _labelled(windows(words))
    return _sketch(found) if once.all() else np.concatenate((_sketch(found), _sketch(found[once])))


def parity(found: np.ndarray) -> np.ndarray:
    """Bits that tell if an odd number of a text's different windows fall there, as ``MARKS`` numbers.

    A window that one of two texts lacks changes one bit, so two texts differ in at least
    as many windows as bits.
    """
    places = (found >> np.uint64(7)) % np.uint64(64 * MARKS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=64 * MARKS) & 1).view(np.int64)


def _marks(suffix: str = "") -> list[str]:
    return [f"size{suffix}", *(f"odd_{i}{suffix}" for i in range(MARKS))]


def _may_be_similar(threshold: float, a: str, b: str) -> Column:
    """Can texts with these marks reach the threshold? Never false if they do."""
    (size_a, *odd_a), (size_b, *odd_b) = ([F.col(c) for c in _marks(x)] for x in (a, b))
    apart = reduce(Column.__add__, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(odd_a, odd_b)])
    most = (1 - threshold) / (1 + threshold) * (size_a + size_b) + 1e-6
    return (apart <= most) & (F.abs(size_a - size_b) <= most)


def _plausible(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs that the texts' marks don't rule out, so that few have to carry whole texts."""
    marks = texts.select("text_id", *_marks()).dropDuplicates(["text_id"])
    for side in ("a", "b"):
        pairs = pairs.join(marks.toDF(side, *_marks(f"_{side}")), side)
    return pairs.filter(_may_be_similar(threshold, "_a", "_b")).select("a", "b")


def _sketch(found: np.ndarray) -> np.ndarray:
    """The two least windows in text order per hash function, and combinations of neighbouring pairs."""
    ranks = found[:, None] * _FACTORS
    columns = np.arange(SKETCHES)
    first = ranks.argmin(0)
    ranks[first, columns] = _TOP
    second = ranks.argmin(0) if len(found) > 1 else first
    early, late = np.minimum(first, second), np.maximum(first, second)
    single = mix(found[early] * _PLACES[0] + found[late] * _PLACES[1] + columns.astype(np.uint64))
    return np.concatenate((single, mix(single[::2] * _PLACES[2] + single[1::2])))


def similar(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY, band: int = BAND) -> bool:
    """Do two texts share at least ``threshold`` of their windows?"""
    a, b = sorted((windows(a), windows(b)), key=len)
    if len(a) == len(b) and (a == b).all():
        return True
    sets = np.unique(a), np.unique(b)
    enough = threshold * (len(sets[0]) + len(sets[1])) / (1 + threshold)
    if min(map(len, sets)) < enough:
        return False
    aligned = np.zeros(len(a), bool)
    for shift in range(-band, band + len(b) - len(a) + 1 if len(b) - len(a) <= band else band + 1):
        lo, hi = max(0, -shift), min(len(a), len(b) - shift)
        if lo < hi:
            aligned[lo:hi] |= a[lo:hi] == b[lo + shift:hi + shift]
    if aligned.sum() >= enough and len(np.unique(a[aligned])) >= enough:
        return True
    return len(np.intersect1d(*sets, assume_unique=True)) >= enough


def _describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: its key, an id for its word sequence, sketches, marks, and the words' short hashes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hashing words takes many times the room of the text.
        for part in small_batches(batches, most_bytes=1_000_000):
            words, bounds = hash_words(part.column(1))
            ids, found, short, marks = [], [], [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = words[a:b]
                ids.append(mix((own * powers(b - a)[0][:b - a]).sum(keepdims=True) + np.uint64(b - a))[0])
                short.append((own >> np.uint64(32)).astype("<u4").tobytes())
                found.append(sketches(own >> np.uint64(32)).view(np.int64))
                every = np.unique(windows(own >> np.uint64(32)))
                marks.append(np.append(len(every), parity(every)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.array(ids).view(np.int64)),
                 pa.array(found, pa.list_(pa.int64())), pa.array(short, pa.binary()),
                 *map(pa.array, np.array(marks, np.int64).reshape(-1, MARKS + 1).T.copy())],
                ["key", "text_id", "sketches", "words", *_marks()])

    return (docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
            .mapInArrow(describe, "key long, text_id long, sketches array<long>, words binary, "
                        + ", ".join(f"{m} long" for m in _marks())))


def _shared_sketches(texts: DataFrame) -> DataFrame:
    """The texts of every sketch that several texts have, with their number ``n``."""
    rows = texts.select("text_id", F.explode("sketches").alias("sketch")).distinct()
    shared = rows.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return rows.join(shared, "sketch")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of texts (``a`` < ``b``) that share a sketch, each text with its buckets' leaders."""
    weight = members.groupBy("text_id").agg(F.sum("n").alias("weight"))
    leaders = (members.join(weight, "text_id").groupBy("sketch").agg(
        F.max(F.struct("weight", "text_id"))["text_id"].alias("central"),
        F.min(F.struct(F.xxhash64("text_id", "sketch"), "text_id"))["text_id"].alias("drawn")))
    pairs = (members.select("sketch", "text_id").join(leaders, "sketch")
             .select("text_id", F.explode(F.array("central", "drawn")).alias("leader"))
             .filter(F.col("text_id") != F.col("leader")))
    return pairs.select(F.least("text_id", "leader").alias("a"),
                        F.greatest("text_id", "leader").alias("b")).distinct()


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of the buckets that hold several classes.

    In a bucket of up to three texts the leaders leave no pair out.
    """
    large = (members.filter("n > 3").join(labels, "text_id", "left")
             .select("sketch", "text_id", F.coalesce("label", "text_id").alias("label")))
    mixed = (large.groupBy("sketch").agg(F.min("label").alias("least"), F.max("label").alias("most"))
             .filter("least < most").select("sketch"))
    return large.join(mixed, "sketch").select("text_id").distinct()


def _front_windows(texts: DataFrame, threshold: float) -> DataFrame:
    """Each text's rarest windows among those that other texts have too.

    ``place`` counts the text's rarer windows and ``size`` all its different ones. A text
    at the threshold with another has a shared window at a place of at most
    ``(1 - threshold) * size``; ``seeks`` marks those that must look for partners.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, most_bytes=1_000_000):
            found = [np.unique(windows(np.frombuffer(w, "<u4").astype(np.uint64)))
                     for w in part.column(1).to_pylist()]
            sizes = np.array([len(f) for f in found])
            rows = pa.array(np.repeat(np.arange(len(found)), sizes))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows),
                 pa.array(np.repeat(sizes, sizes).astype(np.int32)),
                 pa.array(np.concatenate(found).view(np.int64))], ["text_id", "size", "window"])

    every = texts.select("text_id", "words").mapInArrow(
        split, "text_id long, size int, window long")
    shared = every.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    own = Window.partitionBy("text_id")
    # Windows that no other text has are the rarest: they take the first places.
    return (every.join(shared, "window")
            .withColumn("place", F.col("size") - F.count(F.lit(1)).over(own)
                        + F.row_number().over(own.orderBy("n", "window")) - 1)
            .filter(F.col("place") <= (1 - threshold) * F.col("size") + 1e-6)
            .withColumn("seeks", F.col("place") <= (1 - threshold) / (1 + threshold) * F.col("size") + 1e-6)
            .select("text_id", "size", "window", "place", "seeks"))


def _met_windows(front: DataFrame, labels: DataFrame) -> DataFrame:
    """The front windows that texts of several classes share, with the window's largest class ``main``."""
    rows = (front.join(labels, "text_id", "left")
            .select(*front.columns, F.coalesce("label", "text_id").alias("label")))
    classes = rows.groupBy("window", "label").agg(F.count(F.lit(1)).alias("n"), F.max("seeks").alias("seeks"))
    met = (classes.groupBy("window").agg(F.max(F.struct("n", "label"))["label"].alias("main"),
                                         F.count(F.lit(1)).alias("classes"), F.max("seeks").alias("seeks"))
           .filter("classes > 1 and seeks").select("window", "main"))
    return stage_step(rows.join(met, "window"), "met-windows")


def _drawn_pairs(rows: DataFrame) -> DataFrame:
    """Each text with a few drawn texts of its windows' largest classes, others in each window.

    They join most texts to a large class before all of its texts have to be tried.
    """
    drawn = (rows.filter("label = main").groupBy("window")
             .agg(F.array(*[F.min(F.struct(F.xxhash64("text_id", "window", F.lit(i)), "text_id"))["text_id"]
                            for i in range(4)]).alias("drawn")))
    return (rows.filter("label != main").join(drawn, "window")
            .select("text_id", F.explode("drawn").alias("other"))
            .select(F.least("text_id", "other").alias("a"), F.greatest("text_id", "other").alias("b")).distinct())


def _exact_pairs(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts of different classes that may be similar enough by their rarest windows.

    If the first window that two texts share has places ``i`` and ``j``, they share at most
    ``min(size_i - i, size_j - j)``. So at least one of the two has it at a place of at most
    ``(1 - threshold) / (1 + threshold) * size``. Only such texts seek partners.
    """
    other = rows.select("window", *[F.col(c).alias(f"{c}_2") for c in ("text_id", "label", "size", "place", "main")])
    # Texts of a window's largest class never meet each other, however many they are.
    pairs = (rows.filter("seeks and label != main").join(other, "window")
             .unionByName(rows.filter("seeks and label = main").join(other.filter("label_2 != main_2"), "window")))
    least = threshold / (1 + threshold) * (F.col("size") + F.col("size_2")) - 1e-6
    return (pairs.filter((F.col("label") != F.col("label_2")) & (F.col("size") - F.col("place") >= least)
                         & (F.col("size_2") - F.col("place_2") >= least))
            .select(F.least("text_id", "text_id_2").alias("a"), F.greatest("text_id", "text_id_2").alias("b"))
            .distinct())


def _chosen(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose ``text_id`` is among ``ids``."""
    return may_be_among(texts, "text_id", ids).join(ids, "text_id", "left_semi")


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            left, right = ([np.frombuffer(w, "<u4").astype(np.uint64) for w in c.to_pylist()]
                           for c in part.columns[2:])
            keep = pa.array([similar(x, y, threshold) for x, y in zip(left, right)], pa.bool_())
            yield part.select(["a", "b"]).filter(keep)

    needed = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    words = stage_step(_chosen(texts.select("text_id", "words"), needed)
                       .groupBy("text_id").agg(F.first("words").alias("words")), "candidate-words")
    # Pairs take little room but much work: a fixed number of tasks keeps them apart.
    spread = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    both = (spread.join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b")
            .select("a", "b", "words_a", "words_b"))
    return both.mapInArrow(verify, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Each linked node with its component's least node.

    Every round a node takes the least label among its neighbours' and then
    that label's own label, so chains shorten by jumps; it ends when no label changes.
    """
    both = links.union(links.select("b", "a")).toDF("node", "next")
    labels = both.groupBy("node").agg(F.min("next").alias("near")).select(
        "node", F.least("node", "near").alias("label"))
    while True:
        labels = stage_step(labels, "component-labels")
        near = (both.join(labels.toDF("next", "near"), "next")
                .groupBy("node").agg(F.min("near").alias("near")))
        lower = labels.join(near, "node").select(
            "node", "label", F.least("label", "near").alias("lower"))
        jump = labels.toDF("lower", "further")
        moved = stage_step(lower.join(jump, "lower").select(
            "node", "label", F.least("lower", "further").alias("lower")), "component-moves")
        labels = moved.select("node", F.col("lower").alias("label"))
        if moved.filter("lower < label").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           threshold: float = SIMILARITY) -> DataFrame:
    """Every row's key with ``class_id``, the least key of its class, and ``class_size``."""
    texts = stage_step(_describe(docs, key, text), "text-sketches")
    members = stage_step(_shared_sketches(texts), "sketch-members")
    pairs = stage_step(_plausible(_candidates(members), texts, threshold), "sketch-pairs")
    links = stage_step(_verified(pairs, texts, threshold), "duplicate-links")
    labels = connected(links).toDF("text_id", "label")
    open_ids = stage_step(_unsettled(members, labels), "unsettled-ids")
    unsettled = stage_step(_chosen(texts.select("text_id", "words", *_marks()), open_ids).groupBy("text_id")
                           .agg(*[F.first(c).alias(c) for c in ("words", *_marks())]), "unsettled-texts")
    front = stage_step(_front_windows(unsettled, threshold), "front-windows")
    for search in (_drawn_pairs, lambda rows: _exact_pairs(rows, threshold)):
        pairs = stage_step(_plausible(search(_met_windows(front, labels)), unsettled, threshold), "window-pairs")
        more = stage_step(_verified(pairs, unsettled, threshold), "further-links")
        if not more.isEmpty():
            links = links.union(more)
            labels = connected(links).toDF("text_id", "label")
    rows = (texts.select("key", "text_id").join(labels, "text_id", "left")
            .select("key", F.coalesce("label", "text_id").alias("label")))
    classes = rows.groupBy("label").agg(F.min("key").alias("class_id"),
                                        F.count(F.lit(1)).alias("class_size"))
    return rows.join(classes, "label").select(F.col("key").alias(key), "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, text: str = "text",
                         threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class, the first one stored."""
    row = free_name(docs, "row_number")
    # Written once, so that every later step sees the same row numbers.
    numbered = stage_step(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    kept = near_duplicate_classes(numbered, row, text, threshold).select(F.col("class_id").alias(row))
    return numbered.join(kept.distinct(), row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus_table(spark, base_dir, "documents"))
