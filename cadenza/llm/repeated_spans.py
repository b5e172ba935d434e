"""Removing long passages that occur elsewhere, with a run-length index.

A passage counts as repeated when a string of ``length`` bytes (400) starts
at two places anywhere in the corpus. The corpus is far too large for one
Burrows-Wheeler transform, so it is cut into blocks that can be solved alone:

1. Every string of that length has an anchor: the 32 bytes in it with the lowest
   hash. Equal strings have equal anchors at the same distance, so only texts
   around equal anchors need comparing. Neighbouring strings that share an anchor
   form one stretch. A stretch that occurs twice as a whole is settled by
   counting.
2. The other stretches around a repeated anchor form an index block. Its
   rows are the suffixes that start at the anchors, in sorted order, with the common
   prefix of neighbours. The transform's column holds the byte before each
   suffix. Stepping back one byte moves every run of equal bytes as a whole: inside a
   run neighbours stay neighbours and their common prefix grows by one; only
   at run ends it is worked out anew. After ``k`` steps a row whose neighbour
   shares ``length`` bytes is a match that starts ``k`` bytes before the anchor.
3. An anchor with more different stretches than fit one block has its strings
   counted by hash instead, spread over all tasks. Both ways find the same matches.

Texts are UTF-8 bytes, NULL counts as empty, and matches never cross texts. Texts are
told apart by a 64-bit hash, so exact copies are handled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.inputs import may_be_among, read_corpus_table, small_batches, stage_step
from cadenza.llm.word_hashes import byte_values, mix, powers, text_bytes

LENGTH = 400
ANCHOR = 32
MAX_GROUP = 4096
_BLOCK_ROWS = 20_000
_PLACE = np.uint64((1 << 32) - 1)
_STRETCH = "text_id long, anchor long, stretch long, start int, lead int, strings int"


def _running_hash(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(False)[data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def _hash_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with a common anchor: text, anchor hash, hash of the whole
    stretch, its start in the text, the anchor's distance from there, and the number of strings."""
    strings, width = len(data) - length + 1, length - ANCHOR + 1
    if strings < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums, places = _running_hash(data), np.arange(len(data) - ANCHOR + 1)
    grams = _hash_between(sums, places, places + ANCHOR)
    # The hash's upper half with the place below it: the least value is the leftmost lowest hash.
    keys = np.full(-(-len(grams) // width) * width, np.uint64(2**64 - 1))
    keys[:len(grams)] = grams & ~_PLACE | places.astype(np.uint64)
    rows = keys.reshape(-1, width)
    upto = np.minimum.accumulate(rows, 1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(onward[:strings], upto[width - 1:width - 1 + strings])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:strings]
    inside = np.flatnonzero(places[:strings] + length <= bounds[text + 1])
    anchor, text = (least[inside] & _PLACE).astype(np.int64), text[inside]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[:len(text)])
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    text, anchor = text[new], anchor[new]
    lead = anchor - first
    whole = mix(_hash_between(sums, first, last + length) + lead.astype(np.uint64))
    return text, grams[anchor], whole, first - bounds[text], lead, last - first + 1


def matches(texts: list[bytes], lead: np.ndarray, strings: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of the stretches occur in another one: stretch and start, in order."""
    right_size, left_size = length, length - ANCHOR + 1
    leads = lead.tolist()
    right = np.frombuffer(b"".join(t[n:].ljust(right_size, b"\0") for t, n in zip(texts, leads)),
                          np.uint8).reshape(-1, right_size)
    left = np.frombuffer(b"".join(t[:n][::-1].ljust(left_size, b"\0") for t, n in zip(texts, leads)),
                         np.uint8).reshape(-1, left_size)
    sizes = lead * 0 + strings - 1 + length - lead
    rows = np.argsort(sizes, kind="stable")
    rows = rows[np.argsort(right[rows].view(f"S{right_size}").ravel(), kind="stable")]
    # common[i] is what rows i-1 and i share; the borders share nothing.
    common = np.zeros(len(rows) + 1, np.int64)
    differ = right[rows[1:]] != right[rows[:-1]]
    shared = np.where(differ.any(1), differ.argmax(1), right_size)
    common[1:-1] = np.minimum(shared, np.minimum(sizes[rows[1:]], sizes[rows[:-1]]))
    found = []
    for back in range(left_size):
        hit = np.maximum(common[:-1], common[1:]) >= length
        found.append((rows[hit], lead[rows[hit]] - back))
        same = common >= ANCHOR + back
        going = (same[:-1] | same[1:]) & (lead[rows] > back)
        if not going.any():
            break
        old = np.flatnonzero(going)
        group = np.cumsum(~same[:-1])[old] << 8 | left[rows[old], back]
        order = np.argsort(group, kind="stable")
        old, group = old[order], group[order]
        together = np.flatnonzero(group[1:] == group[:-1])
        fresh = np.zeros(len(old) + 1, np.int64)
        before, after = old[together], old[together + 1]
        fresh[together + 1] = common[after] + 1
        apart = after - before > 1
        if apart.any():
            ends = np.stack((before[apart] + 1, after[apart] + 1), 1).ravel()
            fresh[together[apart] + 1] = np.minimum.reduceat(common, ends)[::2] + 1
        rows, common = rows[old], fresh
    row, start = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((start, row))
    return row[order], start[order]


def _ranges(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join consecutive starts of a row: row, first and last start."""
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[:len(row)])
    return row[new], start[new], start[np.append(new[1:], len(row)) - 1]


def _find_stretches(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, most_bytes=2_000_000):
            text, *columns = stretches(*text_bytes(part.column(1)), length)
            kinds = (np.int64, np.int64, np.int32, np.int32, np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(text)),
                 *(pa.array(c.view(np.int64).astype(k)) for c, k in zip(columns, kinds))],
                [c.split()[0] for c in _STRETCH.split(", ")])

    return texts.mapInArrow(find, _STRETCH)


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted stretches, each once."""
    schema = "anchor long, stretch long, lead int, strings int, kinds long, bytes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            rows = []
            for text, places in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                data = text.encode()
                rows += [{**p, "bytes": data[p["start"]:p["start"] + p["strings"] - 1 + length]}
                         for p in places]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({
                "anchor": pa.int64(), "stretch": pa.int64(), "lead": pa.int32(),
                "strings": pa.int32(), "kinds": pa.int64(), "bytes": pa.binary()}))

    places = wanted.groupBy("text_id").agg(F.collect_list(
        F.struct("anchor", "stretch", "start", "lead", "strings", "kinds")).alias("places"))
    once = may_be_among(texts, "text_id", wanted).groupBy("text_id").agg(F.first("text").alias("text"))
    return once.join(places, "text_id").select("text", "places").mapInArrow(cut, schema)


def _index_matches(blocks: DataFrame, length: int) -> DataFrame:
    """Solve whole anchor groups, as many at a time as make a block."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for part in small_batches(batches, most_rows=_BLOCK_ROWS, most_bytes=16_000_000):
            held.append(part)
            if sum(b.num_rows for b in held) >= _BLOCK_ROWS:
                table = pa.Table.from_batches(held)
                anchors = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
                yield from solved(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield from solved(pa.Table.from_batches(held))

    def solved(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows:
            lead, strings = (table[c].to_numpy().astype(np.int64) for c in ("lead", "strings"))
            row, first, last = _ranges(*matches(table["bytes"].to_pylist(), lead, strings, length))
            yield pa.RecordBatch.from_arrays(
                [table["stretch"].combine_chunks().take(pa.array(row)),
                 pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                ["stretch", "first", "last"])

    return (blocks.select("anchor", "stretch", "lead", "strings", "bytes").repartition("anchor")
            .sortWithinPartitions("anchor").mapInArrow(solve, "stretch long, first int, last int"))


def _counted_matches(blocks: DataFrame, length: int) -> DataFrame:
    """Count every string of the stretches by hash."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, most_rows=2000):
            for stretch, data in zip(part.column(0), part.column(1)):
                data = np.frombuffer(data.as_py(), np.uint8)
                first = np.arange(len(data) - length + 1)
                found = _hash_between(_running_hash(data), first, first + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), stretch.as_py())), pa.array(first.astype(np.int32)),
                     pa.array(found.view(np.int64))], ["stretch", "first", "string"])

    strings = stage_step(blocks.select("stretch", "bytes").mapInArrow(
        hashes, "stretch long, first int, string long"), "string-hashes")
    often = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return strings.join(often, "string", "left_semi").select("stretch", "first", F.col("first").alias("last"))


def repeated_ranges(texts: DataFrame, length: int = LENGTH, max_group: int = MAX_GROUP) -> DataFrame:
    """Per ``text_id``, the ``ranges`` of starts of repeated strings (unordered, may overlap)."""
    found = stage_step(_find_stretches(texts, length), "anchored-stretches")
    kinds = stage_step(found.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("text_id", "start", "lead", "strings")).alias("at")), "stretch-kinds")
    groups = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    # A group of one kind is settled by its count; so is one whose kinds all occur twice.
    open_ = stage_step(kinds.join(groups.filter("kinds > 1 and least = 1"), "anchor")
                       .select("anchor", "stretch", "at.*", "kinds"), "open-stretches")
    blocks = stage_step(_cut_out(texts, open_, length), "index-blocks")
    partly = (_index_matches(blocks.filter(F.col("kinds") <= max_group), length)
              .union(_counted_matches(blocks.filter(F.col("kinds") > max_group), length)))
    whole = kinds.filter("n > 1").select(
        "stretch", F.lit(0).alias("first"), (F.col("at.strings") - 1).alias("last"))
    ranges = (partly.join(whole, "stretch", "left_anti").union(whole).groupBy("stretch")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    return (found.select("text_id", "stretch", "start").join(ranges, "stretch")
            .select("text_id", F.transform("ranges", lambda r: F.struct(
                (r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last"))).alias("r"))
            .groupBy("text_id").agg(F.flatten(F.collect_set("r")).alias("ranges")))


def removed_spans(ranges: list[dict], length: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes that the repeated strings cover."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    return spans


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Every row's ``key``, its length in bytes, the removed ``spans`` and the ``kept`` bytes."""
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = rows.withColumn("text_id", F.xxhash64("text"))
    ranges = stage_step(repeated_ranges(rows.select("text_id", "text"), length), "repeated-ranges")
    # Texts without a repeat stay where they are; only the others are shuffled.
    found = may_be_among(rows, "text_id", ranges).join(ranges, "text_id", "left")
    clean = (may_be_among(rows, "text_id", ranges, "left_anti")
             .withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            sizes, removed, kept = [], [], []
            for value, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                data = value.encode()
                spans = removed_spans(found, length)
                ends = [0, *(end for _, end in spans)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip(ends, [*(a for a, _ in spans), len(data)])))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                 pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return (found.unionByName(clean).select("key", "text", "ranges")
            .mapInArrow(remove, f"key {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("key", key))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere, and a digest of what remains."""
    cleaned = remove_repeats(read_corpus_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
