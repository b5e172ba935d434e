"""Interleaving sources so that every stretch of the output meets target weights.

Each source is cut into blocks of documents. At constant weights ``w`` that add up to
one, the ``j``-th block (from 0) of a source may start at slot ``floor(j / w)`` and must
be placed before slot ``ceil((j + 1) / w)``. Filling each slot with the released block
whose deadline comes first (earliest deadline first) keeps every source within one
block of its exact share at every slot: a Pfair schedule.

When a source runs out, the others share its slots by their weights, and the releases
and deadlines of all later blocks follow that. They are computed in whole numbers from
the exact weights, so no rounding adds up, however long the table is.

Whether a block is placed depends on all blocks before it, so one task lays out the
blocks one after another. It holds one block of each source at a time and never sees
documents; numbering and placing the documents is spread over all tasks.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import accumulate, chain, islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.inputs import free_name, read_corpus_table, stage_step

_SCHEDULE = {"label": pa.string(), "block": pa.int64(), "slot": pa.int64(),
             "release": pa.int64(), "deadline": pa.int64()}


def _interleave(blocks: Mapping[str, int], weights: Mapping[str, Fraction],
                start: int) -> Iterator[tuple[str, int, int, int, int]]:
    """Rows (source, block, slot, release, deadline) in slot order, from slot ``start``."""
    whole = lcm(*(w.denominator for w in weights.values()))
    share = {s: int(weights[s] * whole) for s in blocks}
    # Sources in the order in which they run out, if each advances by its share per round.
    ending = sorted(blocks, key=lambda s: (Fraction(blocks[s], share[s]), s))
    ends = [blocks[s] / share[s] for s in ending]
    used = [0, *accumulate(blocks[s] for s in ending)]
    active = [*accumulate((-share[s] for s in ending), initial=sum(share.values()))]

    def slots_until(s: str, j: int) -> tuple[int, int]:
        """The slots all sources fill until ``s`` has had ``j`` blocks, rounded down and up."""
        k = bisect_right(ends, j / share[s])
        while k and blocks[ending[k - 1]] * share[s] > j * share[ending[k - 1]]:
            k -= 1
        while k < len(ends) and blocks[ending[k]] * share[s] <= j * share[ending[k]]:
            k += 1
        full, part = divmod(used[k] * share[s] + j * active[k], share[s])
        return start + full, start + full + (part > 0)

    waiting, ready = [(start, s, 0) for s in sorted(blocks)], []
    for slot in range(start, start + used[-1]):
        while waiting and waiting[0][0] <= slot:
            release, s, j = heapq.heappop(waiting)
            following, deadline = slots_until(s, j + 1)
            heapq.heappush(ready, (deadline, s, j, release, following))
        deadline, s, j, release, following = heapq.heappop(ready)
        yield s, j, slot, release, deadline
        if j + 1 < blocks[s]:
            heapq.heappush(waiting, (following, s, j + 1))


def schedule_blocks(blocks: Mapping[str, int], weights: Mapping[str, float] | None = None,
                    ) -> Iterable[tuple[str, int, int, int, int]]:
    """Rows (source, block, slot, release, deadline) for all blocks of all sources.

    Without ``weights`` all sources count equally. Sources with no positive weight
    follow, in equal shares, once all weighted ones are used up.
    """
    # A float stands for the decimal number it is written as: 0.3 is three tenths.
    exact = {s: Fraction(str(weights.get(s, 0))) if weights is not None else Fraction(1) for s in blocks}
    first = {s: n for s, n in blocks.items() if exact[s] > 0}
    rest = {s: n for s, n in blocks.items() if exact[s] <= 0}
    return chain(_interleave(first, {s: exact[s] for s in first}, 0),
                 _interleave(rest, dict.fromkeys(rest, Fraction(1)), sum(first.values())))


def _schedule(sizes: DataFrame, weights: Mapping[str, float] | None, block_docs: int) -> DataFrame:
    """The schedule as a table, from each source's ``label`` and number ``n`` of documents."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {s: -(-n // block_docs) for batch in batches
                  for s, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())}
        rows = iter(schedule_blocks(blocks, weights))
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*part), _SCHEDULE.values())], list(_SCHEDULE))

    return stage_step(sizes.select("label", "n").repartition(1).mapInArrow(
        lay_out, "label string, block long, slot long, release long, deadline long"), "mixture-schedule")


def _number_in_group(df: DataFrame, buckets: int) -> DataFrame:
    """Number each ``label``'s rows from 0 in the order of ``spread``.

    The hash's range is cut into buckets; a label's counts per bucket give
    each bucket's first number, and rows are ranked inside their bucket, so
    a source with a third of all rows is still numbered by many tasks.
    """
    width = max(1, (buckets - 1).bit_length())
    tagged = df.withColumn("bucket", F.shiftrightunsigned("spread", 64 - width).cast("int"))
    before = Window.partitionBy("label").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (tagged.groupBy("label", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("label", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    rank = F.row_number().over(Window.partitionBy("label", "bucket").orderBy("spread")) - 1
    return (tagged.withColumn("rank", rank).join(firsts, ["label", "bucket"])
            .withColumn("number", F.col("rank") + F.col("first")))


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id",
                weights: Mapping[str, float] | None = None, block_docs: int = 16,
                seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with a struct ``mixture`` that gives its place.

    Its fields are ``source``, ``block``, ``slot``, ``seat`` (place within
    the block), ``release`` and ``deadline``; sorting by slot and seat yields
    the mixture. Within a source, rows are shuffled by a seeded hash.
    ``weights`` maps sources to target shares; without it all count equally.
    A NULL source is a source of its own, named ``(none)``.
    """
    spark = docs.sparkSession
    mixture = free_name(docs, "mixture")
    named = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.coalesce(docs[source].cast("string"), F.lit("(none)")).alias("label"),
        F.xxhash64(F.lit(seed), docs[key], docs[source]).alias("spread"))
    sizes = named.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    numbered = _number_in_group(named, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = (numbered.withColumn("block", F.floor(F.col("number") / block_docs))
              .join(_schedule(sizes, weights, block_docs), ["label", "block"]))
    return placed.select("row.*", F.struct(
        F.col("label").alias("source"), "block", "slot",
        (F.col("number") - F.col("block") * block_docs).alias("seat"),
        "release", "deadline").alias(mixture))


def sort_by_place(mixed: DataFrame, place: str) -> DataFrame:
    """Rows sorted by the struct ``place`` that ``mix_sources`` added.

    Written out, the files follow one another in mixture order by name. A later
    scan may take them in another order; the column then restores it.
    """
    order = [F.col(f"`{place}`.slot"), F.col(f"`{place}`.seat")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def in_mixture_order(docs: DataFrame, **options) -> DataFrame:
    """All rows of ``docs`` with their own columns, sorted into the mixture."""
    mixed = mix_sources(docs, **options)
    return sort_by_place(mixed, mixed.columns[-1]).drop(mixed.columns[-1])


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document when all sources get equal shares."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "mixture.*")
