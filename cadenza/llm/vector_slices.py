"""Exact top-k inner products over a bit-sliced index.

Vectors are quantised to whole numbers and stored column-wise: for each
component and each binary digit one bitmap over the rows of a block. A
query's scores for all rows of a block are then added up with bitmap
arithmetic (carry-save adders on whole bitmaps), and the best rows are read off from
the most significant digit of the sums downward. Rows that tie at the
boundary have equal scores, so the smallest ids among them are exact.

Queries are taken in batches of bounded size; each batch is broadcast and
meets every block of the index. A row is no candidate for queries with its own id.
Vectors that are NULL or hold NULL, NaN or infinite components take no
part, and only vectors of the same length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.inputs import read_corpus_table, stage_step
from cadenza.session import new_run_dir

BLOCK_ROWS = 1 << 13
QUERY_BATCH = 4096


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Rows that take part, as ``id`` and whole-number ``parts``."""
    v = F.transform(vectors[vector], lambda x: x.cast("double"))
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(vectors[key].isNotNull() & F.coalesce(fine, F.lit(False)))
            .select(vectors[key].cast("long").alias("id"),
                    F.transform(v, lambda x: F.floor(x * scale).cast("long")).alias("parts")))


def slice_block(ids: np.ndarray, parts: np.ndarray) -> tuple[bytes, int, list[int], bytes]:
    """Index rows sorted by id: ids, digits per component, each component's least value, bitmaps."""
    least = parts.min(0)
    digits = max(1, int((parts - least).max()).bit_length())
    bits = (parts - least)[:, :, None] >> np.arange(digits) & 1
    rows = -(-len(ids) // 64) * 64
    padded = np.zeros((parts.shape[1], digits, rows), bool)
    padded[:, :, :len(ids)] = bits.transpose(1, 2, 0)
    return ids.tobytes(), digits, least.tolist(), np.packbits(padded, axis=2, bitorder="little").tobytes()


def add_bitmaps(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum numbers given as bitmaps per binary digit; returns one bitmap per digit of the sums."""
    out, digit = [], 0
    while digit <= max(columns, default=-1):
        stack = columns.pop(digit, [])
        held = np.concatenate(stack) if stack else np.zeros((0, 0), np.uint64)
        while len(held) > 1:
            n = len(held) // 3
            if n:
                a, b, c = held[:n], held[n:2 * n], held[2 * n:3 * n]
                odd = a ^ b
                carry = a & b | c & odd
                held = np.concatenate((odd ^ c, held[3 * n:]))
            else:
                carry = held[:1] & held[1:]
                held = held[:1] ^ held[1:]
            columns.setdefault(digit + 1, []).append(carry)
        out.append(held[0] if len(held) else None)
        digit += 1
    return out


def best_rows(sums: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest sums, ties to the first rows; digits are read from the top."""
    sure, open_ = np.zeros_like(allowed), allowed
    need = k
    for bitmap in reversed(sums):
        if bitmap is None:
            continue
        high = open_ & bitmap
        n = int(np.bitwise_count(high).sum())
        if n > need:
            open_ = high
        else:
            sure, open_, need = sure | high, open_ & ~bitmap, need - n
            if not need:
                break
    places = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
    tied = np.flatnonzero(np.unpackbits(open_.view(np.uint8), bitorder="little"))[:need]
    return np.concatenate((places, tied))


def score_block(query_id: int, query: np.ndarray, ids: np.ndarray, least: np.ndarray,
                slices: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a query's best rows in one block."""
    digits, words = slices.shape[1:]
    columns: dict[int, list[np.ndarray]] = {}
    size = np.abs(query)
    # A negative weight counts the complement's digits instead, so that only additions remain.
    constant = int(query @ least) - int(size[query < 0].sum()) * ((1 << digits) - 1)
    signed = np.where((query < 0)[:, None, None], ~slices, slices)
    for shift in range(int(size.max(initial=0)).bit_length()):
        chosen = signed[(size >> shift & 1).astype(bool)]
        for digit in range(digits):
            if len(chosen):
                columns.setdefault(shift + digit, []).append(chosen[:, digit])
    sums = add_bitmaps(columns)
    allowed = np.packbits(np.pad(ids != query_id, (0, words * 64 - len(ids))), bitorder="little")
    rows = best_rows(sums, allowed.view(np.uint64), k)
    scores = np.full(len(rows), constant, np.int64)
    for digit, bitmap in enumerate(sums):
        if bitmap is not None:
            bit = bitmap[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
            scores += bit.astype(np.int64) << digit
    return ids[rows], scores


def build_index(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Slice the quantised rows of each partition into blocks of at most ``block_rows``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            widths = np.diff(batch.column(1).offsets.to_numpy())
            starts = batch.column(1).offsets.to_numpy()[:-1] - batch.column(1).offsets[0].as_py()
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                mine = np.flatnonzero(widths == width)
                held.setdefault(width, []).append(
                    (ids[mine], flat[starts[mine][:, None] + np.arange(width)]))
                if sum(len(i) for i, _ in held[width]) >= block_rows:
                    yield from packed(width, held.pop(width))
        for width, chunks in held.items():
            yield from packed(width, chunks)

    def packed(width: int, chunks: list) -> Iterator[pa.RecordBatch]:
        ids, parts = (np.concatenate(x) for x in zip(*chunks))
        order = np.argsort(ids, kind="stable")
        for start in range(0, len(ids), block_rows):
            mine = order[start:start + block_rows]
            if width:
                row = (width, *slice_block(ids[mine], parts[mine]))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("width", "ids", "digits", "least", "slices"), row))], _INDEX)

    return rows.mapInArrow(blocks, "width int, ids binary, digits int, least array<long>, slices binary")


_INDEX = pa.schema({"width": pa.int32(), "ids": pa.binary(), "digits": pa.int32(),
                    "least": pa.list_(pa.int64()), "slices": pa.binary()})


def top_products(queries: DataFrame, vectors: DataFrame, key: str, vector: str, k: int = 5,
                 scale: int = 256, query_batch: int = QUERY_BATCH) -> DataFrame:
    """Each query's ``k`` highest inner products with ``vectors``, as
    (``query_id``, ``rank``, ``key``, ``score``); ties go to the smaller id."""
    spark = vectors.sparkSession
    index = stage_step(build_index(quantised(vectors, key, vector, scale)), "vector-index")
    out = new_run_dir(spark, "vector-products")
    schema = "query_id long, id long, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    rows = quantised(queries, key, vector, scale).toLocalIterator()
    while batch := [(r["id"], np.array(r["parts"], np.int64)) for r in islice(rows, query_batch)]:
        shared = spark.sparkContext.broadcast(batch)
        index.mapInArrow(_scorer(shared, k), schema).write.mode("append").parquet(out)
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (spark.read.schema(schema).parquet(out).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score"))


def _scorer(shared, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {}
        for batch in batches:
            for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                ids = np.frombuffer(block["ids"], np.int64)
                slices = np.frombuffer(block["slices"], np.uint64).reshape(
                    block["width"], block["digits"], -1)
                for place, (query_id, query) in enumerate(shared.value):
                    if len(query) == block["width"]:
                        found = score_block(query_id, query, ids, np.array(block["least"]), slices, k)
                        rows = best.get(place, []) + [(-s, i) for i, s in zip(*(x.tolist() for x in found))]
                        best[place] = sorted(rows)[:k]
        rows = [(shared.value[p][0], i, -s) for p, found in best.items() for s, i in found]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["query_id", "id", "score"])

    return score


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_corpus_table(spark, base_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return top_products(queries, vectors, "vec_id", "embedding")
