"""Token ids in length-delimited binary records with a separate offset index.

A record is framed as

    length   8 bytes   bytes of payload, little-endian
    check    4 bytes   masked CRC-32 of the length
    payload            1 byte: has a key; 8 bytes: the key; 1 byte: bytes per id; the ids
    check    4 bytes   masked CRC-32 of the payload
    newline  1 byte

so a reader can skip through a file, notice damage, and start at any
offset. Files follow one another in ascending key order. The index is a
Parquet table with one row per record: file, offset, length, key and
counts. Shuffled training reads take a permutation of its rows.

All reading and writing goes through Spark's own file sources, so the files can lie
in any store Spark reaches. A NULL text gives a record with the end id only.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.inputs import read_corpus_table, small_batches
from cadenza.llm.word_pieces import TextEncoder, byte_level_encoder
from cadenza.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<?qB")
_CHECK = struct.Struct("<I")

INDEX_SCHEMA = ("offset long, length long, doc_id long, n_tokens long, ids_before long, "
                "ids_crc32 long")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def pack_record(key: int | None, ids: np.ndarray) -> bytes:
    """One framed record without its newline; ids take two bytes each where all of them fit."""
    kind = "<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4"
    payload = _KEY.pack(key is not None, key or 0, int(kind[2])) + ids.astype(kind).tobytes()
    length = struct.pack("<Q", len(payload))
    return (length + _CHECK.pack(masked_crc(length)) + payload
            + _CHECK.pack(masked_crc(payload)))


def read_record(data: bytes, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """The key and ids of the record at ``offset``, and the offset behind it."""
    length, check = _HEAD.unpack_from(data, offset)
    start = offset + _HEAD.size
    payload = memoryview(data)[start:start + length]
    end = start + length + _CHECK.size + 1
    if (masked_crc(data[offset:offset + 8]) != check or len(data) < end
            or masked_crc(payload) != _CHECK.unpack_from(data, start + length)[0]):
        raise ValueError(f"damaged record at offset {offset}")
    has_key, key, width = _KEY.unpack_from(payload)
    return key if has_key else None, np.frombuffer(payload[_KEY.size:], f"<u{width}"), end


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> TextEncoder:
    """Encodes texts with a ``tokenizers`` definition; special tokens in a text are plain text.

    A worker process keeps it, so its next tasks find the pieces already worked out.
    """
    return TextEncoder(byte_level_encoder(Tokenizer.from_str(tokenizer_json)))


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id",
                        text: str = "text", end_id: int = END_ID) -> str:
    """Encode every text, append ``end_id`` and write the records in ascending key order."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for part in small_batches(batches):
            ids = encoder([t or "" for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(
                [pack_record(k, np.frombuffer(x + end, "<u4"))
                 for k, x in zip(part.column(0).to_pylist(), ids)], pa.binary())], ["frame"])

    # The text's hash spreads a key that many rows share and orders its rows.
    order = [F.col("key"), F.col("tie")]
    rows = (docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"),
                        F.xxhash64(docs[text]).alias("tie"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text"))
    rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.text(folder)
    return folder


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record files, check every frame and list the records."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                data, at, before, rows = content.as_py(), 0, 0, []
                while at < len(data):
                    key, ids, end = read_record(data, at)
                    rows.append((at, end - at, key, len(ids), before,
                                 zlib.crc32(ids.astype("<u4").tobytes())))
                    at, before = end, before + len(ids)
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(rows), pa.string()),
                     *(pa.array(c, pa.int64()) for c in columns)],
                    ["file", *(f.split()[0] for f in INDEX_SCHEMA.split(", "))])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .select("path", "content"))
    return files.mapInArrow(entries, f"file string, {INDEX_SCHEMA}")


def record_positions(index: DataFrame) -> DataFrame:
    """The index with ``start``: how many ids all records before it hold, over all files."""
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file; files grow with the cluster's partition size, not with the rows.
    firsts = (index.groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    return (index.withColumn("part", part).join(firsts, "part")
            .withColumn("start", F.col("first") + F.col("ids_before")).drop("part", "first"))


def document_token_records(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Write all documents as token records, with their index, and report what the files hold."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    out = new_run_dir(spark, "token-records", out_dir)
    write_token_records(read_corpus_table(spark, base_dir, "documents"), f"{out}/records", path)
    index_records(spark, f"{out}/records").write.parquet(f"{out}/index")
    index = spark.read.schema(f"file string, {INDEX_SCHEMA}").parquet(f"{out}/index")
    return record_positions(index).select("doc_id", "start", "n_tokens", "ids_crc32")
