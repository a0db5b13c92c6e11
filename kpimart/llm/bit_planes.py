"""Token ids on disk as compressed planes, with an index of the chunks.

Neighbouring ids share their high bytes far more often than their low ones, so
each chunk of ids is transposed into byte planes (or bit planes) and every
plane is compressed by itself. A file is Parquet with one row per chunk: its
shard, its place in the shard, the planes, and which documents it holds. Spark
writes and reads it on any storage, and a rerun task replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpimart.llm.tokens import encoder

CHUNK_IDS = 65_536
FORMAT = (
    "shard int, chunk long, n_ids int, unit string, planes array<binary>, "
    "docs array<struct<doc_id:long,doc_start:long,n_tokens:long,start:long,at:int,length:int>>"
)
_DOCS = pa.list_(pa.struct([("doc_id", pa.int64()), ("doc_start", pa.int64()), ("n_tokens", pa.int64()),
                            ("start", pa.int64()), ("at", pa.int32()), ("length", pa.int32())]))
_CHUNKS = pa.schema([("shard", pa.int32()), ("chunk", pa.int64()), ("n_ids", pa.int32()), ("unit", pa.string()),
                     ("planes", pa.list_(pa.binary())), ("docs", _DOCS)])
PIECES = "shard int, doc_id long, doc_start long, n_tokens long, start long, ids binary"
_PIECES = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("doc_start", pa.int64()),
                     ("n_tokens", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def to_planes(ids: np.ndarray, unit: str = "byte") -> list[bytes]:
    """The compressed planes of unsigned 32-bit ids: 4 of bytes or 32 of bits, lowest first."""
    pressed = zstandard.ZstdCompressor(level=3)
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if unit == "bit":
        planes = np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1)
    else:
        planes = np.ascontiguousarray(octets.T)
    return [pressed.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int, unit: str = "byte") -> np.ndarray:
    """The ids that `to_planes` was given."""
    opened = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(opened.decompress(p), np.uint8) for p in planes]) if n_ids else np.empty((4, 0), np.uint8)
    if unit == "bit" and n_ids:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def write_token_planes(
    docs: DataFrame, path: str, tokenizer: str, *, end_id: int = 0, unit: str = "byte", chunk_ids: int = CHUNK_IDS,
) -> None:
    """Encode whole texts, each ended by `end_id`, and write them at `path` in ascending doc_id order.

    docs: columns doc_id and text; others are ignored. Null ids come first and
    equal ids are ordered by text. Null and empty texts hold only the end id.
    An empty table gives an empty file. A shard is one range of doc_id; a
    document never crosses shards but may span chunks.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard = encoder(tokenizer), TaskContext.get().partitionId()
        held, members, size, chunk, doc_start = [], [], 0, 0, 0

        def record() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"shard": shard, "chunk": chunk, "n_ids": len(ids), "unit": unit, "planes": to_planes(ids, unit), "docs": members}
            return pa.RecordBatch.from_pylist([row], schema=_CHUNKS)

        for doc_id, ids in coder.encode_documents(batches, end_id):
            begin = 0
            while begin < len(ids):
                part = ids[begin:begin + chunk_ids - size]
                held.append(part)
                members.append({"doc_id": doc_id, "doc_start": doc_start, "n_tokens": len(ids),
                                "start": begin, "at": size, "length": len(part)})
                begin, size = begin + len(part), size + len(part)
                if size == chunk_ids:
                    yield record()
                    held, members, size, chunk = [], [], 0, chunk + 1
            doc_start += len(ids)
        if size:
            yield record()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, FORMAT).write.option("compression", "uncompressed").parquet(path)


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a written file: doc_id, start (ids of all documents before it), n_tokens, ids.

    The ids are little-endian unsigned 32-bit integers. Chunks are decoded
    where they are read; only documents that span chunks are shuffled.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["n_ids"], row["unit"])
                yield pa.RecordBatch.from_pylist(
                    [{"shard": row["shard"], **d, "ids": ids[d["at"]:d["at"] + d["length"]].tobytes()} for d in row["docs"]],
                    schema=_PIECES)

    chunks = spark.read.schema(FORMAT).parquet(path)
    pieces = chunks.mapInArrow(read, PIECES)
    key = ["shard", "doc_id", "doc_start", "n_tokens"]
    whole = pieces.where(F.length("ids") == 4 * F.col("n_tokens")).select(*key, "ids")
    spanning = (
        pieces.where(F.length("ids") < 4 * F.col("n_tokens"))
        .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("parts"))
        .select(*key, F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
    )
    # One row per shard, so this window stays small however many documents there are.
    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids_n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", F.coalesce(F.sum("ids_n").over(earlier), F.lit(0)).alias("shard_start"))
    return whole.unionByName(spanning).join(begins, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("doc_start")).alias("start"), "n_tokens", "ids")
