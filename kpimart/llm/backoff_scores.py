"""Language-model scores by stupid backoff over corpus-wide count tables.

A word after another scores count(pair) / count(first word); a pair that no
other document holds backs off to `ALPHA` times the word's share of all words.
The counts cover every document, and each document is scored without its own
share of them, so no text vouches for itself.

Documents are taken a block at a time. A block asks for each of its distinct
n-grams once, however many documents hold it, so a phrase that is everywhere
costs one entry per block. The n-grams are divided by hash into buckets that
are summed apart, and the sums are joined back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpimart.llm.shingles import mix, word_hashes
from kpimart.sources.workspace import stored

ALPHA = 0.4
#: A block is closed once it has this many words; only a longer document makes a longer block.
BLOCK_WORDS = 1 << 20
#: Words of the corpus per bucket of n-grams, which bounds what a task holds.
BUCKET_WORDS = 1 << 21
#: Bits that tell the n-grams of one bucket apart; with a bucket's bounded size, two clash once in 10^7 n-grams.
_GRAM_BITS = np.uint64((1 << 48) - 1)
_START = np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_AS_FIRST, _AS_WORD = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
BLOCKS = "doc_ids binary, lengths binary, vocabulary binary, words binary, words_n long"
GRAMS = "block long, bucket long, grams binary, times binary"
SUMS = "block long, bucket long, sums binary"
SCORES = "doc_id long, words_n long, total double"


def _row(schema: str, *values: object) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64()}
    named = [column.split() for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], types[kind]) for v, (_, kind) in zip(values, named)], [name for name, _ in named])


def packed(values: np.ndarray) -> bytes:
    """Compressed byte planes: small numbers and sorted differences share their high bytes."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).reshape(-1)


def word_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of documents as numbers into the block's own vocabulary, whose number 0 is the start mark."""

    def closed(doc_ids: list[int], hashes: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, words, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        often = np.argsort(-times, kind="stable")  # small numbers for frequent words
        number = np.empty(len(often), np.int32)
        number[often] = np.arange(1, len(often) + 1)
        return _row(BLOCKS, packed(np.array(doc_ids, np.int64)), packed(np.array([len(h) for h in hashes], np.int64)),
                    packed(np.concatenate([[_START], vocabulary[often]])), packed(number[words]), len(words))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, hashes, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                hashes.append(word_hashes(text.as_py()))
                size += len(hashes[-1])
                if size >= BLOCK_WORDS:
                    yield closed(doc_ids, hashes)
                    doc_ids, hashes, size = [], [], 0
        if doc_ids:
            yield closed(doc_ids, hashes)

    return texts.mapInArrow(build, BLOCKS)


class Block:
    """The word pairs of a block, and all its n-grams in the order of their buckets."""

    def __init__(self, row: dict[str, bytes], buckets: int):
        self.doc_ids, self.lengths = unpacked(row["doc_ids"], np.int64), unpacked(row["lengths"], np.int64)
        vocabulary = unpacked(row["vocabulary"], np.uint64)
        self.word = unpacked(row["words"], np.int32).astype(np.int64)
        self.size = len(vocabulary)
        self.first = np.concatenate([[0], self.word[:-1]])[:len(self.word)]
        begins = np.cumsum(self.lengths) - self.lengths
        self.first[begins[self.lengths > 0]] = 0
        pairs, self.pair, times = np.unique(self.first * self.size + self.word, return_inverse=True, return_counts=True)
        first, word = np.divmod(pairs, self.size)
        grams = np.concatenate([
            mix(mix(vocabulary[first] * _BASE) ^ vocabulary[word]), mix(vocabulary ^ _AS_FIRST), mix(vocabulary ^ _AS_WORD)])
        times = np.concatenate([times, np.bincount(self.first, minlength=self.size), np.bincount(self.word, minlength=self.size)])
        grams, bucket = np.divmod(grams, np.uint64(buckets))
        grams &= _GRAM_BITS
        self.order = np.lexsort((grams, bucket))
        self.grams, self.times, self.bucket = grams[self.order], times[self.order], bucket[self.order].astype(np.int64)

    def scores(self, sums: np.ndarray, total: int, alpha: float) -> np.ndarray:
        """The sum of the logarithms of each document's word scores; `sums` follow the order of the n-grams."""
        counts = np.empty(len(sums), np.int64)
        counts[self.order] = sums
        pairs_n = len(counts) - 2 * self.size
        document = np.repeat(np.arange(len(self.lengths)), self.lengths)

        def elsewhere(gram: np.ndarray, known: np.ndarray) -> np.ndarray:
            """For each word of the block, how often other documents hold its n-gram."""
            _, place, own = np.unique(document * len(known) + gram, return_inverse=True, return_counts=True)
            return known[gram] - own[place]

        pair = elsewhere(self.pair, counts[:pairs_n])
        first = elsewhere(self.first, counts[pairs_n:pairs_n + self.size])
        word = elsewhere(self.word, counts[pairs_n + self.size:])
        share = np.where(pair > 0, pair / np.maximum(first, 1), alpha * np.maximum(word, 1) / max(total, 1))
        return np.bincount(document, np.log(share), len(self.lengths)).astype(float)  # whole numbers if there are no words


def asked_grams(blocks: DataFrame, buckets: int) -> DataFrame:
    """The distinct n-grams of each block with their counts there, one row per bucket."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, buckets)
                used, begins = np.unique(block.bucket, return_index=True)
                for bucket, begin, end in zip(used.tolist(), begins, [*begins[1:], len(block.grams)]):
                    yield _row(GRAMS, row["block"], bucket, packed(np.diff(block.grams[begin:end], prepend=np.uint64(0))), packed(block.times[begin:end].astype(np.int32)))

    return blocks.mapInArrow(ask, GRAMS)


def corpus_sums(grams: DataFrame) -> DataFrame:
    """For each row of `grams`, how often the corpus holds each of its n-grams."""

    def add(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(g, np.uint64), dtype=np.uint64) for g in rows["grams"].to_pylist()]
        times = np.concatenate([unpacked(t, np.int32) for t in rows["times"].to_pylist()])
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(place, times).astype(np.int64)[place]
        parts = np.split(sums, np.cumsum([len(a) for a in asked])[:-1])
        return pa.table([rows["block"], rows["bucket"], pa.array([packed(p) for p in parts], pa.binary())], ["block", "bucket", "sums"])

    return grams.groupBy("bucket").applyInArrow(add, SUMS)


def backoff_scores(docs: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """(doc_id, words_n, score) per document: the mean natural logarithm of its words' scores.

    docs: columns doc_id and text; others are ignored. A word that only this
    document holds counts as seen once. Null and empty texts have no words and
    a null score, as have documents with a null doc_id, which share one row;
    rows that share a doc_id are scored apart and averaged over their words. An
    empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Written once, so that a block keeps its number when a task is repeated.
    blocks = stored(word_blocks(texts.where("doc_id is not null")).withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    total = blocks.agg(F.coalesce(F.sum("words_n"), F.lit(0))).first()[0]
    buckets = total // BUCKET_WORDS + 1
    sums = corpus_sums(asked_grams(blocks, buckets))

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        asked = Block(block.to_pylist()[0], buckets)
        answers = np.concatenate([unpacked(s, np.int64) for s in sums.sort_by("bucket")["sums"].to_pylist()])
        scores = asked.scores(answers, total, alpha)
        return pa.table([asked.doc_ids, asked.lengths, scores], ["doc_id", "words_n", "total"])

    scored = blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score, SCORES)
    unnamed = texts.where("doc_id is null").select("doc_id", F.lit(0).cast("long").alias("words_n"), F.lit(0.0).alias("total"))
    return scored.union(unnamed).groupBy("doc_id").agg(
        F.sum("words_n").alias("words_n"), F.sum("total").alias("total")
    ).select("doc_id", "words_n", F.when(F.col("words_n") > 0, F.col("total") / F.col("words_n")).alias("score"))
