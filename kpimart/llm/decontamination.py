"""Find benchmark items inside training texts, small edits included.

Each item is cut into patterns. A text region within `budget` edits of a
pattern of m characters shares at least m + 1 - q - budget * q character q-grams with
it, all on nearby diagonals (position in the text less position in the
pattern). Shared q-grams are counted in overlapping bands of diagonals, and
only the bands that reach the bound are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpimart.sources.workspace import stored

Q = 8
#: Longer items give overlapping patterns of this many characters, so that parts of them are found.
WINDOW = 80
STEP = 40
#: Items up to this length are also one pattern, with edits for the whole item: one changed
#: word can lie in all their windows. Longer items have two windows apart from each other.
PATTERN = 2 * WINDOW
EDIT_SHARE = 0.06
#: Shorter items are found only as exact copies between word boundaries.
SHORTEST = 40
#: Items of fewer words, such as a bare "yes", are found in any text and prove nothing.
FEWEST_WORDS = 3
#: Benchmark text handled in one pass over the documents, which bounds what is broadcast.
BLOCK_CHARS = 4_000_000
_BASE = 0x9E3779B97F4A7C15
_TABLE_BITS = 20
_BREAK = 0xFFFF  # not a character, so it can part documents
LEAKS = "doc_id long, item_id long, edits int, passage string"
_LEAKS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("passage", pa.string())])


def _kept() -> np.ndarray:
    table = np.array([chr(c).isalnum() for c in range(0x10000)])
    table[_BREAK] = True
    return table


_KEPT = _kept()


def plain(text: str) -> np.ndarray:
    """Character codes in lower case, with every run of spaces and signs as one space."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    kept = _KEPT[np.minimum(chars, 0xFFFF)]
    ends = kept.copy()  # also the first character after each kept one
    ends[1:] |= kept[:-1]
    return np.where(kept, chars, np.uint32(32))[ends]


def qgrams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q characters from each position on, by doubling the width."""
    hashes, factor, width = (chars + np.uint32(1)).astype(np.uint64), _BASE, 1
    while width < Q:
        if len(hashes) <= width:
            return hashes[:0]
        wider = hashes[:-width] * np.uint64(factor)
        wider += hashes[width:]
        hashes, factor, width = wider, factor * factor % 2**64, 2 * width
    return hashes


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


class Patterns:
    """The patterns of a block of benchmark items and the places of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.item, chars, exact = [], [], []
        for item_id, text in items:
            whole = plain(text)
            whole = whole[:-1] if len(whole) and whole[-1] == 32 else whole
            if len(whole) < SHORTEST:
                if np.count_nonzero(whole == 32) + 1 >= FEWEST_WORDS and len(whole) + 2 >= Q:
                    self.item.append(item_id)
                    chars.append(np.pad(whole, 1, constant_values=32))
                    exact.append(True)
                continue
            last = max(0, len(whole) - WINDOW)
            parts = [whole[begin:begin + WINDOW] for begin in sorted({*range(0, last, STEP), last})]
            if WINDOW < len(whole) <= PATTERN:
                parts.append(whole)
            self.item += [item_id] * len(parts)
            chars += parts
            exact += [False] * len(parts)
        self.length = np.array([len(c) for c in chars], np.int64)
        self.exact = np.array(exact, np.int64)  # also the spaces on either side that are not of the item
        self.budget = np.floor(self.length * EDIT_SHARE).astype(np.int64) * (1 - self.exact)
        self.bound = self.length + 1 - Q - self.budget * Q
        self.chars = np.zeros((len(chars), PATTERN), np.uint32)
        for row, c in zip(self.chars, chars):
            row[:len(c)] = c
        grams = [qgrams(c) for c in chars]
        hashes = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else np.empty(0, np.int64)
        self.known = np.zeros(1 << _TABLE_BITS, np.int8)
        self.known[_cells(self.hashes)] = 1


def aligned_edits(text: np.ndarray, begins: np.ndarray, chars: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each pattern and a part of the text, and where that part ends.

    The part may start on any of the `width` diagonals from `begins` on, and the
    alignment stays within them. All pairs advance together, one pattern
    character at a time.
    """
    band = np.arange(width)
    cost = np.zeros((len(begins), width), np.int64)
    best, ends = np.full(len(begins), PATTERN), begins.copy()
    for i in range(int(lengths.max(initial=0))):
        at = np.clip(begins[:, None] + band + i, 0, len(text) - 1)
        match = cost + (text[at] != chars[:, i:i + 1])
        skip = np.full_like(cost, PATTERN)
        skip[:, :-1] = cost[:, 1:] + 1
        cost = np.minimum.accumulate(np.minimum(match, skip) - band, axis=1) + band
        done = np.flatnonzero(lengths == i + 1)
        column = cost[done].argmin(axis=1)
        best[done] = cost[done, column]
        ends[done] = begins[done] + column + i + 1
    return best, ends


def find_leaks(chars: np.ndarray, patterns: Patterns) -> Iterator[tuple[int, int, int, int]]:
    """(item_id, edits, begin, end) for every pattern found in the characters."""
    hashes = qgrams(chars)
    if not len(hashes) or not len(patterns.hashes):
        return
    shared = patterns.known[_cells(hashes)]
    # No pattern can reach its bound where too few q-grams of a stretch are known.
    reach = PATTERN + int(patterns.budget.max())
    sums = np.zeros(len(hashes) + reach + 1, np.int32)
    np.cumsum(shared, out=sums[1:len(hashes) + 1])
    sums[len(hashes) + 1:] = sums[len(hashes)]
    dense = np.flatnonzero(sums[reach:-1] - sums[:-reach - 1] >= patterns.bound.min())
    if not len(dense):
        return
    near = np.zeros(len(sums), np.int32)
    near[dense] += 1
    near[dense + reach] -= 1
    at = np.flatnonzero(shared & (np.cumsum(near)[:len(hashes)] > 0))
    low = np.searchsorted(patterns.hashes, hashes[at], "left")
    times = np.searchsorted(patterns.hashes, hashes[at], "right") - low
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
    owner, diagonal = patterns.owner[entry], np.repeat(at, times) - patterns.place[entry] + PATTERN
    # Bands start every `slide` diagonals and are that much plus the budget wide, so any
    # alignment lies wholly in one of them; a q-gram counts in each band that holds it.
    slide, spare = 16, int(patterns.budget.max())
    band = diagonal // slide
    early = (diagonal % slide < spare) & (band > 0)
    key = np.concatenate([owner, owner[early]]) * (len(chars) + 2 * PATTERN) + np.concatenate([band, band[early] - 1])
    key, count = np.unique(key, return_counts=True)
    owner, band = np.divmod(key, len(chars) + 2 * PATTERN)
    full = count >= patterns.bound[owner]
    owner, begins = owner[full], band[full] * slide - PATTERN - spare
    edits, ends = aligned_edits(chars, begins, patterns.chars[owner], patterns.length[owner], slide + 3 * spare)
    for k in np.flatnonzero(edits <= patterns.budget[owner]):
        begin, spaces = max(0, int(ends[k] - patterns.length[owner[k]])), int(patterns.exact[owner[k]])
        yield patterns.item[owner[k]], int(edits[k]), begin + spaces, int(ends[k]) - spaces


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits, passage.

    docs: columns doc_id and text. benchmark: columns item_id and text. Others
    are ignored. `edits` is the least over the item's patterns and `passage` the
    place where it was found, in lower case without signs. The whole benchmark is compared with
    all documents, a bounded block of items at a time.

    Null and empty texts hold nothing; items under SHORTEST characters are found
    only without edits, and those of fewer than FEWEST_WORDS words or of single
    letters (under Q - 2 characters) are not looked for; null ids come back as null; rows that share a doc_id are
    reported together. Empty tables give no rows.
    """
    spark, found = docs.sparkSession, []
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(shared) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, written = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
                begin = 0
                while begin < len(ids):  # about a million characters at a time
                    end, size = begin, 0
                    while end < len(ids) and (size < 1_000_000 or end == begin):
                        size += len(written[end])
                        end += 1
                    # Every text begins and ends with a space, which is a word boundary.
                    chars = plain("".join(f"{chr(_BREAK)} {t.replace(chr(_BREAK), ' ')} " for t in written[begin:end]))
                    breaks = np.flatnonzero(chars == _BREAK)
                    rows = [(ids[begin + int(np.searchsorted(breaks, max(1, (a + b) // 2))) - 1], item, edits, chars[a:b].tobytes().decode("utf-32-le", "replace"))
                            for item, edits, a, b in find_leaks(chars, shared.value)]
                    begin = end
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _LEAKS.types)], schema=_LEAKS)

        return texts.mapInArrow(scan, LEAKS)

    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(Patterns(block))
        found.append(stored(search(shared), "leaks"))
        shared.destroy()  # only one block at a time takes memory
    if not found:
        return spark.createDataFrame([], LEAKS)
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits"), F.min_by("passage", F.struct("edits", "passage")).alias("passage"))
