"""Stretches of a text that repeat the same words over and over.

A run is a stretch whose words come back every `period` words and that cannot
be made longer. Every run begins a Lyndon word at some place, so the longest
Lyndon words are the candidates; each is extended to both sides as far as the
text agrees with itself. How far that is follows in constant time from suffix
trees of the text and of its reversal: it is the depth at which two suffixes
part, a minimum over the tree's Euler tour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])
#: A run repeats its period at least this often and has at least this many words.
TIMES, LEAST = 4, 6
#: Any stretch of this many words inside a run occurs twice or more.
_WINDOW = 5


def suffix_tree(text: list[int]) -> tuple[list[int], list[int], dict[int, int], int]:
    """Ukkonen's tree of a text whose last symbol, 0, occurs only there.

    Returns where each node's edge begins and ends in the text, and the children
    by node * symbols + first symbol. Node 0 is the root; an edge that ends at the
    text's end leads to a leaf.
    """
    size, symbols = len(text), max(text) + 1
    begin, end, link = [0], [0], [0]
    child: dict[int, int] = {}
    node = edge = depth = waiting = 0  # where the next suffix is to be added
    for i, symbol in enumerate(text):
        waiting += 1
        made = 0  # inner node that still lacks its suffix link
        while waiting:
            if not depth:
                edge = i
            key = node * symbols + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(begin)
                begin.append(i), end.append(size), link.append(0)
                if made:
                    link[made], made = node, 0
            else:
                length = min(end[below], i + 1) - begin[below]
                if depth >= length:
                    node, edge, depth = below, edge + length, depth - length
                    continue
                at = begin[below] + depth
                if text[at] == symbol:
                    if made:
                        link[made] = node
                    depth += 1
                    break
                fork = child[key] = len(begin)
                begin.append(begin[below]), end.append(at), link.append(0)
                begin[below] = at
                child[fork * symbols + text[at]] = below
                child[fork * symbols + symbol] = fork + 1
                begin.append(i), end.append(size), link.append(0)
                if made:
                    link[made] = fork
                made = fork
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = i - waiting + 1
    return begin, end, child, symbols


class Extensions:
    """How far a text agrees with itself from two positions on, in constant time."""

    def __init__(self, text: list[int]):
        text = [*text, 0]
        begin, end, child, symbols = suffix_tree(text)
        # Children in the order of their first symbols, so that leaves come in the order of their suffixes.
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(-keys)
        parents = keys[order] // symbols
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        first = np.searchsorted(-parents, -np.arange(len(begin)), "left").tolist()
        last = np.searchsorted(-parents, -np.arange(len(begin)), "right").tolist()
        depth, above = [0] * len(begin), [0] * len(begin)
        suffixes, parting, low, size = [], [], 0, len(text)
        stack, climbs = [0], False
        while stack:
            node = stack.pop()
            if climbs:
                low, climbs = depth[above[node]], False
            if first[node] == last[node]:
                suffixes.append(size - depth[node])
                parting.append(low)
                climbs = True
            for lower in below[first[node]:last[node]]:
                above[lower], depth[lower] = node, depth[node] + end[lower] - begin[lower]
                stack.append(lower)
        self.rank = np.empty(size, np.int64)
        self.rank[suffixes] = np.arange(size)
        # Least depths of the tour between neighbouring leaves, over 1, 2, 4, ... of them.
        self._least = [np.array(parting, np.int32)]
        for k in range(size.bit_length() - 1):
            row = self._least[-1]
            self._least.append(np.minimum(row[:-(1 << k)], row[1 << k:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols from the different positions a and b on."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        step = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(step):
            here = step == k
            row = self._least[k]
            out[here] = np.minimum(row[low[here]], row[high[here] - (1 << int(k))])
        return out


def _next_beyond(ranks: list[int]) -> list[int]:
    """For each position the next one with a lower rank, or the end."""
    after, open_ = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            after[open_.pop()] = i
        open_.append(i)
    return after


def runs(symbols: list[int]) -> np.ndarray:
    """All runs of exponent 2 or more as rows (start, length, period), ordered. Symbols are above 0."""
    size = len(symbols)
    ahead = Extensions(symbols)
    ranks = ahead.rank[:size]
    # The longest Lyndon word at each place, by the order of the symbols and by the reverse order.
    begins = np.tile(np.arange(size), 2)
    ends = np.array([*_next_beyond(ranks.tolist()), *_next_beyond((-ranks).tolist())], np.int64)
    begins, ends = begins[ends < size], ends[ends < size]
    right = ahead.common(begins, ends)
    del ahead
    left = Extensions(symbols[::-1]).common(size - begins, size - ends)
    periods = ends - begins
    found = np.stack([begins - left, left + periods + right, periods], axis=1)
    return np.unique(found[left + right >= periods], axis=0)


def _stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Where runs can lie: maximal stretches covered by windows that the text holds twice or more.

    Windows are compared by hash; equal hashes of different windows only make a stretch longer.
    """
    if len(words) < LEAST:
        return []
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = np.zeros(len(words) - _WINDOW + 1, np.uint64)
    for k in range(_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + len(windows)]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return []
    change = np.zeros(len(words) + 2, np.int64)
    again = np.union1d(order[1:][same], order[:-1][same])
    np.add.at(change, again + 1, 1)
    np.add.at(change, again + 1 + _WINDOW, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= LEAST]


def text_runs(words: list[bytes]) -> np.ndarray:
    """The runs of at least TIMES periods and LEAST words, as rows (start, length, period)."""
    found = [np.empty((0, 3), np.int64)]
    for begin, end in _stretches(words):
        numbers: dict[bytes, int] = {}
        part = runs([numbers.setdefault(w, len(numbers) + 1) for w in words[begin:end]])
        found.append(part[part[:, 1] >= np.maximum(LEAST, TIMES * part[:, 2])] + (begin, 0, 0))
    return np.concatenate(found)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every document.

    docs: columns doc_id and text; others are ignored. Words are runs of
    anything but a space and the control characters from tab to carriage return.
    `runs` is ordered by start, then period. `collapsed` is the text with only
    the first period of each run, its words joined by single spaces.

    Null and empty texts have no words and an empty `collapsed`. Equal rows give
    equal results; an empty table gives no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, found, texts = [], [], []
                for text in part.column(1).to_pylist():
                    words = (text or "").encode().split()
                    rows = text_runs(words)
                    sizes.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), r)) for r in rows.tolist()])
                    if len(rows):
                        keep = np.ones(len(words), bool)
                        for start, length, period in rows.tolist():
                            keep[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(_RUN)), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, RUNS)
