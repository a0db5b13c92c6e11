"""Pack token streams into fixed windows, cutting where it hurts least.

Documents keep their order. Their ids form one stream, and dynamic programming
chooses the window ends among document ends (free), sentence ends (a small
penalty) and, where neither is near, points inside a sentence (a larger one),
minimising padding plus penalties. As a window may only reach `length` ids
back, the best start of each window is a sliding minimum, which a monotone
queue yields in constant time per candidate.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpimart.llm.tokens import encoder

SENTENCE_PENALTY = 16
INSIDE_PENALTY = 256
# Points inside a sentence are candidates where no better one is this near.
INSIDE_STEP = 256

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECES = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
                    + [("ids", pa.binary())])


def window_ends(ends: np.ndarray, penalties: np.ndarray, length: int, last: bool) -> list[int]:
    """Window ends chosen from the candidate positions `ends` (ascending, above 0, gaps up to `length`).

    With `last`, the windows reach the final position. Otherwise more ids will
    follow: the windows stop at the cheapest candidate within a window of it.
    """
    at, pen = [0, *ends.tolist()], [0, *penalties.tolist()]
    cost, before = [0] * len(at), [0] * len(at)
    queue = deque([0])  # candidate starts by rising cost + position
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        i = before[j] = queue[0]
        cost[j] = cost[i] + length - (at[j] - at[i]) + pen[j]
        key = cost[j] + at[j]
        while queue and cost[queue[-1]] + at[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    j = len(at) - 1
    if not last:
        near = range(int(np.searchsorted(ends, at[-1] - length, "right")) + 1, len(at))
        j = min(near, key=lambda k: (cost[k], -k))
    chosen = []
    while j:
        chosen.append(at[j])
        j = before[j]
    return chosen[::-1]


def _candidates(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sentences = np.flatnonzero(sentence_end[ids]) + 1
    inside = np.arange(INSIDE_STEP, len(ids), INSIDE_STEP)
    known = np.union1d(doc_ends, sentences)
    after = known[np.minimum(np.searchsorted(known, inside), len(known) - 1)]
    inside = inside[after - inside >= INSIDE_STEP]
    ends = np.union1d(known, inside)
    penalties = np.full(len(ends), INSIDE_PENALTY)
    penalties[np.searchsorted(ends, sentences)] = SENTENCE_PENALTY
    penalties[np.searchsorted(ends, doc_ends)] = 0
    return ends, penalties


def pack_stream(
    docs: Iterator[tuple[int | None, np.ndarray]], length: int, sentence_end: np.ndarray, horizon: int = 64,
) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, doc_tokens, sequence, offset, ids) of documents given as id arrays.

    Windows are settled `horizon` at a time, so memory is bounded by the
    horizon and one document.
    """
    held: list[list] = []  # [doc_id, ids not yet placed, ids placed, all ids]
    total, sequence = 0, 0

    def settle(last: bool) -> Iterator[tuple]:
        nonlocal held, total, sequence
        ids = np.concatenate([h[1] for h in held])
        ends, penalties = _candidates(ids, np.cumsum([len(h[1]) for h in held]), sentence_end)
        done, begin = 0, 0
        for end in window_ends(ends, penalties, length, last):
            window = begin
            while begin < end:
                doc = held[done]
                take = min(end - begin, len(doc[1]))
                part, doc[1] = doc[1][:take], doc[1][take:]
                yield doc[0], doc[2], take, doc[3], sequence, begin - window, part.tobytes()
                doc[2] += take
                begin += take
                done += not len(doc[1])
            sequence += 1
        held, total = held[done:], len(ids) - begin

    for doc_id, ids in docs:
        held.append([doc_id, ids, 0, len(ids)])
        total += len(ids)
        if total > horizon * length:
            yield from settle(False)
    if held:
        yield from settle(True)


def pack_documents(docs: DataFrame, tokenizer: str, *, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document's ids, each document ended by `end_id`, into windows of at most `length`.

    docs: columns doc_id and text; others are ignored. tokenizer: path of a
    tokenizer file. Returns one row per piece: where it starts in its document,
    where it lies in its sequence, and its ids as little-endian unsigned 32-bit
    integers. Each id lies in exactly one piece.

    Null and empty texts hold only the end id; a null doc_id stays null; equal
    rows are packed as often as they occur; an empty table gives no rows. Each
    input partition is packed by itself, without a shuffle, and leaves at most
    one badly filled window.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        vocabulary = coder.tokenizer.get_vocab(with_added_tokens=True)
        sentence_end = np.zeros(max([end_id, *vocabulary.values()]) + 1, bool)
        sentence_end[[i for t, i in vocabulary.items() if t.removesuffix("</w>") in {".", "!", "?", "...", "。"}]] = True

        first = TaskContext.get().partitionId() << 40
        rows, size = [], 0
        for row in pack_stream(coder.encode_documents(batches, end_id), length, sentence_end):
            rows.append((*row[:4], first + row[4], *row[5:]))
            size += row[2]
            if size > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
