"""Byte-pair encoding by longest matches with backtracking, and decoding by an offset table.

A sequence of tokens is the one that the merges would give exactly if each two
neighbours are compatible: merging their joined bytes leaves both as they are.
So a word is covered from left to right by the longest token that an
Aho-Corasick automaton finds; where neighbours are incompatible a shorter token
is tried, and where none is left the previous one is taken back. A position
that led nowhere is never tried again, which keeps the work linear. All new
words of a batch take these steps together, as arrays.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Byte-level vocabularies write each byte as one printable character.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _SHOWN)}
# Merges never leave these pieces of a text.
_PIECE = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between two visible characters always starts a piece.
_APART = regex.compile(r"(?<=\S) (?=\S)")
_VISIBLE = regex.compile(r"\S")
_NEVER = 1 << 40
# Stands between words; no token holds it.
_GAP = "\u0100"
_SLOTS = 1 << 20


class TokenBytes:
    """What each token of a byte-level vocabulary stands for: one run of bytes, with an offset per token.

    path: a tokenizer file of the `tokenizers` library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._build(spec, {i: bytes(map(_BYTE_OF.__getitem__, token)) for token, i in spec["model"]["vocab"].items()})

    def _build(self, spec: dict, octets: dict[int, bytes]) -> None:
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        written = octets | {i: name.encode() for name, i in self.special.items()}
        table = [written.get(i, b"") for i in range(max(written) + 1)]
        self.lengths = np.fromiter(map(len, table), np.int64, len(table))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.bytes = np.frombuffer(b"".join(table), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ids, gathered by offset."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


class BytePairs(TokenBytes):
    """A byte-level vocabulary with the tables for encoding, too.

    Its tokenizer must not normalise texts or process ids further. remembered:
    about how many words to keep at a time, which bounds memory.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        self._limit = remembered
        super().__init__(path)

    def _build(self, spec: dict, octets: dict[int, bytes]) -> None:
        super()._build(spec, octets)
        vocabulary = spec["model"]["vocab"]
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._special = regex.compile(f"({names})")
        ids = {token.decode("latin-1"): i for i, token in octets.items()}
        self._shorter = np.full(len(self.lengths), -1)
        # The longest of the one- and two-byte tokens, by a byte and the one after it (256: none).
        self._short = np.repeat([ids[chr(b)] for b in range(256)] + [-1], 257)
        # Longer tokens are found from their ends, where the automaton names the longest first.
        self._longer = ahocorasick.Automaton()
        for token, i in ids.items():
            self._shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), -1)
            if len(token) == 2:
                self._short[ord(token[0]) * 257 + ord(token[1])] = i
            elif len(token) > 2:
                self._longer.add_word(token[::-1], i)
        self._longer.make_automaton()
        self._rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self._rank[pair] = rank
            self._halves.setdefault(vocabulary[left + right], (*pair, rank))
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        # Pairs of tokens met so far, each with its compatibility in the lowest bit, at a place that depends on the pair.
        self._pairs = np.full(_SLOTS, -1)
        self._words: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token (0 left, 1 right) while merges build it, each with the rank that absorbs it."""
        if (token, side) not in self._edges:
            steps, at, until = [], token, _NEVER
            while True:
                steps.append((at, until))
                if at not in self._halves:
                    break
                until = self._halves[at][2]
                at = self._halves[at][side]
            self._edges[token, side] = steps[::-1]
        return self._edges[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self._rank.get((x, y), _NEVER)
            # Of equal merges the one further left comes first.
            if rank < x_until and rank <= y_until and rank != _NEVER:
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`compatible` for many pairs, from the table of pairs; new ones are added to it."""
        pair = left * len(self.lengths) + right
        place = lambda pair: (pair * 0x9E3779B1 >> 12) % _SLOTS
        known = self._pairs[place(pair)]
        fit = known % 2 == 1
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            distinct, where = np.unique(pair[new], return_inverse=True)
            found = np.fromiter((self.compatible(*divmod(p, len(self.lengths))) for p in distinct.tolist()), bool, len(distinct))
            fit[new] = found[where]
            self._pairs[place(distinct)] = distinct * 2 + found
        return fit

    def merge(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of some distinct, non-empty pieces."""
        if not pieces:
            return []
        text = _GAP.join(p if p.isascii() else p.encode().decode("latin-1") for p in pieces) + _GAP
        codes = np.frombuffer(text.encode("utf-16-le"), "<u2").astype(np.int64)
        ends = np.flatnonzero(codes == 256)
        longest = self._short[codes[:-1] * 257 + codes[1:]]
        found = np.fromiter(chain.from_iterable(self._longer.iter(text[::-1])), np.int64).reshape(-1, 2)[::-1]
        longest[len(text) - 1 - found[:, 0]] = found[:, 1]

        before = np.full(len(text), -1)  # the token that ends where a position starts
        hopeless = np.zeros(len(text), bool)
        at, end = np.concatenate([[0], ends[:-1] + 1]), ends
        token = longest[at]
        while len(at):
            back = np.flatnonzero(token < 0)
            if len(back):
                hopeless[at[back]] = True
                token[back] = before[at[back]]
                at[back] -= self.lengths[token[back]]
                token[back] = self._shorter[token[back]]
            after, last = at + self.lengths[token], before[at]
            good = (token >= 0) & ~hopeless[np.minimum(after, end)]
            inner = np.flatnonzero(good & (last >= 0))
            good[inner] = self._fit(last[inner], token[inner])
            before[after[good]] = token[good]
            at = np.where(good, after, at)
            token = np.where(good, longest[np.minimum(at, len(longest) - 1)], np.where(token < 0, -1, self._shorter[token]))
            left = at < end
            at, end, token = at[left], end[left], token[left]

        chosen, at = np.zeros(len(text), bool), ends
        while len(at):
            chosen[at] = True
            at = at - self.lengths[before[at]]
            at = at[before[at] >= 0]
        places = np.flatnonzero(chosen)
        ids = before[places].astype("<u4").tobytes()
        cuts = [0, *(4 * np.searchsorted(places, ends, "right")).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encoded(self, parts: Iterable[str]) -> list[bytes]:
        """The ids of parts of texts that start where a piece starts."""
        cut = [[part] if part[1:].isalpha() and part[0] == " " else _PIECE.findall(part) for part in parts]
        distinct = list(set(chain.from_iterable(cut)))
        ids = dict(zip(distinct, self.merge(distinct)))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words after a space; none where the space belongs to a longer run.

        When the memory is full it becomes the older half, from which words that come back are taken.
        """
        new = words - self._words.keys()
        if len(self._words) + len(new) > self._limit:
            self._older, self._words, new = self._words, {}, words
        self._words |= {w: self._older[w] for w in new & self._older.keys()}
        new = [w for w in new if w not in self._words]
        apart = [w for w in new if _VISIBLE.match(w)]
        self._words |= dict.fromkeys(new) | dict(zip(apart, self._encoded(" " + w for w in apart)))

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens. Words between single spaces are encoded once each."""
        cut = [text.split(" ") for text in texts]
        self._learn(set().union(*(c[1:] for c in cut)))
        odd = [i for i, c in enumerate(cut) if None in map(self._words.__getitem__, c[1:])]
        if odd:
            for i in odd:
                cut[i] = _APART.split(texts[i])
            self._learn(set().union(*(c[1:] for c in cut)))
        starts = self._encoded(c[0] for c in cut)
        return [start + b"".join(map(self._words.__getitem__, c[1:])) for start, c in zip(starts, cut)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of whole texts as unsigned 32-bit integers; names of special tokens give their ids."""
        named = [self._special.split(text) if any(map(text.__contains__, self.special)) else [text] for text in (t or "" for t in texts)]
        plain = iter(self._plain([part for parts in named for part in parts[::2]]))
        return [np.frombuffer(b"".join(next(plain) if i % 2 == 0 else np.uint32(self.special[part]).tobytes()
                                       for i, part in enumerate(parts)), np.uint32) for parts in named]


_LOADED: dict[tuple[type, str], TokenBytes] = {}


def _loaded(kind: type[TokenBytes], path: str):
    """The Python worker's tables for a tokenizer file, kept between its tasks."""
    if (kind, path) not in _LOADED:
        _LOADED[kind, path] = kind(path)
    return _LOADED[kind, path]


def _by_size(batches: Iterator[pa.RecordBatch], most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes, so that long texts do not pile up."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) for every document, ids being those of the tokenizer file at path `tokenizer`.

    docs: columns doc_id and text; others are ignored. Null and empty texts have
    no ids, a null doc_id stays null, and equal rows are encoded as often as
    they occur.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(BytePairs, tokenizer)
        for batch in _by_size(batches):
            ids = coder.encode(batch.column(1).to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            values = pa.array(np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): the texts that `ids` stand for; null for null. Bytes that are no UTF-8 become U+FFFD."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _loaded(TokenBytes, tokenizer)
        for batch in _by_size(batches):
            texts = [None if ids.values is None else table.decode(ids.values.to_numpy()).decode("utf-8", "replace") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
