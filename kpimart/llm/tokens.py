"""Token ids of whole texts, with each distinct word encoded once.

A corpus repeats its words, so encoding text by text spends most of its time on
words that were encoded before. `WordEncoder` cuts many texts at once into
words, runs of signs and line breaks, looks up each distinct one, and joins
their ids. The ids equal those of the tokenizer run over the whole text: texts
are cut only where both kinds of byte-pair vocabulary read here never merge.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Letters whose case folding and normal form are single characters everywhere, or signs.
_PLAIN = re.compile(" ?(?:[A-Za-zªµºÀ-ÖØ-öø-ÿ]+|[.,:;!?*$&%#]+)")
_PROBES = (" the", "the", " Étude", ",", " straße", "Word", ".", " a", "niño", " UPPER", "!!", " ***", "x")
# Texts are encoded together up to about this many bytes.
BATCH_BYTES = 8 << 20


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


_BYTES = _byte_letters()
_LETTER, _DIGIT, _SIGN = 1, 2, 4


def _kinds() -> np.ndarray:
    """The kind of each ASCII character; 0 for apostrophes, which may belong to the letters after them, and all others."""
    kinds = np.zeros(256, np.uint8)
    for b in range(33, 127):
        kinds[b] = _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN
    kinds[ord("'")] = 0
    return kinds


_KINDS = _kinds()
# Bytes that only visible characters start with.
_VISIBLE = np.isin(np.arange(256), [*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def _cuts(octets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin, given their joined UTF-8 bytes and where each text starts.

    A part begins at a space or line break before a visible character, after
    such a line break, and between letters, digits and signs.
    """
    kinds = _KINDS[octets]
    accented = np.flatnonzero(octets[:-1] == 0xC3)
    accented = accented[(octets[accented + 1] & 0xDF) != 0x97]  # × and ÷ are no letters
    kinds[accented] = kinds[accented + 1] = _LETTER
    begins = np.zeros(len(octets) + 1, bool)
    begins[1:-1] = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    opens = np.zeros(len(octets) + 1, bool)
    opens[:-1] = _VISIBLE[octets]
    opens[starts] = False  # white space at the end of a text stays together
    breaks = (octets == 10) & opens[1:]
    begins[:-1] |= breaks | ((octets == 32) & opens[1:])
    begins[1:] |= breaks
    begins[starts] = True
    return np.flatnonzero(begins[:-1])


class WordEncoder(dict):
    """Maps a part of a text to its ids; `encode` and `encode_all` take whole texts.

    path: a tokenizer file of the `tokenizers` library, byte-level BPE with or
    without word ends. limit: once so many parts are remembered, those not used
    since the last time are forgotten. Names of special tokens inside a text give
    their ids, as the tokenizer does by default.
    """

    def __init__(self, path: str, limit: int = 350_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.older: dict[str, bytes] = {}
        # How special tokens begin; a text that holds such signs is encoded whole.
        self.marks = {token.content[:2] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.model = self.tokenizer.model
        self.keeps_spaces = self._full(" a") != self._full("a")
        self.plain_words = all(self._run(part) == self._full(part) for part in _PROBES)

    def _full(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of one run of letters or of signs, which merges never leave, with the space before it."""
        if not self.keeps_spaces:
            run = run.lstrip(" ").lower()
        shown = run.replace(" ", _BYTES[32]) if run.isascii() else run.encode().decode("latin-1").translate(_BYTES)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = self._run(part) if self.plain_words and _PLAIN.fullmatch(part) else self._full(part)
        if len(part) <= 100:  # longer ones hardly come back
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each whole text as unsigned 32-bit integers; none for null or empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        firsts = np.unique((ends[:-1] - ends[0]) // BATCH_BYTES, return_index=True)[1].tolist()
        for first, last in zip(firsts, [*firsts[1:], len(texts)]):
            yield from self._together(texts[first:last], ends[first:last + 1])

    def _together(self, texts: pa.Array, ends: np.ndarray) -> list[np.ndarray]:
        """The ids of a few megabytes of texts, given where each starts and ends in their buffer."""
        if ends[0] == ends[-1]:
            return [np.empty(0, "<u4")] * len(texts)
        octets, ends = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]], ends - ends[0]
        begins = _cuts(octets, ends)
        parts = pa.LargeStringArray.from_buffers(
            len(begins), pa.py_buffer(np.append(begins, len(octets))), pa.py_buffer(octets)).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        joined = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary()).take(parts.indices)
        ids = np.frombuffer(joined.buffers()[2] or b"", "<u4")
        at = np.frombuffer(joined.buffers()[1], np.int64)[np.searchsorted(begins, ends)] // 4
        found = [ids[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]
        for mark in self.marks:
            for i in np.flatnonzero(pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)).tolist():
                found[i] = np.frombuffer(self._full(texts[i].as_py()), "<u4")
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text, as `encode_all` gives them."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_documents(self, batches: Iterator[pa.RecordBatch], end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) for each row of batches of doc_id and text, the ids ended by `end_id`."""
        ending = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), self.encode_all(batch.column(1))):
                yield doc_id, np.concatenate([ids, ending])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The Python worker's encoder for a tokenizer file, kept between its tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
