import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpimart.llm import bit_planes, packing, tokens
from kpimart.llm.tokens import WordEncoder, encoder

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
ODD = [None, "", " ", "one  two   three ", "Ends here. Née à Köln!\n\n Next\tline", "<|endoftext|> don't", "word " * 3000, "word " * 3000]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_tokenizer(name, tokenizer_path):
    path = tokenizer_path(name)
    plain = Tokenizer.from_file(path)
    words = st.text(st.sampled_from("ab Zé.,'s \n\t!*19ßñ \x1c<|>İσ中"), max_size=40)
    special = st.lists(st.sampled_from(["<|endoftext|>", "<|EndOfText|>", "<|startoftext|>", " ", "a ", "B", "\n"]), max_size=6).map("".join)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab Zé.,'s \n\t!*19ßñ \x1c<|>İσ中"), max_size=40))
    def check(text):
        assert encoder(path).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids

    check()


@pytest.mark.parametrize("name", FILES)
def test_texts_encoded_together_keep_their_ids(name, tokenizer_path, monkeypatch):
    path = tokenizer_path(name)
    plain, coder = Tokenizer.from_file(path), WordEncoder(path, limit=50)
    signs = st.text(st.sampled_from("aBré×÷'st.,(1 \n\r\t\x85\xa0\u2003\u3000“’\u0301\u0338=я中"), max_size=30)

    @settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.none() | signs | st.sampled_from(["<|endoftext|>a", "ends  ", "\n\nnext"]), max_size=6), st.integers(0, 2), st.integers(1, 40))
    def check(texts, skipped, together):
        monkeypatch.setattr(tokens, "BATCH_BYTES", together)
        for text, ids in zip(texts[skipped:], coder.encode_all(pa.array(texts, pa.string())[skipped:]), strict=True):
            assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids

    check()


def test_a_word_is_encoded_once_whatever_stands_around_it(tokenizer_path):
    coder = WordEncoder(tokenizer_path(FILES[1]))
    coder.encode("salt salt, salt. salt! (salt) salt;\nsalt.\nsalt: salt2")
    assert {part for part in coder if "salt" in part} == {"salt", " salt"}


def test_window_ends_cost_the_least():
    rng = np.random.default_rng(1)
    for _ in range(200):
        ends = np.cumsum(rng.integers(1, 9, 9))
        penalties = rng.integers(0, 12, 9)
        best = {0: 0}
        for end, penalty in zip(ends.tolist(), penalties.tolist()):
            best[end] = min(c + 10 - (end - b) + penalty for b, c in best.items() if end - b <= 10)
        chosen = packing.window_ends(ends, penalties, 10, True)
        price = dict(zip(ends.tolist(), penalties.tolist()))
        assert sum(10 - (b - a) + price[b] for a, b in zip([0, *chosen], chosen)) == best[int(ends[-1])]


def test_packing_places_every_id_once(documents, tokenizer_path):
    path = tokenizer_path(FILES[0])
    rows = packing.pack_documents(documents(ODD), path, length=512).collect()
    sequences = {}
    for i, text in enumerate(ODD):
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.append(encoder(path).encode(text), 2).astype("<u4")
        assert b"".join(p[2] for p in pieces) == ids.tobytes()
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        assert sum(p[1] for p in parts) <= 512
    assert packing.pack_documents(documents([]), path).count() == 0


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_planes_give_the_ids_back(unit):
    for n in (0, 1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        if n:
            assert bit_planes.from_planes(bit_planes.to_planes(ids, unit), n, unit).tolist() == ids.tolist()


def test_written_planes_hold_all_documents_in_order(spark, documents, tokenizer_path, scratch):
    path, ids = tokenizer_path(FILES[1]), [5, 3, 9, 1, 0, 7, 2, 8]
    bit_planes.write_token_planes(documents(ODD, ids), f"{scratch}/planes", path, chunk_ids=1000)
    got = {r.doc_id: r for r in bit_planes.read_token_planes(spark, f"{scratch}/planes").collect()}
    start = 0
    for doc_id, text in sorted(zip(ids, ODD)):
        expected = np.append(encoder(path).encode(text), 0).astype("<u4")
        assert (got[doc_id].start, got[doc_id].n_tokens, bytes(got[doc_id].ids)) == (start, len(expected), expected.tobytes())
        start += len(expected)
    bit_planes.write_token_planes(documents([]), f"{scratch}/none", path)
    assert bit_planes.read_token_planes(spark, f"{scratch}/none").count() == 0
    assert bit_planes.read_token_planes(spark, f"{scratch}/planes").where(F.col("doc_id").isNull()).count() == 0
