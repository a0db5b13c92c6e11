"""Byte-pair encoding, periodic runs and the Merkle manifest against plain versions of the same rules."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpimart.llm import byte_pairs, merkle_manifest, periodic_runs

ODD = [None, "", " ", "one  two   three ", "Née à Köln!\n\n Next\tline", "<|endoftext|> don't", "word " * 3000, "word " * 3000]
TEXTS = st.one_of(
    st.text(max_size=40), st.text(st.sampled_from("aetinosrh "), max_size=60),
    st.text(st.sampled_from("ab Zé.,'s \n\t!*19ßñ \x1c\x85\xa0<|>İσ中"), max_size=40),
    st.lists(st.sampled_from(["<|endoftext|>", " ", "a", "the", "\n", "  "]), max_size=9).map("".join))


def test_backtracking_gives_the_ids_of_the_merges(tokenizer_path):
    path = tokenizer_path("byte_bpe_50k.json")
    plain, coder = Tokenizer.from_file(path), byte_pairs.BytePairs(path, remembered=500)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, max_size=5))
    def check(texts):
        for text, ids in zip(texts, coder.encode(texts), strict=True):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
            assert coder.decode(ids).decode() == text

    check()


def test_documents_are_encoded_and_decoded(documents, tokenizer_path):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(documents(ODD), path), path).collect()}
    for i, text in enumerate(ODD):
        assert (rows[i].ids, rows[i].text) == (plain.encode(text or "", add_special_tokens=False).ids, text or "")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(documents([]), path), path).count() == 0


def plain_runs(words):
    """Every stretch with its smallest period, by trying all."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            whole = words[start:start + length]
            smallest = next(p for p in range(1, period + 1) if whole[p:] == whole[:-p])
            if end > start and smallest == period and length >= max(6, 4 * period):
                found.append([start, length, period])
            start = end + 1
    return sorted(found)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=4), st.integers(1, 9)), max_size=6))
def test_runs_equal_those_found_by_trying_all(parts):
    words = [w for root, times in parts for w in root * times]
    assert periodic_runs.text_runs(words).tolist() == plain_runs(words)


def test_texts_lose_all_but_the_first_period(documents):
    texts = [None, "", "x", "so a b a b a b a b\na b end", "la " * 100_000, "new\xa0york " * 5 + "new\xa0york", "a b a b a b a"]
    rows = {r.doc_id: r for r in periodic_runs.periodic_runs(documents(texts)).collect()}
    assert [rows[i].collapsed for i in range(7)] == ["", "", "x", "so a b end", "la", "new\xa0york", "a b a b a b a"]
    assert [[tuple(run) for run in rows[i].runs] for i in (3, 4, 6)] == [[(1, 10, 2)], [(0, 100_000, 1)], []]
    assert periodic_runs.periodic_runs(documents([])).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("levels", [1, 7])
def test_proofs_lead_every_row_to_the_root(spark, levels):
    """Small blocks make trees of up to 46 blocks meet over four rounds."""
    sizes = {None: 2, "a": 1, "b": 4, "é": 137, "zz": 28}
    rows = [(i, source, "en", None, f"text\n{i}") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[5]] * 3 + [(None, "b", None, 0, None)]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string")
    docs = docs.withColumn("changed", F.concat("text", F.lit("!")))
    manifest = merkle_manifest.merkle_manifest(docs.withColumn("seen", merkle_manifest.leaf_digest("doc_id", "source", "lang", "n_chars", "changed")), carry=["seen"], block_levels=levels)
    got = manifest.select("*", merkle_manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
                          merkle_manifest.folded_root(F.col("seen"), F.col("proof")).alias("other")).collect()
    place = lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    subroots = {s: plain_root([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=place)]) for s in sizes}
    root = plain_root([subroots[s] for s in (None, "a", "b", "zz", "é")])
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((leaf(r), subroots[r[1]]) for r in rows)
    assert {r.root for r in got} == {r.folded for r in got} == {root}
    assert all(r.other != root for r in got if r.doc_id is not None)
    assert merkle_manifest.merkle_manifest(docs.where("false")).count() == 0
