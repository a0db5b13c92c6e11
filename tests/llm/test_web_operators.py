import time
import pytest

from kpimart.llm import token_rollup, url_aliases, warc_derivatives
from kpimart.llm.components import connected_components


def test_components_of_a_hub_a_chain_and_odd_edges(spark):
    edges = [(0, i) for i in range(1, 40)] + [(i, i + 1) for i in range(100, 130)] + [(7, 7), (None, 3), (5, None), (200, 201), (200, 201)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert found == {**{i: 0 for i in range(40)}, **{i: 100 for i in range(100, 131)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


RULES = (("org", "/", "allow"), ("bad.example.org", "/x/", "block"), ("com", "/no/", "block"))


def test_aliases_share_decisions(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [
        (0, "http://a.COM/no/1", ""), (1, "https://b.net/1?a=1&utm_source=z", link.format("http://a.com/no/1#top")), (2, "http://b.net/1/?a=1", None),
        (3, "http://c.net/", '<meta http-equiv="refresh" content="0; url=http://bad.example.org/x/y">'), (4, "http://d.net/p", link.format("http://c.net/")),
        (5, "http://e.net", link.format("http://a.com/no/2")), (6, "http://f.net/q/r", link.format("http://e.net/")), (7, "http://ok.org/", link.format("http://f.net/q/r")),
        (8, None, None), (9, "mailto:x", ""), (10, "http://g.com?no/", ""), (11, "http://notorg/", ""), (None, "http://a.com/no/", ""),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in url_aliases.judge_urls(df, url_aliases.page_links(df), RULES).collect()}
    blocked = {i for i, r in got.items() if r.verdict == "block"}
    # 5 and 6 have a blocked alias, but the allowed page 7 is an alias too.
    assert blocked == {0, 1, 2, 3, 4, None}
    assert (got[0].host, got[0].path, got[0].rule) == ("a.com", "/no/1", "com/no/")
    assert (got[10].host, got[10].path, got[8].host, got[9].path) == ("g.com", "", "", "")
    assert got[7].rule == "org/" and got[11].rule is None
    assert url_aliases.judge_urls(df.limit(0), url_aliases.page_links(df.limit(0)), RULES).count() == 0


def test_derived_records_refer_to_their_response(spark):
    page = "<html><head><title>T</title><style>p{}</style></head><body><p>Caf&eacute; &amp; <b>bar</b></p><!-- x --><script>no()</script><div>two  words</div></body>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + page.encode("latin-1")
    rows = [({"WARC-Record-ID": "<urn:x:1>", "WARC-Target-URI": "http://a/", "WARC-Payload-Digest": "sha1:AB"}, http),
            ({"WARC-Type": "request"}, b"GET"), (None, None)]
    made = warc_derivatives.derived_records(spark.createDataFrame(rows, "headers map<string,string>, block binary"))
    records = {(r.refers_to, r.record_type): r for r in made.collect()}
    assert set(records) == {(r, t) for r in ("<urn:x:1>", None) for t in ("metadata", "conversion")}
    text, facts = records["<urn:x:1>", "conversion"], records["<urn:x:1>", "metadata"]
    assert bytes(text.block).decode() == "Café & bar\ntwo words"
    assert text.headers["WARC-Block-Digest"] == warc_derivatives.digest(bytes(text.block))
    assert text.headers["WARC-Target-URI"] == "http://a/" and facts.headers["WARC-Concurrent-To"] == text.record_id
    assert b"source-payload-digest: sha1:AB\r\n" in bytes(facts.block) and b"http-x-a: 1, 2\r\n" in bytes(facts.block)
    whole = made.select(warc_derivatives.record_bytes(made.headers, made.block).alias("r")).first().r
    assert bytes(whole).startswith(b"WARC/1.1\r\nWARC-Type: ") and bytes(whole).endswith(b"\r\n\r\n")


def test_rollup_counts_each_batch_once(spark, scratch):
    schema = "change string, source string, lang string, tokenizer string, tokens long, old_tokens long, docs_n string"

    def changes(*rows):
        return spark.createDataFrame([(*r, "x") for r in rows], schema)

    first = changes(("insert", "a", "en", "t", 10, None), ("insert", "a", "en", "t", 5, None), ("insert", None, "en", "t", 7, None))
    second = changes(("revise", "a", "en", "t", 12, 10), ("delete", "a", "en", "t", 5, None), ("delete", None, "en", "t", 7, None))
    token_rollup.commit_batch(first, scratch, 1)
    token_rollup.commit_batch(second, scratch, 2)
    token_rollup.commit_batch(second, scratch, 2)  # a retry
    token_rollup.commit_batch(changes(), scratch, 3)
    assert [tuple(r) for r in token_rollup.totals(spark, scratch).collect()] == [("a", "en", "t", 1, 12)]
    with pytest.raises(Exception, match="unknown change"):
        token_rollup.commit_batch(changes(("drop", "a", "en", "t", 1, 1)), scratch, 4)


def test_unclosed_tags_take_no_longer_than_closed_ones():
    begun = time.monotonic()
    assert warc_derivatives.page_text("a<script>b</SCRIPT >c<!-- d -->e<style>f") == "a c ef"
    assert warc_derivatives.page_text("x" + "<script>" * 100_000 + "y") == "xy"
    assert warc_derivatives.page_text("<p" * 100_000).startswith("<p<p")
    assert time.monotonic() - begun < 20
