"""Metadata and plain-text records derived from archived web responses.

Each WARC response gives a metadata record with its HTTP facts and a conversion
record with the page's text. Both refer to the response by its record id and
keep its address, date and digests, so every text can be traced to its capture.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DERIVED = "record_type string, record_id string, refers_to string, headers map<string,string>, block binary"
_DERIVED = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                      ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

_HIDDEN = re.compile(r"<!--|<!\[CDATA\[|<(?:script|style|noscript|template|title)\b", re.I)
# Elements that start a new line.
_LINES = re.compile(r"<(?:/?(?:p|div|article|section|header|footer|nav|ul|ol|li|table|tr|h[1-6]|blockquote|pre|form)|br|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_GAPS = re.compile(r"[^\S\n]+")
_BREAKS = re.compile(r" ?\n[ \n]*")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def _without_hidden(markup: str) -> str:
    """Comments, scripts and the like become a space. Ends are sought from left to right, and a missing one only once."""
    shown, begin, at, unclosed = [], 0, 0, set()
    while found := _HIDDEN.search(markup, at):
        at, kind = found.end(), found[0].lower()
        if kind in unclosed:
            continue
        closing = {"<!--": "-->", "<![cdata[": r"\]\]>"}.get(kind, rf"</{kind[1:]}\s*>")
        end = re.compile(closing, re.I).search(markup, at)
        if end:
            shown.append(markup[begin:found.start()])
            begin = at = end.end()
        else:
            unclosed.add(kind)
    return " ".join([*shown, markup[begin:]])


def page_text(markup: str) -> str:
    """The visible text of HTML: a line per block element, single spaces, entities resolved."""
    # After the last > there are no whole tags to look for.
    tagged, close, rest = _without_hidden(_GAPS.sub(" ", markup.replace("\n", " "))).rpartition(">")
    text = _TAG.sub("", _LINES.sub("\n", tagged + close)) + rest
    return _BREAKS.sub("\n", _GAPS.sub(" ", html.unescape(text))).strip()


def digest(data: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, header fields (names in lower case; a repeated one keeps all values) and body, unpacked."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    if fields.get("content-encoding", "").lower() in {"gzip", "deflate"}:
        try:
            body = zlib.decompressobj(47).decompress(body)
        except zlib.error:
            pass  # archives often hold bodies that were unpacked already
    return status, fields, body


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record_id: str | None, headers: dict[str, str], block: bytes) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, fields, body = split_response(block)
    kept = {k: headers[k] for k in ("WARC-Target-URI", "WARC-Date") if headers.get(k)}
    source = record_id or digest(block)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    facts = {
        "http-status": status, **{f"http-{k}": v for k, v in fields.items()},
        "source-block-digest": headers.get("WARC-Block-Digest") or digest(block),
        "source-payload-digest": headers.get("WARC-Payload-Digest") or digest(body),
    }
    contents = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts.items()).encode()),
        "conversion": ("text/plain; charset=utf-8", page_text(_decoded(body, fields.get("content-type", ""))).encode("utf-8", "replace")),
    }
    made = []
    for kind, (content_type, data) in contents.items():
        named = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], **kept, "Content-Type": content_type,
                 "WARC-Block-Digest": digest(data), "Content-Length": str(len(data))}
        if record_id:
            named["WARC-Refers-To"] = record_id
        if kind == "metadata":
            named["WARC-Concurrent-To"] = ids["conversion"]
        made.append({"record_type": kind, "record_id": ids[kind], "refers_to": record_id,
                     "headers": list(named.items()), "block": data})
    return made


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    responses: `headers`, a map of the WARC fields, and `block`, the archived
    HTTP message; others are ignored. Record ids follow from the source's id,
    so a repeated run names the same records. Digests that the source lacks are
    computed.

    A null map or block counts as empty. A response without a record id gives
    records without a refers-to field. Repeated rows give repeated records, and
    an empty table gives none. Records of other types are passed over.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                rows = []
                for headers, block in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    named = dict(headers or {})
                    rows += derive(named.get("WARC-Record-ID"), named, block or b"")
                yield pa.RecordBatch.from_pylist(rows, schema=_DERIVED)

    kind = F.coalesce(F.try_element_at("headers", F.lit("WARC-Type")), F.lit("response"))
    return responses.where(kind == "response").select("headers", F.col("block").cast("binary")).mapInArrow(convert, DERIVED)


def record_bytes(headers: Column, block: Column) -> Column:
    """A record as it stands in a WARC file."""
    lines = F.array_join(F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n"))), "")
    return F.concat(F.encode(F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n")), "utf-8"), block, F.lit(b"\r\n\r\n"))
