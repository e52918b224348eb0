"""Derived WARC records: page metadata and plain text of archived responses.

Each HTML response gives a ``conversion`` record with its text and a
``metadata`` record with its title, links and source headers.  Both refer to
the response by its record id, keep its address and date, and carry digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNSEEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript|title)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(
    r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|td|th|table|h[1-6]|article|section|header|footer|nav|main|pre|blockquote)\b[^>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_RECORD = "array<struct<type string, record_id string, refers_to string, target_uri string, date string, content_type string, block_digest string, block string>>"


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block element."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub("", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _headers(block: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for line in block.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def _digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _body(payload: bytes, http: dict[str, str]) -> str:
    if http.get("content-encoding", "").lower() == "gzip":
        try:
            payload = gzip.decompress(payload)
        except (OSError, EOFError, zlib.error):
            return ""
    charset = re.search(r"charset=[\"']?([\w-]+)", http.get("content-type", ""), re.I)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record.

    Nothing comes of other record types, of responses that are not HTML, or of
    records without an id or a complete header.
    """
    head, gap, block = (record or b"").partition(b"\r\n\r\n")
    warc = _headers(head)
    if not gap or warc.get("warc-type") != "response" or "warc-record-id" not in warc:
        return []
    http_head, gap, payload = block.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
    http = _headers(http_head)
    if not gap or "html" not in http.get("content-type", "").lower():
        return []
    page, source = _body(payload, http), warc["warc-record-id"]
    title = _TITLE.search(page)
    links = sorted({html.unescape(x) for x in _LINK.findall(page)})
    fields = [
        ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
        *(("outlink", " ".join(x.split())) for x in links),
        ("source-payload-digest", warc.get("warc-payload-digest") or _digest(payload)),
        *((f"http-{name}", value) for name, value in http.items()),
    ]
    found = (
        ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
    )
    return [
        {
            "type": kind,
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>",
            "refers_to": source,
            "target_uri": warc.get("warc-target-uri", ""),
            "date": warc.get("warc-date", ""),
            "content_type": content_type,
            "block_digest": _digest(text.encode("utf-8", "replace")),
            "block": text.encode("utf-8", "replace").decode(),
        }
        for kind, content_type, text in found
    ]


def derived_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """One row per derived record, beside the other columns of its response, in ``derived``."""

    @F.arrow_udf(_RECORD)
    def of(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(n, pa.string()) for n in _FIELDS]))
        return pa.array([derive(r.as_py()) for r in column], kind)

    others = [c for c in responses.columns if c not in (record, "derived")]
    return responses.select(*others, F.explode(of(F.col(record))).alias("derived"))


_FIELDS = re.findall(r"(\w+) string", _RECORD)


def as_record(derived: Column) -> Column:
    """A derived record in WARC form, without the empty lines that end it."""
    lines = (
        ("WARC-Type", derived.type),
        ("WARC-Record-ID", derived.record_id),
        ("WARC-Refers-To", derived.refers_to),
        ("WARC-Target-URI", derived.target_uri),
        ("WARC-Date", derived.date),
        ("WARC-Block-Digest", derived.block_digest),
        ("Content-Type", derived.content_type),
        ("Content-Length", F.octet_length(derived.block).cast("string")),
    )
    head = F.concat(F.lit("WARC/1.1\r\n"), *(F.concat(F.lit(f"{k}: "), v, F.lit("\r\n")) for k, v in lines))
    return F.concat(head, F.lit("\r\n"), derived.block)


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``derived`` records as gzipped WARC files, one for each task."""
    text = records.select(as_record(F.col("derived")).alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
