"""Derive linked metadata and plain-text records from archived web responses (WARC 1.1)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib

import pandas as pd
from pyspark.sql import DataFrame

SCHEMA = (
    "source_id string, record_id string, record_type string, target_uri string, record_date string, "
    "content_type string, refers_to string, refers_to_date string, block binary, block_digest string, record binary"
)
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|head|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_INLINE = re.compile(r"</?(?:a|abbr|b|bdi|bdo|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|u|wbr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>?")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
#: Namespace of the ids of derived records: the same source always gives the same ids.
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _joined_chunks(body: bytes) -> bytes:
    """The content of a body sent in chunks; a body that isn't one stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            return body
        if not int(size, 16):
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts) or body


def split_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and the body without chunks, and with gzip or deflate undone where it can be."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines) if k.strip()]
    named = {k.lower(): v.lower() for k, v in headers}
    if named.get("transfer-encoding", "").endswith("chunked"):
        body = _joined_chunks(body)
    coding = named.get("content-encoding", "")
    try:
        if coding in ("gzip", "x-gzip"):
            body = gzip.decompress(body)
        elif coding == "deflate":
            body = zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass
    return status, headers, body


def page_text(headers: list[tuple[str, str]], body: bytes) -> str:
    """The visible text of a page, one line per block, title first."""
    declared = _CHARSET.search(next((v for k, v in headers if k.lower() == "content-type"), "").encode()) or _CHARSET.search(body[:2048])
    try:
        page = body.decode(declared[1].decode() if declared else "utf-8", "replace")
    except (LookupError, UnicodeError):
        page = body.decode("utf-8", "replace")
    title = _TITLE.search(page)
    shown = _TAG.sub("\n", _INLINE.sub("", _HIDDEN.sub("\n", page)))
    lines = [" ".join(html.unescape(x).split()) for x in [title[1] if title else "", *shown.split("\n")]]
    return "".join(f"{x}\n" for x in lines if x)


def _record(kind: str, source: dict, content_type: str, block: bytes, more: list[tuple[str, str]]) -> tuple:
    record_id = f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{source["record_id"]} {kind}')}>"
    uri, date, block_digest = source["target_uri"], source["record_date"], digest(block)
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", date), ("WARC-Target-URI", uri),
        ("WARC-Refers-To", source["record_id"]), *more, ("WARC-Block-Digest", block_digest),
        ("Content-Type", content_type), ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields if v is not None)
    record = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    return source["record_id"], record_id, kind, uri, date, content_type, source["record_id"], date, block, block_digest, record


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``metadata`` and ``conversion`` (plain text).

    ``responses`` has record_id (as in ``<urn:uuid:...>``), target_uri, record_date (ISO 8601, UTC) and payload,
    the whole HTTP message. Both records refer to their response by id. The metadata block is JSON with the
    status, the source's headers in order, the digests of message and body, and the id of the text record. The
    column ``record`` holds each record as written in a WARC file; gzipped or not, records may be joined freely.

    A null payload counts as an empty message and gives an empty text. Null addresses and dates leave out their
    fields. Derived ids depend on the source's id alone, so a repeated response gives repeated records, and a
    task that runs again writes the same ones. Other columns are ignored.
    """

    def derive(frames):
        for frame in frames:
            out = []
            for source in frame.to_dict("records"):
                message = source["payload"] or b""
                status, headers, body = split_response(message)
                text = _record(
                    "conversion", source, "text/plain; charset=utf-8", page_text(headers, body).encode(),
                    [("WARC-Refers-To-Date", source["record_date"])],
                )
                about = {
                    "status": status, "headers": headers, "block-digest": digest(message),
                    "payload-digest": digest(message.partition(b"\r\n\r\n")[2]), "payload-length": len(body), "text-record": text[1],
                }
                out += [_record("metadata", source, "application/json", json.dumps(about, ensure_ascii=False).encode(), []), text]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return responses.select("record_id", "target_uri", "record_date", "payload").mapInPandas(derive, SCHEMA)
