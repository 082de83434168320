"""Derives metadata and plain-text conversion records from WARC responses.

Every response gives two records that refer to it: a ``metadata`` record with what is known of the
capture (status, type, character set, title, outgoing links, the source's digests and HTTP
headers), and a ``conversion`` record with the page's plain text.  Both keep the source's target
URI and date, and carry digests of their own blocks.  Record ids are derived from the response's
id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame

from .textdata import SLICE_BYTES

DERIVED = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "source_digest string, block_digest string, text string, record binary"
)

HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|main|aside|blockquote|pre)\b|br\b)[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
GAPS = re.compile(r"[ \t\r\f\v\xa0]+")
LINES = re.compile(r" ?\n[ \n]*")
TITLE = re.compile(r"<title\b[^>]*>", re.I)
TITLE_END = re.compile(r"</title", re.I)
ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
HREF = re.compile(r"\bhref\s*=\s*", re.I)
VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")
CHUNK = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def _without_hidden(page: str) -> str:
    """The page with comments and unseen elements replaced by spaces; unclosed ones stay.

    Each end is sought once: where one is missing, it is missing for all that follow."""
    shown, at, unclosed = [], 0, set()
    for opened in HIDDEN.finditer(page):
        name = (opened[1] or "").lower()
        if opened.start() < at or name in unclosed:
            continue
        closed = re.compile(rf"</{name}\s*>" if name else "-->", re.I).search(page, opened.end())
        if closed:
            shown.append(page[at: opened.start()])
            at = closed.end()
        else:
            unclosed.add(name)
    return " ".join([*shown, page[at:]])


def _tagged(page: str) -> int:
    """Where the last tag ends.  Patterns for tags stop there, so none looks for an end in vain."""
    return page.rfind(">") + 1


def _replace_tags(tags: re.Pattern, by: str, page: str) -> str:
    return tags.sub(by, page[: _tagged(page)]) + page[_tagged(page):]


def plain_text(page: str) -> str:
    """The visible text of a page, one line per block."""
    shown = _replace_tags(TAG, "", _replace_tags(BREAK, "\n", _without_hidden(page)))
    return LINES.sub("\n", GAPS.sub(" ", html.unescape(shown))).strip()


def page_title(page: str) -> str | None:
    opened = TITLE.search(page, 0, _tagged(page))
    closed = opened and TITLE_END.search(page, opened.end())
    return " ".join(html.unescape(page[opened.end(): closed.start()]).split()) if closed else None


def outlinks(page: str) -> list[str]:
    """The targets of a page's links, in order."""
    found = []
    for tag in ANCHOR.finditer(page, 0, _tagged(page)):
        href = HREF.search(page, tag.start(), tag.end())
        value = href and VALUE.match(page, href.end())
        if value:
            found.append(" ".join(html.unescape("".join(value.groups(""))).split()))
    return found


def unchunk(body: bytes) -> bytes:
    """A body sent in chunks, put together; one that is cut short gives what is there, and one stored
    without its chunk sizes stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if length == 0:
            return b"".join(parts)
        parts.append(body[size.end(): size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts else body


def inflate(body: bytes, coding: str) -> bytes:
    """A body compressed by gzip or deflate, restored.  Other codings, and bodies that are not
    compressed though their headers say so, stay as they are."""
    for window in {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}.get(coding, []):
        parts, rest = [], body
        try:
            while rest:  # a gzip body may have several members
                member = zlib.decompressobj(window)
                parts.append(member.decompress(rest))
                rest = member.unused_data
        except zlib.error:
            if not any(parts):
                continue
        return b"".join(parts)
    return body


def decoded(payload: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The page's own bytes, as they were before the server encoded them for sending."""
    stated = lambda name: [c.strip().lower() for k, v in headers if k.lower() == name for c in v.split(",")]
    if "chunked" in stated("transfer-encoding"):
        payload = unchunk(payload)
    for coding in reversed(stated("content-encoding")):
        payload = inflate(payload, coding)
    return payload


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line of a header block, and its fields in order; folded lines are joined."""
    first, _, rest = block.decode("utf-8", "replace").replace("\r\n", "\n").partition("\n")
    fields = [line.partition(":") for line in re.sub(r"\n[ \t]+", " ", rest).split("\n") if ":" in line]
    return first, [(name.strip(), value.strip()) for name, _, value in fields]


def cut_headers(data: bytes) -> tuple[bytes, bytes]:
    """Splits at the first empty line."""
    end = re.search(rb"\r?\n\r?\n", data)
    return (data[: end.start()], data[end.end():]) if end else (data, b"")


def _write(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple[str, bytes]:
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + '#' + kind)}>"
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Date", source.get("warc-date")),
        ("WARC-Target-URI", source.get("warc-target-uri")), ("WARC-Refers-To", source["warc-record-id"]),
        ("WARC-Refers-To-Target-URI", source.get("warc-target-uri")), ("WARC-Refers-To-Date", source.get("warc-date")),
        ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return name, head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response record.

    Records of other types, without an id, or null ones give none.  The stated content length
    ends the block; a missing or wrong one leaves the whole rest.  Chunked and compressed pages are
    restored before they are read, while digests stay those of the stored bytes.
    """
    version, fields = parse_headers((cut := cut_headers(record or b""))[0])
    source = {k.lower(): v for k, v in fields}
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response" or not source.get("warc-record-id"):
        return []
    length = source.get("content-length", "")
    block = cut[1][: int(length)] if length.isdecimal() else cut[1]
    http, payload = cut_headers(block)
    status, headers = parse_headers(http)
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    body = decoded(payload, headers)
    stated = CHARSET.search(kind) or CHARSET.search(body[:2048].decode("latin-1"))
    charset = stated[1] if stated else "utf-8"
    try:
        page = body.decode(charset, "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    text = plain_text(page)
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    facts = [
        ("status", status), ("content-type", kind), ("charset", charset),
        ("title", page_title(page)),
        ("source-payload-digest", payload_digest), ("source-block-digest", source.get("warc-block-digest")),
        *[(f"http-{k.lower()}", v) for k, v in headers],
        *[("outlink", link) for link in outlinks(page)],
    ]
    about = "".join(f"{k}: {v}\r\n" for k, v in facts if v is not None).encode()
    out = []
    for record_type, content_type, content, shown in (("metadata", "application/warc-fields", about, None), ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), text)):
        name, written = _write(record_type, source, content_type, content)
        out.append({
            "record_id": name, "record_type": record_type, "refers_to": source["warc-record-id"],
            "target_uri": source.get("warc-target-uri"), "date": source.get("warc-date"),
            "source_digest": payload_digest, "block_digest": digest(content), "text": shown, "record": written,
        })
    return out


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Two rows per response record held in the binary column ``record``.

    Repeated rows give repeated records.  Other columns pass through; one named like a result is replaced.  The ``record`` of a result
    is a whole WARC record, ready to be joined with others into a file.
    """
    results = [c.split()[0] for c in DERIVED.split(", ")]
    kept = [f for f in responses.schema.fields if f.name not in (record, *results)]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + DERIVED

    def convert(batches):
        for batch in batches:
            rows, size = [], 0
            for i, source in enumerate(batch[record]):
                found = [(i, r) for r in derive(source.as_py())]
                rows += found
                size += sum(len(r["record"]) for _, r in found)
                if rows and (size > SLICE_BYTES or i == batch.num_rows - 1):
                    yield _batch(batch, kept, results, rows)
                    rows, size = [], 0
            if rows:
                yield _batch(batch, kept, results, rows)

    return responses.select(*[f.name for f in kept], record).mapInArrow(convert, schema)


def _batch(batch: pa.RecordBatch, kept: list, results: list[str], rows: list) -> pa.RecordBatch:
    take = pa.array([i for i, _ in rows])
    own = [batch[f.name].take(take) for f in kept]
    new = [pa.array([r[name] for _, r in rows], pa.binary() if name == "record" else pa.string()) for name in results]
    return pa.RecordBatch.from_arrays([*own, *new], names=[*[f.name for f in kept], *results])
