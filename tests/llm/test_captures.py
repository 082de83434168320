"""Reading captured pages: how they were sent, and markup that never ends."""

import gzip
import time
import zlib

import pytest

from lakepulse.llm.warc import derive, digest, outlinks, page_title, plain_text

PAGE = "<title>Café</title><p>One é<a href=/x>two</a>".encode() * 50


def capture(body: bytes, *headers: str) -> bytes:
    """A made-up response record."""
    http = "".join(f"{h}\r\n" for h in ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", *headers)).encode()
    return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\n\r\n" + http + b"\r\n" + body


def chunked(body: bytes, size: int = 100) -> bytes:
    parts = [body[i: i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def raw_deflate(body: bytes) -> bytes:
    packer = zlib.compressobj(wbits=-15)
    return packer.compress(body) + packer.flush()


@pytest.mark.parametrize("body, headers", [
    (gzip.compress(PAGE), ["Content-Encoding: gzip"]),
    (gzip.compress(PAGE[:99]) + gzip.compress(PAGE[99:]), ["Content-Encoding: GZIP"]),
    (zlib.compress(PAGE), ["Content-Encoding: deflate"]),
    (raw_deflate(PAGE), ["Content-Encoding: deflate"]),
    (chunked(PAGE), ["Transfer-Encoding: chunked"]),
    (chunked(gzip.compress(PAGE), 7), ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),
    (PAGE, ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),  # stored as already restored
    (PAGE, ["Content-Encoding: unknown"]),
])
def test_pages_are_restored_and_digests_are_those_of_the_stored_bytes(body, headers):
    about, text = derive(capture(body, *headers))
    assert text["text"] == plain_text(PAGE.decode())
    assert about["source_digest"] == text["source_digest"] == digest(body)


def test_a_compressed_page_cut_short_gives_what_is_there():
    text = derive(capture(gzip.compress(PAGE)[:-12], "Content-Encoding: gzip"))[1]["text"]
    assert text and plain_text(PAGE.decode()).startswith(text[:20])
    assert derive(capture(gzip.compress(PAGE)[:5], "Content-Encoding: gzip"))[1]["text"] == ""


@pytest.mark.parametrize("tag", ["<script ", "<!-- ", "<title>", "<title ", "<a ", "<br ", "<a href='x", "</script "])
@pytest.mark.parametrize("end", ["", ">"])
def test_time_grows_with_the_length_of_unclosed_markup(tag, end):
    started = time.process_time()
    derive(capture((tag * (1_000_000 // len(tag)) + end).encode()))
    assert time.process_time() - started < 5  # trying every end anew takes minutes


def test_hidden_parts_links_and_titles():
    page = "a<!-- <script> -->b<SCRIPT>x</script >c<style>d<a title='q' HREF = \"/1&amp;2\">e</a><a name=n><a href=/3>"
    assert plain_text(page) == "a b cde"
    assert outlinks(page) == ["/1&2", "/3"]
    assert page_title(page) is None and page_title("<title x='1'> T\n&lt; </TITLE>") == "T <"
