"""Words of ASCII letters, digits and any non-ASCII characters, lower-cased in A-Z alone."""

from __future__ import annotations

# Every byte as it stands in a plain text: letters in lower case, separators as spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_bytes(text: str | None) -> bytes:
    """The UTF-8 text with A-Z in lower case and every separator as a space; a null text is empty."""
    return (text or "").encode("utf-8").translate(PLAIN)
