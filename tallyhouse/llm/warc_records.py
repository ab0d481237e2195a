"""Serialization and parsing of individual WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(
    paragraphs: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(fields, block)`` for each record of an archive split on blank lines. Field names are lowercased.

    The block is None if it is truncated. Each contiguous run of unparseable data yields one ``({}, None)``.
    """
    paragraphs, in_sync = iter(paragraphs), True
    for paragraph in filter(bytes.strip, paragraphs):
        fields = _parse_fields(paragraph.lstrip())
        length = fields.get("content-length", "")
        if not (paragraph.lstrip().startswith(b"WARC/") and length.isdecimal()):
            if in_sync:
                yield {}, None
            in_sync = False
            continue
        parts = []
        remaining_bytes = int(length)
        in_sync = True
        while remaining_bytes > 0 and (part := next(paragraphs, None)) is not None:
            parts += part, BLANK_LINE
            remaining_bytes -= len(part) + len(BLANK_LINE)
        yield fields, None if remaining_bytes > 0 else b"".join(parts)[: int(length)]


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body with any chunked encoding removed, or None if the chunks are malformed."""
    header, _, body = message.partition(BLANK_LINE)
    if "chunked" not in _parse_fields(header).get("transfer-encoding", "").lower():
        return body
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        position = end + 2
    return None


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    field_parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in field_parts}
