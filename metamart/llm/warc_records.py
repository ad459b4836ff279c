"""Read and write individually gzipped WARC 1.1 records (ISO 28500), and build SURT sort keys for URLs."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
# Captures the scheme, host, port, path and query of a URL.
_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*):)?//(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.DOTALL,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member at the fastest compression level, omitting ``None`` fields."""
    fields = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        1,
        _GZIP_WBITS,
    )


def unpack_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield ``(offset, compressed length, fields, block)`` per record. Raise ``ValueError`` on a corrupt record."""
    offset, buffer = 0, stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while buffer and not decompressor.eof:
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        fields, body = split_message(b"".join(chunks))
        block = body.removesuffix(_HEADER_TERMINATOR)
        if not decompressor.eof or fields.get("content-length") != str(len(block)):
            raise ValueError(f"the record at byte {offset} is incomplete")
        yield offset, length, fields, block
        offset += length


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def url_key(url: str) -> str:
    """Canonicalize a URL to SURT form, so that equivalent URLs match and a site's URLs sort together.

    ``https://www.Example.org:443/a?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``. A hostless URL is only lowercased.
    """
    url_match = _URL_PATTERN.fullmatch(url.lower())
    if not url_match:
        return url.lower()
    scheme, host, port, path, query = url_match.groups()
    authority = ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        authority += f":{port}"
    return f"{authority}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )
