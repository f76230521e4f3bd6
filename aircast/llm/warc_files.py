"""WARC records (ISO 28500) as bytes, and the file streams through which tasks read and write them."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

from aircast.errors import InvalidDataError

_HEADER_TERMINATOR = b"\r\n\r\n"


@dataclass(frozen=True)
class WarcRecord:
    """A record's header as it was written, its fields by lower-case name, and its content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """The whole record."""
        return self.header + self.block + _HEADER_TERMINATOR

    def payload(self) -> bytes:
        """The block, without its HTTP header if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A WARC 1.1 record. Null fields are left out, and control characters are percent-encoded."""
    present = {name: str(value) for name, value in fields.items() if value is not None}
    lines = [
        f"{name}: {_escape_control_chars(value)}" for name, value in present.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """The records of an inflated stream, one at a time. Lengths delimit them, so a block may hold any bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise InvalidDataError(f"A WARC record cannot start with {line[:40]!r}.")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        named = (
            field.partition(b":")
            for field in re.sub(rb"\r?\n[ \t]+", b" ", header).splitlines()[1:-1]
        )
        fields = {
            name.lower().decode("latin-1"): value.strip().decode(errors="replace")
            for name, _, value in named
        }
        length = fields.get("content-length", "")
        if not (lines[-1] and length.isdecimal()) or len(
            block := stream.read(int(length))
        ) < int(length):
            raise InvalidDataError("A WARC record lacks its length or is cut off.")
        yield WarcRecord(header, fields, block)


def open_file(location: str):
    """Open a file for reading, in sequence or at offsets."""
    system, path = _resolve_filesystem(location)
    return system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[BinaryIO]:
    """Write a file under a hidden name of its own and then rename it, so that a lost task leaves no half file."""
    system, path = _resolve_filesystem(location)
    draft = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    system.move(draft, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Hadoop's names are not percent-encoded, and call S3 `s3a`."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(//[^/]*)?(.*)", location
    ).groups("//")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}{quote(path)}"
    )


def _escape_control_chars(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), value)
