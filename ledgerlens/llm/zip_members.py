"""Locating stored members of a ZIP file by reading a few byte ranges.

Only the directory at the end of the file and one short header for each member
are read.  Members are not extracted: a stored member is a byte range of the
file, in which records can be read in place.
"""

from __future__ import annotations

import struct
from typing import NamedTuple, Protocol

END, END64, LOCATOR64, ENTRY, MEMBER = (b"PK" + tail for tail in (b"\5\6", b"\6\6", b"\6\7", b"\1\2", b"\3\4"))
LONGEST_COMMENT = 0xFFFF
#: Field values that refer to the ZIP64 fields.
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF


class Source(Protocol):
    """A file that can be read at any place, such as one of pyarrow's."""

    def size(self) -> int: ...
    def read_at(self, nbytes: int, offset: int) -> bytes: ...


class Member(NamedTuple):
    name: str
    offset: int  # of the content in the file
    size: int


def _directory(file: Source) -> bytes:
    """The central directory."""
    size = file.size()
    tail_start = max(0, size - LONGEST_COMMENT - 22)
    tail = file.read_at(size - tail_start, tail_start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("no ZIP directory found")
    entries, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if FULL_16 == entries or FULL_32 in (length, offset):
        locator = file.read_at(20, tail_start + at - 20)
        if locator[:4] != LOCATOR64:
            raise ValueError("the ZIP64 directory is missing")
        record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        if record[:4] != END64:
            raise ValueError("the ZIP64 directory is damaged")
        length, offset = struct.unpack_from("<QQ", record, 40)
    return file.read_at(length, offset)


def _large_fields(extra: bytes, small: tuple[int, int, int]) -> tuple[int, int, int]:
    """Size, stored size and offset, with full fields replaced by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            large = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return tuple(next(large) if value == FULL_32 else value for value in small)
        at += 4 + length
    return small


def stored_members(file: Source) -> list[Member]:
    """All members in the order of the directory; compressed ones are an error."""
    directory, at, members = _directory(file), 0, []
    while directory[at:at + 4] == ENTRY:
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        stored, size, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        start, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        size, stored, start = _large_fields(extra, (size, stored, start))
        if method or stored != size:
            raise ValueError(f"{name} is compressed and cannot be read in place")
        header = file.read_at(30, start)
        if header[:4] != MEMBER:
            raise ValueError(f"{name} is not where the directory says")
        members.append(Member(name, start + 30 + sum(struct.unpack_from("<HH", header, 26)), size))
        at += 46 + name_length + extra_length + comment_length
    return members
