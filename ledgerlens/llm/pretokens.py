"""Splitting text into the pieces that byte-level BPE vocabularies encode one by one.

A piece never reaches across a single space between two visible characters,
so the text can be cut at such spaces first.  The chunks repeat a lot in any
corpus; remembering the ids of each one saves most of the splitting and
merging.
"""

from __future__ import annotations

from collections.abc import Callable

import regex

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Chunks remembered by one Python worker, about 100 MB of them.
REMEMBERED = 500_000


class _TouchesSpace(Exception):
    """The text has runs of white space, where cutting at spaces would change the pieces."""


class ChunkEncoder(dict):
    """Encodes texts to little-endian 32-bit ids, given a function that encodes a short text.

    The dictionary maps a chunk that follows a single space to its ids.  Once
    it is full, further chunks are encoded each time they occur.
    """

    def __init__(self, encode: Callable[[str], bytes], remembered: int = REMEMBERED):
        super().__init__()
        self._encode = encode
        self._remembered = remembered

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _TouchesSpace
        ids = self._encode(" " + chunk)
        if len(self) < self._remembered and len(chunk) < 100:
            self[chunk] = ids
        return ids

    def encode_text(self, text: str) -> bytes:
        first, *chunks = text.split(" ")
        if first[-1:].isspace():
            return self._encode(text)
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, chunks))
        except _TouchesSpace:
            return self._encode(text)
