"""Byte-level BPE encoding and decoding in linear time.

Encoding does not replay the merges of each piece.  An Aho-Corasick automaton
over the vocabulary (bytes mapped to Latin-1, as it matches strings) finds
every token that occurs in the piece.  From left to right the longest token
is taken that is compatible with the one before it; at a dead end the last
token is given up for its next shorter form.  Two adjacent tokens are
compatible if merging their joint bytes gives the same two tokens, and a
sequence whose neighbours are all compatible is the one that the merges
produce.  Each position can therefore be reached in one way only and is tried
once.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.pretokens import SPLIT, ChunkEncoder

#: Token pairs whose compatibility one Python worker remembers.
REMEMBERED_PAIRS = 1_000_000

#: Stands before the first token of a piece; compatible with all tokens.
START = -1


class ByteBpe:
    """A vocabulary of ranked byte strings; a token's rank is its id, single bytes rank first."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = {token: data for data, token in ranks.items()}
        self._length = {token: len(data) for data, token in ranks.items()}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._shorter: dict[int, int | None] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for data, token in ranks.items():
            self._automaton.add_word(data.decode("latin-1"), token)
        self._automaton.make_automaton()
        self._chunks = ChunkEncoder(self._encode_pieces)

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if merges never make it."""
        if token not in self._halves:
            data = self._bytes[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, i = min((self._ranks.get(parts[i] + parts[i + 1], token), i) for i in range(len(parts) - 1))
                if rank >= token:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self._shorter:
            data = self._bytes[token]
            self._shorter[token] = next((self._ranks[data[:n]] for n in range(len(data) - 1, 0, -1)
                                         if data[:n] in self._ranks), None)
        return self._shorter[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives these tokens again.

        The merges on both sides of the boundary are undone from the latest
        to the earliest.  A token that would join both sides must not rank
        before the one just undone: the merges would have chosen it instead.
        Among equal ranks the left one is merged first.
        """
        limit = len(self._ranks) + 1
        while True:
            if self._ranks.get(self._bytes[left] + self._bytes[right], limit) < limit:
                return False
            latest = max(left, right)
            if len(self._bytes[latest]) == 1:
                return True
            halves = self._split(latest)
            if halves is None:
                return False
            if left > right:
                limit, left = left, halves[1]
            else:
                limit, right = right + 1, halves[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        text, size, length, pairs = piece.decode("latin-1"), len(piece), self._length, self._pairs
        matches = self._automaton.iter_long(text)  # each begins where the one before it ends
        tokens = [START]
        dead: set[int] = set()
        at, token = 0, next(matches)[1]
        longest: int | None = token
        while True:
            last = tokens[-1]
            while token is not None:
                if at + length[token] not in dead:
                    fits = pairs.get((last, token))
                    if fits is None:
                        fits = last == START or self.compatible(last, token)
                        if len(pairs) < REMEMBERED_PAIRS:
                            pairs[last, token] = fits
                    if fits:
                        break
                token = self._next_shorter(token)
            if token is None:
                dead.add(at)
                tokens.pop()
                at -= length[last]
                token, longest = self._next_shorter(last), None
            else:
                tokens.append(token)
                at += length[token]
                if at == size:
                    return tokens[1:]
                if token != longest:
                    matches = self._automaton.iter_long(text, at)
                token = longest = next(matches)[1]

    def _encode_pieces(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in SPLIT.findall(text):
            ids += self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return self._chunks.encode_text(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _load(ranks: bytes) -> ByteBpe:
    """The vocabulary of a rank file's content, built once in each Python worker."""
    lines = (line.split() for line in ranks.splitlines() if line.strip())
    return ByteBpe({base64.b64decode(data): int(rank) for data, rank in lines})


def encode(text: Column, ranks_file: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    ``ranks_file`` holds a base64 byte string and its rank on each line.  The
    driver reads it and ships it (under 1 MB) with the function.  NULL and
    empty texts give no ids (an empty value, not NULL).
    """
    ranks = Path(ranks_file).read_bytes()

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _load(ranks)
        for texts in batches:
            yield pa.array((vocabulary.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))

    return token_ids(text)


def decode(ids: Column, ranks_file: str) -> Column:
    """Bytes that packed token ids stand for; NULL gives an empty value."""
    ranks = Path(ranks_file).read_bytes()

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _load(ranks)
        for packed in batches:
            yield pa.array((vocabulary.decode(i.as_py() or b"") for i in packed), pa.binary(), size=len(packed))

    return token_bytes(ids)


def round_trip(text: Column, ranks_file: str) -> Column:
    """``encode`` and ``decode`` of its result as a struct (ids, decoded).

    Both happen in the same Python worker, so only one worker for each running
    task holds a vocabulary and its remembered chunks.
    """
    ranks = Path(ranks_file).read_bytes()

    @F.arrow_udf("ids binary, decoded binary")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _load(ranks)
        for texts in batches:
            ids = pa.array((vocabulary.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))
            decoded = pa.array((vocabulary.decode(i.as_py()) for i in ids), pa.binary(), size=len(texts))
            yield pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    return both_ways(text)
