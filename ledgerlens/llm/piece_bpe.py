"""SentencePiece encoding and decoding for vocabularies of the merge type.

A merge vocabulary scores its pieces; encoding joins the two neighbours whose
joint piece has the best score (the left ones among equals) until no joint
piece is left.  The same pieces are found here without replaying the merges of
a whole text.  An Aho-Corasick automaton gives the longest piece at every
position.  From left to right it is taken if it is compatible with the piece
before it, which holds if merging the joint text of the two gives these two
again; otherwise shorter pieces are tried, and at a dead end the last piece is
given up.  A position is reached in one way only, so a bit for each position
marks those that failed, and none is tried twice.

Characters outside the vocabulary become their bytes, or the unknown piece if
the vocabulary has no bytes.  Vocabularies with user-defined symbols are not
supported.
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Stands for a space inside pieces.
SPACE = "▁"
#: Chunks and pairs of pieces that one Python worker remembers.
REMEMBERED = 500_000

#: Ways to cut a text into chunks, the shortest chunks first.  Merges never cross a cut that goes through no piece.
CUTS = [regex.compile(rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^{SPACE}\p{{L}}\p{{M}}]+|{SPACE}+"),
        regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), regex.compile("(?s).+")]

#: Every byte that is no part of a character counts as one unknown character.
codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceBpe(dict):
    """A vocabulary; as a dictionary it maps chunks of text that occurred to their packed ids."""

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)
        reader, size = self._processor, self._processor.get_piece_size()
        names = [reader.id_to_piece(i) for i in range(size)]
        self._bytes = [name.replace(SPACE, " ").encode() for name in names]
        self._controls = [i for i in range(size) if reader.is_control(i)]
        self._byte_ids: dict[int, int] = {}
        self._ids: dict[str, int] = {}
        for i, name in enumerate(names):
            if reader.is_control(i):
                self._bytes[i] = b""
            elif reader.is_unknown(i):
                self._bytes[i] = reader.decode([i]).encode()
            elif reader.is_byte(i):
                value = int(name[1:-1], 16)
                self._bytes[i], self._byte_ids[value] = bytes([value]), i
            else:
                self._ids[name] = i
        self._scores = {name: reader.get_score(i) for name, i in self._ids.items()}
        #: Pieces whose space is taken off where they begin a decoded text.
        self._spaced = {i for name, i in self._ids.items() if name.startswith(SPACE)} if reader.normalize("a") != "a" else set()
        self._chunks = next(cut for cut in CUTS if all(map(cut.fullmatch, self._ids)))
        self._automaton = ahocorasick.Automaton()
        for name in self._ids:
            self._automaton.add_word(name, len(name))
        self._automaton.make_automaton()
        self._fits: dict[tuple[str, str], bool] = {}
        self._shorter: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by the merges themselves."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self._scores[both], i) for i, both in enumerate(map("".join, zip(parts, parts[1:])))
                      if both in self._scores]
            if not scored:
                break
            i = min(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their joint text is merged; ``left`` may be empty."""
        fits = self.merge(left + right) == ([left, right] if left else [right])
        if len(self._fits) < REMEMBERED:
            self._fits[left, right] = fits
        return fits

    def _next_shorter(self, piece: str) -> str:
        """The longest piece that begins this one; single characters always count as pieces, and end the search."""
        if piece not in self._shorter:
            self._shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self._ids),
                                        piece[:1] if len(piece) > 1 else "")
        return self._shorter[piece]

    def pieces(self, text: str) -> list[str]:
        """The pieces that the merges leave of a text whose spaces are written as ``SPACE``."""
        size, fits = len(text), self._fits
        longest = [1] * size
        for end, length in self._automaton.iter(text):  # of one start the longer ones come later
            longest[end - length + 1] = length
        failed = bytearray(size // 8 + 1)
        found, last, at = [], "", 0
        piece = text[:longest[0]] if text else ""
        while at < size:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fit = fits.get((last, piece))
                    if self.compatible(last, piece) if fit is None else fit:
                        break
                piece = self._next_shorter(piece)
            if piece:
                found.append(piece)
                last, at = piece, end
                piece = text[at:at + longest[at]] if at < size else ""
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(last)
                piece = self._next_shorter(found.pop())
                last = found[-1] if found else ""
        return found

    def __missing__(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(chunk):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += map(self._byte_ids.__getitem__, piece.encode())
            else:
                ids.append(self._processor.unk_id())
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) < REMEMBERED and len(chunk) < 100:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without those for its begin and end."""
        ids = np.frombuffer(b"".join(map(self.__getitem__, self._chunks.findall(self._processor.normalize(text)))), "<i4")
        if not self._byte_ids:  # neighbouring unknown characters are one unknown piece
            unknown = ids == self._processor.unk_id()
            ids = ids[~(unknown & np.roll(unknown, 1) & (np.arange(len(ids)) > 0))]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Text that ids stand for; the space that encoding puts before a text is taken off again."""
        runs = np.split(ids, np.flatnonzero(np.isin(ids, self._controls)))  # bytes on both sides of one stay apart
        text = "".join(b"".join(map(self._bytes.__getitem__, run.tolist())).decode(errors="each_byte") for run in runs)
        first = next((i for i in ids.tolist() if self._bytes[i]), None)
        return text[1:] if first in self._spaced else text


@lru_cache(maxsize=2)
def _load(model: bytes) -> PieceBpe:
    """The vocabulary of a model file's content, built once in each Python worker."""
    return PieceBpe(model)


def _ids_array(encoded: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in encoded], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*encoded, np.empty(0, np.int32)])))


def encode(text: Column, model_file: str) -> Column:
    """Piece ids of a text column as an array.  NULL and empty texts give an empty array.

    The driver reads ``model_file`` (under 1 MB) and ships it with the function.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _load(model)
        for texts in batches:
            yield _ids_array([vocabulary.encode(t.as_py() or "") for t in texts])

    return piece_ids(text)


def decode(ids: Column, model_file: str) -> Column:
    """Text that an array of piece ids stands for; NULL gives an empty text."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _load(model)
        for rows in batches:
            yield pa.array([vocabulary.decode(np.array(i.as_py() or [], dtype=np.int32)) for i in rows], pa.string())

    return piece_text(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """``encode`` and ``decode`` of its result as a struct (ids, decoded), in one Python worker for each task."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("ids array<int>, decoded string")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _load(model)
        for texts in batches:
            ids = [vocabulary.encode(t.as_py() or "") for t in texts]
            decoded = pa.array(map(vocabulary.decode, ids), pa.string(), size=len(ids))
            yield pa.StructArray.from_arrays([_ids_array(ids), decoded], names=["ids", "decoded"])

    return both_ways(text)
