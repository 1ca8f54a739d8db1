"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt into groups of bounded size, and each group is packed by
best-fit decreasing.  A lower bound on the number of sequences, taken over a
family of dual feasible functions, shows whether a group's packing can be
improved at all.  Groups that miss their bound put every sequence that still
has room into a pool, the others only their emptiest one.  The pool is dealt
anew and packed again as long as that saves sequences.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.pretokens import SPLIT, ChunkEncoder
from ledgerlens.session import ensure_checkpoint_dir

CAPACITY = 2048
SEPARATOR = 0
GROUP_PIECES = 20_000
PLACED = ("id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long, settled boolean")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ChunkEncoder:
    """A byte-level vocabulary; strings of special tokens in a text are ordinary text."""
    lines = (line.split() for line in ranks.splitlines() if line.strip())
    vocabulary = tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, special_tokens={},
                                   mergeable_ranks={base64.b64decode(data): int(rank) for data, rank in lines})
    return ChunkEncoder(lambda text: np.array(vocabulary.encode_ordinary(text), dtype="<u4").tobytes())


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole sequences, after a shorter first piece if need be."""
    first = n_tokens % capacity
    starts = [0] * bool(first) + list(range(first, n_tokens, capacity))
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], n_tokens])]


def pieces(text: Column, ranks_file: str, capacity: int = CAPACITY) -> Column:
    """Array of (piece, start, length, ids_crc32) of each text's tokens and the separator after them.

    ``ranks_file`` holds a base64 byte string and its rank on each line; the
    driver reads it and ships it (under 1 MB) with the function.  NULL
    and empty texts are one piece that holds the separator.
    """
    ranks = Path(ranks_file).read_bytes()
    separator = np.array([SEPARATOR], dtype="<u4").tobytes()

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                   ("ids_crc32", pa.int64())]))
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode_text(text.as_py() or "") + separator
                rows.append([{"piece": i, "start": start, "length": length,
                              "ids_crc32": zlib.crc32(ids[4 * start:4 * (start + length)])}
                             for i, (start, length) in enumerate(cut(len(ids) // 4, capacity))])
            yield pa.array(rows, kind)
        encoder.clear()  # the worker lives on, and later steps need the memory

    return cut_texts(text)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For every limit up to half the capacity, pieces longer than the rest of a
    sequence count as a whole one, and pieces under the limit as nothing.
    """
    having = np.bincount(lengths, minlength=capacity + 1)
    pieces_to, tokens_to = np.cumsum(having), np.cumsum(having * np.arange(capacity + 1))
    limit = np.arange(capacity // 2 + 1)
    whole = pieces_to[capacity] - pieces_to[capacity - limit]
    below = np.where(limit > 0, tokens_to[limit - 1], 0)
    return int((whole - (below - tokens_to[capacity - limit]) // capacity).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and the room left in each sequence."""
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            at = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            left, at = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = at, capacity - left
        left -= length
        room[at] = left
        by_room[left].append(at)
        rooms |= 1 << left
    return sequence, offset, np.array(room, dtype=np.int64)


def _pack_group(capacity: int, turn: int):
    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lengths = rows.column("length").to_numpy()
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        if len(room) > fewest_sequences(lengths, capacity):
            settled = room == 0
        else:
            settled = np.arange(len(room)) != np.argmax(room)
        number = (turn << 50) + (key[0].as_py() << 22) + sequence
        return pa.table([*rows.select(["id", "piece", "start", "length", "ids_crc32"]).columns,
                         pa.array(number), pa.array(offset), pa.array(settled[sequence])],
                        names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "settled"])

    return pack


def _pack_all(rows: DataFrame, n: int, capacity: int, turn: int) -> DataFrame:
    group = F.pmod(F.xxhash64(F.lit(turn), "id", "piece", "ids_crc32"), F.lit(-(-n // GROUP_PIECES) or 1))
    rows = rows.select("id", "piece", "start", "length", "ids_crc32", group.alias("dealt"))
    return rows.groupBy("dealt").applyInArrow(_pack_group(capacity, turn), PLACED).checkpoint()


def pack(cut_documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    ``cut_documents`` has (id, piece, start, length, ids_crc32), with lengths
    from 1 to the capacity.  Returns these columns with ``sequence_id`` and
    ``offset``; sequences are filled from 0 without gaps and hold at most
    ``capacity`` tokens.  Repeated rows and NULL ids are pieces like any other.
    """
    ensure_checkpoint_dir(cut_documents.sparkSession)
    cut_documents = cut_documents.select("id", "piece", "start", "length", "ids_crc32").checkpoint()
    placed = _pack_all(cut_documents, cut_documents.count(), capacity, 0)
    done = placed.where("settled")
    pool = placed.where("not settled")
    for turn in count(1):
        n, sequences, tokens = pool.agg(F.count("*"), F.count_distinct("sequence_id"), F.sum("length")).first()
        if sequences <= -(-(tokens or 0) // capacity):
            break
        placed = _pack_all(pool, n, capacity, turn)
        if placed.agg(F.count_distinct("sequence_id")).first()[0] >= sequences:
            break
        done = done.union(placed.where("settled"))
        pool = placed.where("not settled")
    return done.union(pool).drop("settled")


def pack_documents(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole documents, cut only those longer than a sequence, and pack the pieces.

    Returns (id, piece, start, length, ids_crc32, sequence_id, offset), one
    row for each piece; ``start`` counts the tokens of the document before it.
    Other columns of ``docs`` are ignored.
    """
    rows = docs.select(docs[f"`{id_column}`"].cast("long").alias("id"),
                       pieces(docs[f"`{text_column}`"], ranks_file, capacity).alias("pieces"))
    # No text is without pieces.  For the inner form Spark adds a filter on them and would tokenize twice.
    return pack(rows.select("id", F.inline_outer("pieces")), capacity)
