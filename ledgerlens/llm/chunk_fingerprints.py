"""Document fingerprints from content-defined chunks.

A gear hash of the last few bytes decides where a chunk ends, so an insertion
or deletion moves the boundaries near it and leaves all others in place.  As
in FastCDC the chunk sizes are normalised: before the normal size a stricter
mask makes a boundary less likely, after it a looser one makes it likelier.
The fingerprint is the set of chunk digests with their lengths.  Containment
weighs every shared chunk by its length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Chunk sizes in bytes.
SMALLEST, NORMAL, LARGEST = 8, 32, 128
#: A boundary needs these bits of the hash to be zero.  They depend on at most the last 18 bytes.
LOOSE, STRICT = np.uint32(0b1111 << 14), np.uint32(0b111111 << 12)
GEAR = np.array([xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], dtype=np.uint32)
BLOCK = 1 << 20
ENTRY = np.dtype([("digest", "<u4"), ("length", "<u2")])


def _candidates(text: bytes) -> tuple[list[int], list[bool]]:
    """Ends of possible chunks, and which of them pass the strict mask too."""
    ends, strict = [], []
    for start in range(0, len(text), BLOCK):
        lead = min(start, 32)  # the hash of a byte covers the 32 bytes up to it
        hashes = GEAR[np.frombuffer(text[start - lead:start + BLOCK], dtype=np.uint8)]
        for reach in (1, 2, 4, 8, 16):
            hashes[reach:] += hashes[:-reach] << np.uint32(reach)
        hashes = hashes[lead:]
        found = np.flatnonzero(hashes & LOOSE == 0)
        ends += (found + start + 1).tolist()
        strict += (hashes[found] & STRICT == 0).tolist()
    return ends, strict


def chunks(text: bytes) -> Iterator[bytes]:
    """The chunks of a text in order; together they are the text."""
    start = 0
    for end, is_strict in zip(*_candidates(text)):
        while end - start > LARGEST:
            yield text[start:start + LARGEST]
            start += LARGEST
        if end - start >= (SMALLEST if is_strict else NORMAL):
            yield text[start:end]
            start = end
    for at in range(start, len(text), LARGEST):
        yield text[at:at + LARGEST]


def fingerprint_of(text: bytes) -> str:
    """Sorted distinct chunk digests with their lengths, in base64."""
    parts = list(chunks(text))
    digests, first = np.unique(np.array([xxhash.xxh32_intdigest(part) for part in parts], dtype=np.uint32),
                               return_index=True)
    entries = np.empty(len(digests), dtype=ENTRY)
    entries["digest"], entries["length"] = digests, np.array([len(part) for part in parts], dtype=np.uint16)[first]
    return base64.b64encode(entries.tobytes()).decode()


def containment_of(one: str, other: str) -> float:
    """Length of the shared chunks as a share of the shorter text's distinct chunks."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(text), dtype=ENTRY) for text in (one, other))
    shorter = min(int(a["length"].sum(dtype=np.int64)), int(b["length"].sum(dtype=np.int64)))
    _, shared, _ = np.intersect1d(a["digest"], b["digest"], assume_unique=True, return_indices=True)
    return int(a["length"][shared].sum(dtype=np.int64)) / shorter if shorter else 0.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column.  NULL and empty texts have the empty fingerprint."""
    @F.arrow_udf("string")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t.as_py() or b"") for t in texts], pa.string())

    return fingerprints(text.cast("binary"))


def containment(one: Column, other: Column) -> Column:
    """How much of the shorter text the other one holds, from 0 to 1, by their fingerprints.

    Equal fingerprints give 1, the empty ones too; NULL counts as empty.
    """
    @F.arrow_udf("double")
    def shares(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            yield pa.array([containment_of(a.as_py() or "", b.as_py() or "") for a, b in zip(left, right)],
                           pa.float64())

    return shares(one, other)


def compare(text: Column, *others: Column) -> Column:
    """``fingerprint`` of a text and, for each other text of the row, its fingerprint and ``containment``.

    The result is a struct (fingerprint, others), ``others`` being an array of
    structs (fingerprint, containment) in the order given.  One Python worker
    for each task does it all, where the single functions would take one each.
    """
    @F.arrow_udf("fingerprint string, others array<struct<fingerprint:string,containment:double>>")
    def compared(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts in batches:
            own, *rest = ([fingerprint_of(t.as_py() or b"") for t in column] for column in texts)
            prints = [print_ for row in zip(*rest) for print_ in row]
            shares = [containment_of(one, other) for one, row in zip(own, zip(*rest)) for other in row]
            pairs = pa.StructArray.from_arrays([pa.array(prints, pa.string()), pa.array(shares, pa.float64())],
                                               names=["fingerprint", "containment"])
            ends = pa.array(range(0, len(pairs) + 1, len(rest)), pa.int32())
            yield pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.ListArray.from_arrays(ends, pairs)],
                                             names=["fingerprint", "others"])

    return compared(*(column.cast("binary") for column in (text, *others)))
