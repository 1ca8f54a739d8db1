"""Removal of passages that already occur in an earlier document.

Every window of 50 words is looked up among the windows of all documents.
Sending each window somewhere would multiply the text by fifty.  Instead each
window is assigned to its minimiser, the smallest hash of eight consecutive
words in it.  Equal windows have equal minimisers, and neighbouring windows
mostly share one, so a run of them travels as one string to the minimiser's
bucket and is taken apart there.

Two things are settled before any text travels.  Minimisers that occur in one
document only cannot belong to a repeated window; a bit table of fixed size
sorts out most of them.  And windows of a very frequent minimiser are spread
over buckets of their own, as 128-bit digests; a second bit table marks these
minimisers, and whatever else it marks is found as digests just as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

WINDOW = 50
SEED_WORDS = 8
#: Windows in one string; only periodic text has longer runs.
LONGEST_RUN = 256
#: The bit table grows with the minimisers to note, up to 32 MB.
MOST_BITS_LOG2 = 28
#: Runs of one minimiser that may meet in one bucket.
BUCKET_RUNS = 10_000
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def runs_of(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of every run of windows in a text."""
    none = np.empty(0, dtype=np.int64)
    if len(words) < window:
        return none, none, none
    size = min(SEED_WORDS, window)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], dtype=np.uint64)
    least = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        least = least * FACTOR + hashes[i:i + len(least)]
    least = (least ^ (least >> np.uint64(32))) * MIXER
    least ^= least >> np.uint64(29)
    covered, width = 1, window - size + 1
    while covered < width:  # minima over 2, 4, 8 ... positions, then the rest
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    counts = np.diff(np.r_[starts, len(least)])
    if counts.max() > LONGEST_RUN:
        pieces = [np.arange(start, start + count, LONGEST_RUN) for start, count in zip(starts, counts)]
        starts = np.concatenate(pieces)
        counts = np.diff(np.r_[starts, len(least)])
    return least[starts].view(np.int64), starts, counts


def _minimisers(window: int):
    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ids = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                found = runs_of((text.as_py() or b"").split(), window)[0]
                values.append(found)
                ids.append(np.full(len(found), doc, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values)), pa.array(np.concatenate(ids))],
                                             ["minimiser", "id"])

    return minimisers


def _slot(minimisers: np.ndarray, bits_log2: int) -> np.ndarray:
    """Place in the bit table: the low bits, as minimisers are mostly small numbers."""
    return minimisers & ((1 << bits_log2) - 1)


def _bit_table(shared: DataFrame) -> tuple[np.ndarray, int]:
    """A bit for the slot of each minimiser, and the size of the table; collected as 64 strips of fixed size."""
    n = shared.count()
    bits_log2 = min(MOST_BITS_LOG2, max(16, int(n).bit_length() + 4))
    strip_log2 = bits_log2 - 6

    def strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            slots = _slot(batch.column(0).to_numpy(zero_copy_only=False), bits_log2)
            for strip in np.unique(slots >> strip_log2).tolist():
                table = tables.setdefault(strip, np.zeros(1 << strip_log2, dtype=bool))
                table[slots[slots >> strip_log2 == strip] & ((1 << strip_log2) - 1)] = True
        for strip, table in tables.items():
            yield pa.RecordBatch.from_arrays([pa.array([strip]), pa.array([np.packbits(table).tobytes()])],
                                             ["strip", "bits"])

    strip_of = F.shiftright(F.col("minimiser").bitwiseAND(F.lit((1 << bits_log2) - 1)), strip_log2)
    rows = shared.select("minimiser").repartition(64, strip_of).mapInArrow(strips, "strip long, bits binary").collect()
    table = np.zeros((64, 1 << (strip_log2 - 3)), dtype=np.uint8)
    for strip, bits in rows:
        table[strip] = np.frombuffer(bits, dtype=np.uint8)
    return table.ravel(), bits_log2


def _marked(table: tuple[np.ndarray, int], minimisers: np.ndarray) -> np.ndarray:
    bits, bits_log2 = table
    slots = _slot(minimisers, bits_log2)
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1


def _packed_runs(window: int, shared, frequent):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, bool, bytes]] = []
            for doc, version, text in zip(batch.column("id").to_pylist(), batch.column("version").to_pylist(),
                                          batch.column("text")):
                words = (text.as_py() or b"").split()
                values, starts, counts = runs_of(words, window)
                noted, often = _marked(shared.value, values), _marked(frequent.value, values)
                for value, start, count, apart in zip(values[noted].tolist(), starts[noted].tolist(),
                                                      counts[noted].tolist(), often[noted].tolist()):
                    if not apart:
                        text_of_run = b" ".join(words[start:start + count + window - 1])
                        rows.append((value, doc, version, start, False, text_of_run))
                        continue
                    for first in range(start, start + count):
                        digest = xxhash.xxh3_128_digest(b" ".join(words[first:first + window]))
                        bucket = int.from_bytes(digest[:8], "little", signed=True)
                        rows.append((bucket, doc, version, first, True, digest))
            columns = zip(*rows) if rows else [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["bucket", "id", "version", "start", "digested", "run"])

    return packed


def _windows(run: bytes, window: int) -> list[bytes]:
    """The windows of a run as strings."""
    ends = np.cumsum([len(word) + 1 for word in run.split(b" ")]).tolist()
    return [run[start:end - 1] for start, end in zip([0, *ends], ends[window - 1:])]


def _repeats(window: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket and id, so whoever brings a window first has the smallest id."""
        current, seen = None, {}
        for batch in batches:
            found: list[tuple[int, int, int, int]] = []
            for bucket, doc, version, start, digested, run in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    current, seen = bucket, {}
                last = None
                for at, key in enumerate([run] if digested else _windows(run, window), start):
                    if seen.setdefault(key, doc) < doc:
                        if last is not None and found[-1][3] == at + window - 1:
                            found[-1] = (doc, version, last, at + window)
                        else:
                            last = at
                            found.append((doc, version, at, at + window))
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["id", "version", "first", "end"])

    return repeats


def _without(text: bytes, spans: list[dict]) -> tuple[str, int, int]:
    words = text.split()
    kept = np.ones(len(words), dtype=bool)
    for span in spans:
        kept[span["first"]:span["end"]] = False
    left = words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(left).decode(errors="replace"), len(words), len(words) - len(left)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Drop every word that lies in a window which also starts in a document with a smaller id.

    Returns (doc, kept, n_words, n_removed) for every input row: ``doc`` is
    the row itself as a struct, whatever its columns are called, and ``kept``
    its remaining words joined by single spaces.  Words are runs of anything
    but ASCII white space.  All windows are judged on the input, not on what
    is left.  NULL texts have no words.  Rows with a NULL id keep all their
    words and take no part in the comparison; rows that repeat an id count as
    equally old.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("doc")).select(
        "doc", F.col("doc").getField(id_column).cast("long").alias("id"),
        F.xxhash64(F.col("doc").getField(text_column)).alias("version"))
    texts = rows.where("id is not null").select(
        "id", "version", F.col("doc").getField(text_column).cast("binary").alias("text"))
    shared = (texts.select("id", "text").mapInArrow(_minimisers(window), "minimiser long, id long")
              .groupBy("minimiser").agg(F.count("*").alias("runs"), F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("minimiser", "runs").checkpoint())
    tables = (_bit_table(some) for some in (shared, shared.where(F.col("runs") > BUCKET_RUNS)))
    packed = _packed_runs(window, *map(spark.sparkContext.broadcast, tables))
    spans = (texts.mapInArrow(packed, "bucket long, id long, version long, start long, digested boolean, run binary")
             .repartition("bucket").sortWithinPartitions("bucket", "id")
             .mapInArrow(_repeats(window), "id long, version long, first long, end long")
             .groupBy("id", "version").agg(F.collect_list(F.struct("first", "end")).alias("spans")))

    @F.arrow_udf("kept string, n_words long, n_removed long")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, found in batches:
            left = [_without(t.as_py() or b"", s.as_py() or []) for t, s in zip(text, found)]
            kept, words, removed = zip(*left) if left else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(words, pa.int64()),
                                              pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"])

    cleaned = rows.join(spans, ["id", "version"], "left").select(
        "doc", without(F.col("doc").getField(text_column).cast("binary"), "spans").alias("result"))
    return cleaned.select("doc", "result.*")
