"""Rules that drop texts which repeat themselves or do not read like language.

Besides word, symbol and repetition counts, the rules look at how well a text
compresses.  Prose lands in a narrow band of zstandard ratios; text that
repeats itself falls below it, and encoded or random bytes lie above it.
Short texts compress less well, so the band depends on the length.  Where it
lies also depends on the languages and sources of a corpus, so it is fitted to
texts of that corpus that are known to be good.  Chunks of a fixed size are
measured too, since a long text can hide a bad half behind its mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
#: A text fails when more than this share of its words lies in repeated three-word windows.
MAX_REPEATED = 0.5
SYMBOLS = b"#*$%&|<>"


class Band(NamedTuple):
    """Allowed compressed size divided by size, for texts of less than ``below`` bytes."""

    below: float
    lowest: float
    highest: float


#: Bands for lengths without known good texts: wide enough for prose of any kind, too low for base64.
BANDS = (Band(400, 0.35, 0.87), Band(800, 0.28, 0.80), Band(1_600, 0.28, 0.76), Band(6_400, 0.22, 0.72),
         Band(float("inf"), 0.18, 0.70))
CHUNK_BYTES = 2_048
CHUNK_BAND = Band(float("inf"), 0.18, 0.74)
#: A text fails when more than this share of its whole chunks lies outside the chunk band.
MAX_ODD_CHUNKS = 1 / 3

#: Good texts of similar length whose spread is taken together, at least.  With fewer in all, limits lie between the fitted
#: and the general ones, nearer to the fitted ones the more texts there are.
GROUP = 100
MOST_GROUPS = 40
#: Good texts are counted by length and ratio in steps this fine: a part of a doubling of the length, a part of the ratio.
LENGTH_STEPS, RATIO_STEPS = 32, 1_000
#: What a text weighs; its chunks share it.
WEIGHT = 1_000_000_000
#: Fitted limits lie this many times as far from the median as the outermost hundredth of the good texts.
#: Rare words raise the ratio a little and encoded bytes by far, so there is more room above.
ROOM_BELOW, ROOM_ABOVE = 1.5, 2.25

SCHEMA = pa.schema([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()),
    ("ratio", pa.float64()), ("odd_chunks", pa.float64()),
])


class Limits(NamedTuple):
    """Allowed ratios: between the curves where they reach, by ``BANDS`` for other lengths."""

    lengths: np.ndarray  # binary logarithms, ascending
    lowest: np.ndarray
    highest: np.ndarray
    chunk: Band

    def allow(self, size: int, ratio: float) -> bool:
        length = np.log2(size)
        if len(self.lengths) and self.lengths[0] <= length <= self.lengths[-1]:
            return bool(np.interp(length, self.lengths, self.lowest) <= ratio
                        <= np.interp(length, self.lengths, self.highest))
        band = general_band(size)
        return band.lowest <= ratio <= band.highest


def general_band(size: float) -> Band:
    return next(band for band in BANDS if size < band.below)


GENERAL = Limits(np.empty(0), np.empty(0), np.empty(0), CHUNK_BAND)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    code = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    pair = np.unique(code[:-2] * len(seen) + code[1:-1], return_inverse=True)[1]
    _, window, count = np.unique(pair * len(seen) + code[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= repeated
    return int(covered.sum())


def fails_base(words: list[bytes], repeated: int) -> bool:
    return len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, list[float]]:
    """Ratios of the whole text and of each of its whole chunks."""
    if not text:
        return 1.0, []
    return len(compressor.compress(text)) / len(text), [
        len(compressor.compress(text[i:i + CHUNK_BYTES])) / CHUNK_BYTES
        for i in range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]


def _spread(ratios: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    order = np.argsort(ratios)
    share = np.cumsum(weights[order])
    low, middle, high = np.interp([0.01, 0.5, 0.99], share / share[-1], ratios[order])
    return middle - ROOM_BELOW * (middle - low), middle + ROOM_ABOVE * (high - middle)


def fit_limits(measured: list[list[float]]) -> Limits:
    """Limits around good texts, each given as its size, its ratio and the ratios of its chunks."""
    texts = np.array([[np.log2(row[0]), row[1], 1] for row in measured]).reshape(-1, 3)
    chunks = np.array([[chunk, 1 / (len(row) - 2), 1] for row in measured for chunk in row[2:]]).reshape(-1, 3)
    return fit_counted(texts, chunks)


def fit_counted(texts: np.ndarray, chunks: np.ndarray) -> Limits:
    """Limits around good texts that have been counted.

    ``texts`` has rows of (binary logarithm of the size, ratio, number of
    texts), ``chunks`` rows of (ratio, weight, number of chunks).  A cubic in
    the logarithm follows the ratios, and groups of texts of similar length
    tell how far they spread around it.  The chunks of a text weigh as much as
    one text together, so that a few books do not outweigh the rest.
    """
    if not len(texts):
        return GENERAL
    length, ratio, count = texts.T
    total = count.sum()
    terms = int(min(4, 1 + 4 * total // GROUP))
    centre = np.average(length, weights=count)
    powers = np.vander(length - centre, terms)
    root = np.sqrt(count)
    curve = np.linalg.lstsq(powers * root[:, None], ratio * root, rcond=None)[0]
    # Texts of one length stay together: a length belongs to the group that its middle text falls into.
    steps, step = np.unique(length, return_inverse=True)
    held = np.bincount(step, weights=count)
    group = ((np.cumsum(held) - held / 2) * min(MOST_GROUPS, max(1, total // GROUP)) // total)[step]
    members = [group == number for number in np.unique(group)]
    middles = [np.average(length[member], weights=count[member]) for member in members]
    below, above = zip(*(_spread((ratio - powers @ curve)[member], count[member]) for member in members))
    lengths = np.linspace(steps[0], steps[-1], 100)
    expected = np.vander(lengths - centre, terms) @ curve
    general = np.array([general_band(2 ** at)[1:] for at in lengths])

    def known(fitted: np.ndarray | float, otherwise: np.ndarray | float, number: float) -> np.ndarray | float:
        share = min(1, number / GROUP)
        return share * fitted + (1 - share) * otherwise

    of_chunks = _spread(chunks[:, 0], chunks[:, 1]) if len(chunks) else CHUNK_BAND[1:]
    return Limits(lengths, known(expected + np.interp(lengths, middles, below), general[:, 0], total),
                  known(expected + np.interp(lengths, middles, above), general[:, 1], total),
                  Band(float("inf"), *(float(known(fitted, otherwise, chunks[:, 2].sum()))
                                       for fitted, otherwise in zip(of_chunks, CHUNK_BAND[1:]))))


def learn_limits(docs: DataFrame, labels: DataFrame) -> Limits:
    """Limits fitted to all texts labelled as good.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, quality) with 1 for good
    texts.  Texts that fail the other rules are left out.  The executors
    measure and count the texts, so that what is fitted has a bounded size,
    however many there are.  Texts are measured before they meet their labels:
    only the measures are shuffled.
    """
    good = labels.where("doc_id is not null and quality = 1").select("doc_id").distinct()

    @F.arrow_udf("array<array<long>>")
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """For the text and each of its chunks: length step (NULL for a chunk), ratio step and weight."""
        compressor = zstandard.ZstdCompressor(level=3)

        def measure(text: bytes) -> list[list[int | None]]:
            words = text.split()
            if fails_base(words, repeated_words(words)):
                return []
            ratio, chunks = compression(text, compressor)
            return [[round(np.log2(len(text)) * LENGTH_STEPS), round(ratio * RATIO_STEPS), WEIGHT],
                    *([None, round(chunk * RATIO_STEPS), WEIGHT // len(chunks)] for chunk in chunks)]

        for texts in batches:
            yield pa.array([measure(text.as_py() or b"") for text in texts], pa.list_(pa.list_(pa.int64())))

    measured = docs.select("doc_id", measures(F.col("text").cast("binary")).alias("measured")).join(good, "doc_id")
    cell = F.col("cell")
    counted = (measured.select(F.explode("measured").alias("cell"))
               .groupBy(cell[0].alias("length"), cell[1].alias("ratio"))
               .agg(F.count(F.lit(1)).alias("number"), F.sum(cell[2]).alias("weight")).collect())
    texts = [[row.length / LENGTH_STEPS, row.ratio / RATIO_STEPS, row.number] for row in counted if row.length is not None]
    chunks = [[row.ratio / RATIO_STEPS, row.weight / WEIGHT, row.number] for row in counted if row.length is None]
    return fit_counted(np.array(sorted(texts)).reshape(-1, 3), np.array(sorted(chunks)).reshape(-1, 3))


def judge(text: bytes, compressor: zstandard.ZstdCompressor, limits: Limits = GENERAL) -> tuple:
    """One row of ``SCHEMA`` for one text."""
    words = text.split()  # bytes split at ASCII white space only
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = repeated_words(words)
    base_failed = fails_base(words, repeated)
    ratio, chunks = compression(text, compressor)
    odd_chunks = sum(not limits.chunk.lowest <= chunk <= limits.chunk.highest for chunk in chunks) / max(1, len(chunks))
    kept = not base_failed and limits.allow(len(text), ratio) and odd_chunks <= MAX_ODD_CHUNKS
    return (len(words), len(b"".join(words).decode(errors="replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, base_failed, kept, ratio, odd_chunks)


def verdict(text: Column, limits: Limits = GENERAL) -> Column:
    """Counts and verdict of a text as a struct; ``kept`` tells whether all rules pass.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line.  NULL counts as the empty
    text, which has no words and is not kept.
    """
    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, kept boolean, ratio double, odd_chunks double")
    def verdicts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            rows = [judge(text.as_py() or b"", compressor, limits) for text in texts]
            columns = zip(*rows) if rows else [[] for _ in SCHEMA]
            yield pa.StructArray.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, SCHEMA)], fields=list(SCHEMA))

    return verdicts(text.cast("binary"))
