"""A text quality classifier: naive Bayes features under a linear support vector machine.

A text is a set of n-grams.  Each n-gram's indicator is scaled by the log of
how much likelier it is in good texts than in bad ones, and a hinge-loss model
is fitted to these features by dual coordinate descent.  Next to the words
themselves the n-grams cover their shapes, with a sign for a word that repeats
the one before.  Shapes carry over to words and languages that the labelled
texts lack.

N-grams are hashed to a fixed number of cells, so a model has one size however
many texts it learns from.  All labelled texts take part: they are dealt into
groups of bounded size, a model is fitted to each group, and the mean of these
models is the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

#: Labelled texts that one of the averaged models is fitted to, about.
GROUP = 4_000
#: Texts of each class that a group has, about, if there are that many.
LEAST_OF_A_CLASS = 20
#: Cells that n-grams are hashed to: what fits 16 bits.
CELLS = 1 << 16
#: Bits that ids of labelled texts are marked in: 8 MB for any number of ids.
MARKS = 1 << 26
#: Odd factors for the shapes of a word and the two after it, and for the word itself.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
#: Stands for the shape of a word that repeats the one before.
REPEATED = 1
RUNS = regex.compile(r"(\p{Lu}+)|(\p{L}+)|(\p{N}+)")
#: Words whose hashes one Python worker remembers.
REMEMBERED = 50_000


def shape(word: str) -> str:
    """The word with runs of capitals, other letters and digits as A, a and 0; cut after 8 characters."""
    letters = word.rstrip(".,")
    if letters.isalpha():  # most words, and faster than the pattern
        if letters.islower():
            return ("a" + word[len(letters):])[:8]
        if letters[0].isupper() and letters[1:].islower():
            return ("Aa" + word[len(letters):])[:8]
    return RUNS.sub(lambda run: "Aa0"[run.lastindex - 1], word)[:8]


@lru_cache(maxsize=REMEMBERED)
def hashes(word: str) -> int:
    """Checksums of the lower-case word, in the upper 32 bits, and of its shape."""
    return zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(shape(word).encode())


def cells(text: str) -> np.ndarray:
    """Distinct cells of the lower-case words and of the n-grams of one to three word shapes, ascending."""
    words = np.array([hashes(word) for word in text.split()], dtype=np.uint64)
    shapes = words & np.uint64(0xFFFFFFFF)
    shapes[1:][words[1:] == words[:-1]] = REPEATED
    one = shapes * FACTORS[0]
    two = one[:-1] + shapes[1:] * FACTORS[1]
    three = two[:-1] + shapes[2:] * FACTORS[2]
    grams = np.concatenate([(words >> np.uint64(32)) * FACTORS[3], one + FACTORS[1], two + FACTORS[2], three + FACTORS[3]])
    found = np.zeros(CELLS, dtype=bool)
    found[grams >> np.uint64(48)] = True
    return np.flatnonzero(found)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, text: str) -> float:
        return self.bias + float(self.weights[cells(text)].sum())

    def score(self, text: str) -> float:
        """Chance that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.shift, -50, 50))))


def hinge_loss_weights(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float = 1.0,
                       passes: int = 20) -> np.ndarray:
    """Dual coordinate descent for a linear support vector machine with squared hinge loss.

    A row lists the features that are set; a set feature has the value
    ``scale``.
    """
    weights, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    diagonal = [float((scale[row] ** 2).sum()) + 1 / (2 * cost) for row in rows]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            row = rows[i]
            gradient = signs[i] * float(weights[row] @ scale[row]) - 1 + alpha[i] / (2 * cost)
            new = max(0.0, alpha[i] - gradient / diagonal[i])
            if new != alpha[i]:
                weights[row] += (new - alpha[i]) * signs[i] * scale[row]
                alpha[i] = new
    return weights


def _fit_weights(rows: list[np.ndarray], good: np.ndarray, n: int) -> np.ndarray:
    """Weight of each feature's indicator; the last feature is set in every row and stands for the bias."""
    counts = np.ones((2, n))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    log_ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    log_ratio[-1] = 1.0
    return hinge_loss_weights(rows, log_ratio, np.where(good, 1.0, -1.0)) * log_ratio


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton steps with a small penalty."""
    design = np.column_stack([margins, np.ones_like(margins)])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -50, 50)))
        gradient = design.T @ (chance - target) + 1e-3 * curve
        curvature = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        curve -= np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(curve[0]), float(curve[1])


def fit_model(texts: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit a model to the cells of labelled texts of both classes.

    The curve from margins to scores is fitted on margins of texts that the
    weights were not fitted on, in two halves.
    """
    rows = [np.append(text, CELLS) for text in texts]
    margins = np.zeros(len(rows))
    for half in (0, 1):
        inside = np.arange(len(rows)) % 2 == half
        weights = _fit_weights([rows[i] for i in np.flatnonzero(inside)], good[inside], CELLS + 1)
        for i in np.flatnonzero(~inside):
            margins[i] = weights[rows[i]].sum()
    weights = _fit_weights(rows, good, CELLS + 1)
    return Model(weights[:-1], float(weights[-1]), *_calibrate(margins, good))


def _fit_group(rows: pa.Table) -> pa.Table:
    """The numbers of a group's model, zeros left out: weights by cell, then bias, slope and shift."""
    rows = rows.sort_by([("place", "ascending"), ("good", "ascending")])
    model = fit_model([np.frombuffer(text.as_py(), dtype="<u2").astype(np.int64) for text in rows.column("cells")],
                      rows.column("good").to_numpy())
    numbers = np.append(model.weights, model[1:])
    set_ones = np.flatnonzero(numbers)
    return pa.table({"number": set_ones, "value": numbers[set_ones]})


def _mark() -> Column:
    """The bit that stands for a document's id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def _is_marked() -> Column:
    """Whether the id's bit is set in the bitmap ``marks`` of its ``bucket``."""
    place = F.bitmap_bit_position(_mark())
    byte = F.conv(F.hex(F.substring("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (F.bitmap_bucket_number(_mark()) == F.col("bucket")) & (F.getbit(byte, (place % 8).cast("int")) == 1)


def train(docs: DataFrame, labels: DataFrame, group: int = GROUP) -> Model:
    """Fit a model to all labelled texts.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, quality) with 1 for good
    and 0 for bad texts; rows with NULL in either are left out.  Texts are
    dealt into groups of about ``group`` by a hash; those of a very rare class
    go to several groups each, so that none lacks it.  The executors fit the
    groups and add up their models.  With labels of one class only, or none,
    the score is constant.

    A first pass over the ids alone counts the labelled texts and marks their
    ids in a bitmap of fixed size.  Only texts with a marked id are hashed and
    shuffled, as cells; the join with the labels drops the few others that
    share a bit.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("binary")
    def packed_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([cells(text.as_py() or "").astype("<u2").tobytes() for text in texts], pa.binary())

    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    marks = docs.select("doc_id").join(known, "doc_id").groupBy(F.bitmap_bucket_number(_mark()).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_mark())).alias("marks"),
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good")).checkpoint()
    n, n_good = marks.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("n", "n_good"))).first()
    rarer = min(n_good, n - n_good)
    if not rarer:
        return Model(np.zeros(CELLS), 0.0, 0.0, 5.0 if n_good else -5.0 if n else 0.0)
    marked = docs.select("doc_id", "text").join(F.broadcast(marks.select("bucket", "marks")), _is_marked(), "left_semi")
    texts = marked.select("doc_id", packed_cells("text").alias("cells")).join(known, "doc_id").select(
        F.xxhash64("doc_id", "cells").alias("place"), "good", "cells")
    groups = max(1, round(n / group))
    copies = min(groups, -(-groups * LEAST_OF_A_CLASS // rarer))
    is_rarer = F.col("good") == F.lit(n_good == rarer)
    turns = F.sequence(F.lit(0), F.when(is_rarer, copies - 1).otherwise(0))
    dealt = texts.select("*", F.explode(turns).alias("turn")).withColumn(
        "dealt", F.pmod(F.pmod("place", F.lit(groups)) + F.col("turn"), F.lit(groups)))
    total = dealt.groupBy("dealt").applyInArrow(_fit_group, "number long, value double").groupBy("number").agg(
        F.sum("value").alias("value")).toArrow()
    numbers = np.zeros(CELLS + 3)
    numbers[total.column("number").to_numpy()] = total.column("value").to_numpy() / groups
    return Model(numbers[:CELLS], *numbers[CELLS:].tolist())


def score(text: Column, model: Model) -> Column:
    """Chance from 0 to 1 that a text is good; NULL counts as the empty text."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return scores(text)
