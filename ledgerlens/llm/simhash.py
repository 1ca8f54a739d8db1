"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints are compared by a generalised pigeonhole search.  The 64 bits are
dealt into parts, with correlated bits in the same part.  Each part gets a
threshold: two fingerprints within the maximum distance must agree up to the
threshold in at least one part if the thresholds, plus one each, add up to the
distance plus one.  Thresholds may differ and a part may be left out; dynamic
programming picks them so that the expected number of comparisons and probes
is smallest for the number of fingerprints at hand.  Fingerprints that share a
probe are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import component_of
from ledgerlens.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
#: Cost of shuffling one probe, in comparisons of two fingerprints.
PROBE_COST = 200
#: Cells of one block of pairwise comparisons, 8 bytes each.
BLOCK = 1 << 21
#: Fingerprints that one task compares in one bucket.
LARGEST_BUCKET = 1 << 14


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    starts = [0, *ends[:-1]]
    width = min(shingle, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[start:end - 1], SEED)
                       for start, end in zip(starts, ends[width - 1:])], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Every shingle of consecutive words counts as often as it occurs; a text
    with fewer words is one shingle.  NULL and texts without words give 0.
    """
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return simhash(text.cast("binary"))


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, summed over one task's rows."""
    together = np.zeros((BITS, BITS))
    for batch in batches:
        for i in range(0, batch.num_rows, 1 << 16):
            values = batch.column(0).slice(i, 1 << 16).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            together += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()),
                                      pa.array(together.ravel().astype(np.int64))], ["cell", "n"])


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of about equal size, each next to the bits it correlates with."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for size in (len(part) for part in np.array_split(np.arange(BITS), parts)):
        group = [free.pop(0)]
        while len(group) < size:
            nearest = max(free, key=lambda bit: related[bit, group].sum())
            free.remove(nearest)
            group.append(nearest)
        groups.append(group)
    return groups


def part_costs(agree: np.ndarray, n: int, distance: int) -> list[float]:
    """Expected cost of a part for the thresholds -1 (left out) up to the distance.

    ``agree`` has the chance that two fingerprints agree, bit by bit.  A
    threshold t leaves out t bits at a time; the chances that the others agree
    add up to a coefficient of the product of (agree + x).
    """
    ways = np.array([1.0])
    for chance in agree:
        ways = np.convolve(ways, [chance, 1.0])
    probes = np.array([1.0])
    for _ in agree:
        probes = np.convolve(probes, [1.0, 1.0])
    return [0.0] + [n * n / 2 * ways[t] + n * PROBE_COST * probes[t] for t in range(min(distance, len(agree)) + 1)]


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds whose sum, plus one for each part, is the distance plus one."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for step, more in enumerate(part):
                if used + step <= distance + 1 and cost + more < reached.get(used + step, (np.inf,))[0]:
                    reached[used + step] = (cost + more, [*chosen, step - 1])
        best = reached
    return best[distance + 1]


def probe_masks(together: np.ndarray, n: int, distance: int) -> list[int]:
    """Bit masks under which any two fingerprints within the distance agree at least once."""
    share = np.diag(together) / n
    plans = []
    for parts in range(1, 2 * (distance + 1)):
        groups = group_bits(together, n, parts)
        agree = [share[group] ** 2 + (1 - share[group]) ** 2 for group in groups]
        if sum(len(group) + 1 for group in groups) > distance:
            cost, thresholds = allocate([part_costs(a, n, distance) for a in agree], distance)
            plans.append((cost, groups, thresholds))
    _, groups, thresholds = min(plans, key=lambda plan: plan[0])
    return [sum(1 << bit for bit in group if bit not in left_out)
            for group, threshold in zip(groups, thresholds) if threshold >= 0
            for left_out in combinations(group, threshold)]


def _near(some: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Which of the others lie within the distance of any of some."""
    found = np.zeros(len(others), dtype=bool)
    step = max(1, BLOCK // max(1, len(others)))
    for i in range(0, len(some), step):
        left = np.flatnonzero(~found)
        if not len(left):
            break
        for j in range(0, len(left), BLOCK):
            part = left[j:j + BLOCK]
            found[part] = (np.bitwise_count(some[i:i + step, None] ^ others[part]) <= distance).any(axis=0)
    return found


def link_bucket(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join what is near in one bucket: a position and those reached from it.

    Every fingerprint is reached once and then left alone, so the links never
    outnumber the fingerprints and a dense group costs few comparisons.
    """
    rest = np.arange(len(prints))
    while len(rest) > 1:
        root, frontier, rest = rest[0], rest[:1], rest[1:]
        while len(frontier) and len(rest):
            near = _near(prints[frontier], prints[rest], distance)
            frontier, rest = rest[near], rest[~near]
            if len(frontier):
                yield root, frontier


LINKS = "a long, b long, mask long, value long"


def _bucket_links(distance: int, largest: int | None = None):
    """Links (a, b) between the ids of a bucket.

    A bucket of more than ``largest`` rows is passed on instead: ``a`` and
    ``b`` are then a fingerprint and its id, and mask and value are set.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (mask, value, print, id) come sorted by mask and value; the last bucket waits for the next batch."""
        waiting = np.empty((0, 4), dtype=np.int64)
        names = ["a", "b", "mask", "value"]

        def passed_on(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in (2, 3, 0, 1)], names)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            left, right = [], []
            edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(rows)]
            for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                prints, ids = rows[start:end, 2].view(np.uint64), rows[start:end, 3]
                if len(prints) ** 2 <= BLOCK:
                    close = np.bitwise_count(prints[:, None] ^ prints) <= distance
                    some = np.flatnonzero(close.sum(axis=1) > 1)
                    prints, ids = prints[some], ids[some]
                for root, reached in link_bucket(prints, distance):
                    left.append(np.full(len(reached), ids[root]))
                    right.append(ids[reached])
            none = [np.empty(0, dtype=np.int64)]
            a, b = (pa.array(np.concatenate(none + ends)) for ends in (left, right))
            return pa.RecordBatch.from_arrays([a, b, pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int64())], names)

        pending: list[np.ndarray] = []
        too_large: np.ndarray | None = None  # mask and value of a bucket that is being passed on
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            if too_large is not None:
                more = int((rows[:, :2] == too_large).all(axis=1).sum())
                yield passed_on(rows[:more])
                rows = rows[more:]
                if not len(rows):
                    continue
                too_large = None
            if (rows[-1, :2] == rows[0, :2]).all() and (not pending or (pending[-1][-1, :2] == rows[0, :2]).all()):
                pending.append(rows)
                if largest is not None and sum(map(len, pending)) > largest:
                    yield passed_on(np.concatenate(pending))
                    pending, too_large = [], rows[0, :2]
                continue
            rows = np.concatenate([*pending, rows])
            last = len(rows) - int(np.argmax((rows[::-1, :2] != rows[-1, :2]).any(axis=1)))
            yield linked(rows[:last])
            pending = [rows[last:]]
        yield linked(np.concatenate([waiting, *pending]))

    return links


def _links(probes: DataFrame, distance: int) -> DataFrame:
    """Links between all ids that lie within the distance in a common bucket; ``probes`` has (mask, value, print, id).

    The rows of a large bucket are dealt into blocks.  Every two blocks meet in
    a bucket of their own, so that many tasks share the comparisons.
    """
    def search(rows: DataFrame, largest: int | None) -> DataFrame:
        return rows.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(
            _bucket_links(distance, largest), LINKS)

    found = search(probes, LARGEST_BUCKET).checkpoint()
    large = found.where("mask is not null")
    sizes = large.groupBy("mask", "value").agg(F.ceil(F.count(F.lit(1)) / LARGEST_BUCKET).alias("blocks"))
    own, other = F.pmod(F.xxhash64("a"), F.col("blocks")), F.col("other")
    blocks = large.join(sizes, ["mask", "value"]).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = blocks.select(F.xxhash64("mask", "value").alias("mask"),
                          (F.least(own, other) * F.col("blocks") + F.greatest(own, other)).alias("value"), "a", "b")
    return found.where("mask is null").select("a", "b").union(search(pairs, None).select("a", "b"))


def near_duplicates(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Component of every document among fingerprints linked within a distance.

    ``prints`` has (id, fingerprint), both 64-bit integers; other columns are
    ignored.  Returns (id, fingerprint, component), where the component is the
    smallest id that can be reached over links, the document itself included.
    Rows with a NULL fingerprint are linked to nothing; rows with a NULL id
    take the component of their fingerprint and never name one.

    Copies are collapsed to one fingerprint before the search, so a large
    group of equal texts costs one row.  What meets in a bucket is 16 bytes
    for each different fingerprint.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    prints = prints.select("id", "fingerprint").checkpoint()
    different = prints.where("fingerprint is not null and id is not null").groupBy("fingerprint").agg(
        F.min("id").alias("first")).checkpoint()
    n = different.count()
    counts = different.select("fingerprint").mapInArrow(_bit_counts, "cell int, n long")
    together = np.zeros(BITS * BITS)
    for cell, times in counts.groupBy("cell").agg(F.sum("n")).collect():  # 4096 rows at any size
        together[cell] = times
    masks = probe_masks(together.reshape(BITS, BITS), max(1, n), distance)
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    probes = different.select(
        F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("mask"),
                                     F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
                            for k, mask in enumerate(signed)])).alias("probe"), "fingerprint", "first")
    links = _links(probes.select("probe.mask", "probe.value", "fingerprint", "first"), distance)
    components = component_of(links)
    named = different.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component"))
    return prints.join(named, "fingerprint", "left").select(
        "id", "fingerprint", F.coalesce("component", "id").alias("component"))
