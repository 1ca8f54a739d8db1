"""How much the sources of a corpus differ in their vocabulary, language by language.

Each task counts terms in Arrow: texts are lower-cased, split, encoded by a
dictionary and grouped by hash, so that only one row for each source and term
of a task is shuffled.  The terms that enough documents of a language have are
dealt to shards, each a matrix of terms by sources.  A shard adds its part to
the distance of every two sources and puts forward the terms by which a source
stands out most.  Shares of a term are whole billionths, so that all sums are
exact and do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

#: Terms are runs of ASCII letters and characters beyond ASCII; this is what lies between them.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text split at a time, and rows of counts that a task merges before it passes them on.
SLICE, MERGED = 1 << 23, 1 << 20
#: Cells (terms by sources) of one shard.
CELLS = 1 << 21
GROUP = ["lang", "source", "term"]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows that hold about ``SLICE`` bytes of text each, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(batch)]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def _count(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every term in each (lang, source); a NULL term marks the pair itself."""
    lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
    words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), pattern=BETWEEN)
    terms = pc.list_flatten(words).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(words), "term": terms.indices})
    in_text = found.group_by(["row", "term"]).aggregate([([], "count_all")])
    rows = in_text["row"]
    counts = pa.table({"lang": lang.indices.take(rows), "source": source.indices.take(rows), "term": in_text["term"],
                       "n": in_text["count_all"]}).group_by(GROUP).aggregate([("n", "sum"), ("n", "count")])
    named = pa.table({"lang": lang.dictionary.take(counts["lang"]), "source": source.dictionary.take(counts["source"]),
                      "term": terms.dictionary.take(counts["term"]), "occurrences": counts["n_sum"],
                      "documents": counts["n_count"]})
    named = named.filter(pc.not_equal(named["term"], ""))  # left where a text begins or ends with no term
    pairs = pa.table({"lang": batch["lang"], "source": batch["source"]}).group_by(["lang", "source"]).aggregate([])
    none = pa.array(np.zeros(len(pairs), dtype=np.int64))
    return pa.concat_tables([named, pairs.append_column("term", pa.nulls(len(pairs), pa.string()))
                             .append_column("occurrences", none).append_column("documents", none)])


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(GROUP).aggregate([("occurrences", "sum"), ("documents", "sum")])
    return merged.rename_columns([*GROUP, "occurrences", "documents"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: list[pa.Table] = []
    for batch in batches:
        for part in _slices(batch):
            counts.append(_count(part))
            if sum(map(len, counts)) > MERGED:
                counts = [_merge(counts)]
                if len(counts[0]) > MERGED // 2:
                    yield from counts.pop().to_batches(max_chunksize=10_000)
    if counts:
        yield from _merge(counts).to_batches(max_chunksize=10_000)


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``floor(10**9 * part / whole)``, exact for wholes below 9 * 10**15 and parts up to the whole."""
    share = np.zeros(np.broadcast_shapes(part.shape, whole.shape), dtype=np.int64)
    for _ in range(3):
        digits, part = np.divmod(part * 1000, whole)
        share = share * 1000 + digits
    return share


def divergence(docs: DataFrame, in_documents: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """Distance of every two sources of a language and the terms that set a source apart from its language.

    ``docs`` has the columns ``lang``, ``source`` and ``text``; NULL counts as
    an empty string in each, other columns are ignored.  Terms count in a
    language if at least ``in_documents`` of its documents have them, each
    with ``smoothing`` occurrences on top.  The result has the columns
    ``lang, source, part, item, value, rank``.  Part ``pair`` has each other
    source of the language as item and the summed difference of all shares as
    value; it is 0 in a language without terms.  Part ``term`` has the ``top``
    terms whose share in the source exceeds that in the language the most.
    Ties rank by item.  An empty table gives an empty result.

    A task holds sources by sources of one language, as many numbers as the
    result has rows for it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = texts.mapInArrow(_partial_counts,
                               "lang string, source string, term string, occurrences long, documents long")
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    kept = by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "occurrences")).alias("counts"), F.sum("documents").alias("documents")).where(
        (F.col("documents") >= in_documents) | F.col("term").isNull()).drop("documents").checkpoint()

    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("term").alias("terms"))
    heads = totals.join(sizes, "lang").checkpoint()
    widest = heads.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0]
    shards = (widest or 0) // CELLS + 1

    def compare(counts: pa.Table, head: pa.Table) -> pa.Table:
        head, counts = head.sort_by("source"), counts.sort_by("term")
        sources, terms = head["source"].combine_chunks(), counts["term"].combine_chunks()
        lists = counts["counts"].combine_chunks()
        cells = pc.list_flatten(lists)
        width = len(sources)
        held = np.zeros((len(terms), width), dtype=np.int64)
        held[pc.list_parent_indices(lists), pc.index_in(cells.field("source"), sources)] = cells.field("occurrences")
        total, extra = head["total"].to_numpy(), smoothing * head["terms"].to_numpy()
        shares = 1 + billionths(held + smoothing, total + extra)
        in_lang = 1 + billionths(held.sum(axis=1) + smoothing, total.sum() + extra[:1])
        rows: list[pa.Table] = []

        def add(at: int, part: str, items: pa.Array, values: np.ndarray) -> None:
            rows.append(pa.table({"lang": head["lang"].slice(0, 1).take(np.zeros(len(items), dtype=np.int64)),
                                  "source": sources.take(np.full(len(items), at)),
                                  "part": np.full(len(items), part), "item": items, "value": values}, schema=RESULT))

        for at in range(width):
            others = np.flatnonzero(np.arange(width) != at)
            add(at, "pair", sources.take(others), np.abs(shares - shares[:, at:at + 1]).sum(axis=0)[others])
            above = shares[:, at] - in_lang
            outstanding = np.flatnonzero((held[:, at] > 0) & (above > 0))
            first = outstanding[np.argsort(-above[outstanding], kind="stable")[:top]]
            add(at, "term", terms.take(first), above[first])
        return pa.concat_tables(rows) if rows else RESULT.empty_table()

    shard = F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard")
    parts = kept.where("term is not null").select("lang", shard, "term", "counts").groupBy("lang", "shard").cogroup(
        heads.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
        .groupBy("lang", "shard")).applyInArrow(compare, "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .select("*", F.row_number().over(order).alias("rank")).where((F.col("part") == "pair") | (F.col("rank") <= top)))


RESULT = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
                    ("value", pa.int64())])
