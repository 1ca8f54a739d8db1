"""Distances between sources against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import source_divergence
from ledgerlens.llm.source_divergence import billionths, divergence


def plain(rows, in_documents, smoothing, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]+", lambda found: found.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, held in documents.items():
        kept = sorted((term for term, n in held.items() if n >= in_documents), key=str.encode)
        by_source = {source: held for (other, source), held in counts.items() if other == lang}
        everywhere = sum(by_source.values(), Counter())

        def shares(held):
            total = sum(held[term] for term in kept) + smoothing * len(kept)
            return {term: 1 + 10**9 * (held[term] + smoothing) // total for term in kept}

        whole, parts = shares(everywhere), {source: shares(held) for source, held in by_source.items()}
        for source, own in parts.items():
            pairs = [(sum(abs(own[t] - parts[other][t]) for t in kept), other) for other in parts if other != source]
            terms = [(own[t] - whole[t], t) for t in kept if by_source[source][t] and own[t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda item: (-item[0], item[1].encode()))[:limit]
                yield from ((lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1))


def made_up_rows():
    pick = random.Random(6)
    words = ["The", "THE", "house", "Häuser", "été", "x1y", "a-b", "中文", "İ", "ſ", "\x00", "42", "..."]
    rows = [(pick.choice(["en", "de", None, ""]), pick.choice(["web", "Web", "é", None]),
             " ".join(pick.choices(words, k=pick.randint(0, 20)))) for _ in range(300)]
    return rows + [("xx", "only", None), ("xx", "other", "rare"), ("en", "empty", ""), ("en", "web", "house " * 50_000)] + rows[:9]


def test_equals_a_plain_version(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, source string, text string, term string, rank int")
    for in_documents, top in ((5, 3), (1, 50), (1_000, 50)):
        expected = sorted(plain(rows, in_documents, 5, top), key=repr)
        assert sorted(map(tuple, divergence(docs, in_documents, top=top).collect()), key=repr) == expected
    monkeypatch.setattr(source_divergence, "CELLS", 20)  # several shards for each language
    assert sorted(map(tuple, divergence(docs, 5, top=3).collect()), key=repr) == sorted(plain(rows, 5, 5, 3), key=repr)
    assert divergence(docs.limit(0)).collect() == []


def test_tasks_merge_their_counts(spark, monkeypatch):
    rows = made_up_rows()
    batches = spark.createDataFrame(rows, "lang string, source string, text string").select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text"))).toArrow().to_batches(max_chunksize=40)
    whole = source_divergence._merge([pa.Table.from_batches([part]) for part in source_divergence._partial_counts(iter(batches))])
    monkeypatch.setattr(source_divergence, "MERGED", 30)
    monkeypatch.setattr(source_divergence, "SLICE", 100)
    parts = list(source_divergence._partial_counts(iter(batches)))
    assert len(parts) > 1
    merged = source_divergence._merge([pa.Table.from_batches([part]) for part in parts])
    order = [(name, "ascending") for name in source_divergence.GROUP]
    assert merged.sort_by(order) == whole.sort_by(order)


def test_shares_are_exact():
    pick = random.Random(7)
    for _ in range(1_000):
        whole = pick.randrange(1, 9 * 10**15)
        part = pick.randint(0, whole)
        assert billionths(np.array([part]), np.array([whole])).tolist() == [10**9 * part // whole]
