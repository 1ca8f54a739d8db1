"""Operators that compare or gather documents, against brute force on small made-up tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import os
import random
import re
import zipfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import license_scan, packing, repeated_passages, simhash, web_archives
from ledgerlens.llm.zip_members import stored_members
from ledgerlens.session import fresh_workspace

RANKS = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("largest", [simhash.LARGEST_BUCKET, 5])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, largest):
    """With few fingerprints allowed in a bucket, large ones are dealt into blocks."""
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000" if largest > 5 else "3")
    pick = random.Random(3)
    prints = []
    for _ in range(60):
        prints.append(pick.getrandbits(64))
        for _ in range(pick.choice([0, 1, 20])):
            near = prints[-1]
            for _ in range(pick.randint(0, 5)):
                near ^= 1 << pick.randrange(64)
            prints.append(near)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    rows = [(7 * i % 1009, value, "x") for i, value in enumerate(signed)]
    odd = [(5000, None, "x"), (None, signed[0], "x"), rows[0]]
    found = simhash.near_duplicates(spark.createDataFrame(rows + odd, "id long, fingerprint long, component string"))
    component = {row.id: row.component for row in found.collect()}
    values = np.array(prints, dtype=np.uint64)
    linked = np.bitwise_count(values[:, None] ^ values) <= 4
    expected = np.array([row[0] for row in rows])
    for _ in rows:
        expected = np.array([expected[near].min() for near in linked])
    assert [component[row[0]] for row in rows] == expected.tolist()
    assert (component[5000], component[None]) == (5000, expected[0])
    assert simhash.near_duplicates(found.limit(0)).collect() == []
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_one_large_bucket_is_shared_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", 200)
    pick = random.Random(9)
    prints = [pick.getrandbits(63) for _ in range(1_500)]
    prints += [value ^ 1 << pick.randrange(63) for value in prints[:500]]
    probes = spark.createDataFrame([(0, 0, value, i) for i, value in enumerate(prints)],
                                   "mask long, value long, fingerprint long, first long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    links = simhash._links(probes, 4)
    shared = links.withColumn("task", F.spark_partition_id()).select("task").distinct().count()
    found = {frozenset(row) for row in links.collect()}
    for name in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled"):
        spark.conf.unset(name)
    assert found == {frozenset((i, 1_500 + i)) for i in range(500)} and shared > 1


def test_probes_cover_every_pair_within_the_distance():
    pick = random.Random(1)
    together = np.full((64, 64), 0.25)
    np.fill_diagonal(together, 0.5)
    for n in (100, 10**6, 10**9):
        masks = simhash.probe_masks(together * n, n, 4)
        for _ in range(2_000):
            difference = sum(1 << bit for bit in pick.sample(range(64), 4))
            assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("most", [10_000, 2])
def test_repeated_windows_equal_brute_force(spark, monkeypatch, most):
    """With few runs allowed in a bucket, windows of frequent minimisers travel on their own."""
    monkeypatch.setattr(repeated_passages, "BUCKET_RUNS", most)
    pick = random.Random(5)
    passages = [" ".join(pick.choices("abcdefgh", k=pick.randint(5, 40))) for _ in range(12)]
    rows = [(i, "\n".join(pick.choices(passages, k=pick.randint(0, 5)))) for i in pick.sample(range(1000), 150)]
    rows += [(2000, None), (2001, ""), (2002, "a " * 3000), (2003, "a " * 3000)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string")
    first: dict[tuple, int] = {}
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            first[window] = min(first.get(window, doc), doc)
    expected = {}
    for doc, text in rows:
        words = (text or "").split()
        covered = {j for i in range(len(words) - 19) if first[tuple(words[i:i + 20])] < doc for j in range(i, i + 20)}
        expected[doc] = (" ".join(w for i, w in enumerate(words) if i not in covered), len(words), len(covered))
    found = repeated_passages.remove_repeats(docs, window=20).collect()
    assert {row.doc.doc_id: (row.kept, row.n_words, row.n_removed) for row in found} == expected
    unnamed = spark.createDataFrame([(None, rows[0][1])], "doc_id long, text string")
    assert repeated_passages.remove_repeats(unnamed, window=20).first().n_removed == 0
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []


def test_packing_is_gapless_and_meets_the_bound(spark):
    pick = np.random.default_rng(1)
    lengths = np.minimum(pick.geometric(1 / 30, 4_000), 100)
    _, _, room = packing.best_fit_decreasing(lengths, 100)
    assert len(room) == packing.fewest_sequences(lengths, 100)
    assert packing.fewest_sequences(np.array([60, 60, 60, 40]), 100) == 3
    texts = [None, "", "word " * 300, "word " * 300] + ["a b c " * int(n) for n in pick.integers(0, 40, 200)]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(None, "x", 1)],
                                 "doc_id long, text string, piece int")
    placed = packing.pack_documents(docs, RANKS, capacity=100).toPandas()
    ordered = placed.sort_values(["sequence_id", "offset"])
    ends = (ordered.offset + ordered.length).groupby(ordered.sequence_id)
    assert (ordered.offset == ends.shift(fill_value=0)).all() and ends.max().max() <= 100
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 100) + 1
    cut = placed[placed.id == 2]
    assert cut.sort_values("piece").length.tolist()[1:] == [100] * (len(cut) - 1)
    assert packing.pack_documents(docs.limit(0), RANKS).collect() == []


def test_license_places_equal_a_plain_search(spark):
    pick = random.Random(1)
    words = ["mit", "license", "apache", "general", "public", "x", "MIT", "License,", "é", "\n", "LicenKe", "İ"]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(0, 300)))) for i in range(100)]
    rows += [(200, None), (201, ""), (202, "Licensed under CC BY-NC 4.0."), (203, "mit der license"), rows[0]]
    found = {row.id: row for row in license_scan.scan(
        spark.createDataFrame([(*row, 1) for row in rows], "id long, text string, labels int")).collect()}
    capitals = {letter: letter + 32 for letter in range(65, 91)}
    for doc, text in rows:
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(capitals))
        places = [(i, t.label) for t in license_scan.PHRASES for i in range(len(plain))
                  if plain[i:i + len(t.words.split())] == t.words.split()]
        starts = [place for place, _ in places]
        row = found[doc]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(plain), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
    assert (found[202].labels, found[202].score, found[203].labels) == ("cc-by-nc", 1.0, "")


def test_long_templates_are_found(spark):
    """A made-up notice of 100 words, standing word for word at several places in a text."""
    notice = " ".join(f"term{i}" for i in range(100))
    templates = (*license_scan.PHRASES, license_scan.Template("long", notice), license_scan.Template("whole", notice, True))
    rows = [(before, "x " * before + notice + " y" * 70) for before in (0, 31, 99, 150)] + [(999, "x " * 500)]
    found = license_scan.scan(spark.createDataFrame(rows, "id long, text string"), templates).collect()
    assert {row.id: (row.labels, row.first_word) for row in found} == {
        **{before: ("long,whole", before) for before in (0, 31, 99, 150)}, 999: ("", None)}


class InMemory(io.BytesIO):
    def size(self) -> int:
        return len(self.getvalue())

    def read_at(self, nbytes: int, offset: int) -> bytes:
        return self.getvalue()[offset:offset + nbytes]


def test_members_are_located_without_extraction():
    file = InMemory()
    with zipfile.ZipFile(file, "w") as archive:
        for i in range(3):
            with archive.open(f"é{i}", "w", force_zip64=True) as member:
                member.write(b"content %d" % i)
        archive.comment = b"a comment"
    assert [file.read_at(m.size, m.offset) for m in stored_members(file)] == [b"content 0", b"content 1", b"content 2"]
    many = InMemory()
    with zipfile.ZipFile(many, "w") as archive:
        for i in range(65_600):  # more members than the plain directory can count
            archive.writestr(f"{i}", b"")
    assert len(stored_members(many)) == 65_600


def test_archived_pages_come_back(spark):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "é" * 100_000, "a\r\n\r\nb"]
    rows = [(i, f"http://x.test/{i} é\n", text, "x") for i, text in enumerate(html)] + [(None, None, "<p>one</p>", "x")]
    pages = spark.createDataFrame(rows, "id long, url string, html string, refers_to string").withColumn(
        "payload", F.col("html").cast("binary"))
    archives = web_archives.write_archives(pages, fresh_workspace(spark, "test-archives"), "2026-01-21T00:00:00Z")
    found = {row.id: row for row in web_archives.read_archives(archives).collect()}
    for doc, _, text, _ in rows:
        payload = (text or "").encode()
        assert found[doc].payload_bytes == len(payload)
        assert found[doc].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[doc].payload in (payload, None)
    assert {doc: row.refers_to for doc, row in found.items() if row.record_type == "revisit"} == {2: 0, 4: 3}


def test_archives_hold_all_parts_of_a_package(spark):
    rows = [(1, "http://www.b.test:80/x y?q=1", b"<p>one</p>"), (2, "http://a.test", b"<p>one</p>"), (3, "http://[", None),
            (4, None, b"")]
    pages = spark.createDataFrame(rows, "id long, url string, payload binary").coalesce(1)
    archive, records = web_archives.write_archives(pages, fresh_workspace(spark, "test-package"), "2026-01-21T00:00:00Z").first()
    assert records == 4
    with zipfile.ZipFile(archive.removeprefix("file:")) as package:
        described = json.loads(package.read("datapackage.json"))
        assert json.loads(package.read("datapackage-digest.json"))["hash"] == (
            "sha256:" + hashlib.sha256(package.read("datapackage.json")).hexdigest())
        assert {part["path"] for part in described["resources"]} == {
            "archive/data.warc.gz", "indexes/index.cdxj", "pages/pages.jsonl"}
        for part in described["resources"]:
            content = package.read(part["path"])
            assert (part["bytes"], part["hash"]) == (len(content), "sha256:" + hashlib.sha256(content).hexdigest())
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        index = package.read("indexes/index.cdxj").decode().splitlines()
        listed = [json.loads(line) for line in package.read("pages/pages.jsonl").decode().splitlines()]
    assert index == sorted(index)
    found = {key: json.loads(entry)["mime"] for key, stamp, entry in (line.split(" ", 2) for line in index)}
    assert found == {"test,b)/x%20y?q=1": "text/html", "test,a)/": "warc/revisit", "http://[": "text/html", "": "warc/revisit"}
    assert {page["id"]: page["url"] for page in listed[1:]} == {
        "<urn:page:1>": "http://www.b.test:80/x%20y?q=1", "<urn:page:2>": "http://a.test", "<urn:page:3>": "http://[", "<urn:page:4>": ""}


def test_near_duplicates_are_dropped_row_by_row(spark):
    pick = random.Random(8)
    one, two, three = (" ".join("".join(pick.choices("etaoinshr", k=6)) for _ in range(200)) for _ in range(3))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (4, two), (None, one)]
    path = f"{fresh_workspace(spark, 'rows')}/docs"
    clashing = [F.lit("x").alias(name) for name in ("file", "row", "place", "component", "fingerprint")]
    spark.createDataFrame(rows, "doc_id long, text string").select("*", *clashing).repartition(3).write.parquet(path)
    left = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(path), "")
    assert left.columns == ["doc_id", "text", "file", "row", "place", "component", "fingerprint"]
    assert sorted((tuple(row)[:2] for row in left.collect()), key=str) == sorted([(1, one), (2, two), (3, three), (None, one)], key=str)


def test_pipeline_keeps_clean_documents(spark, sf001):
    result = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0.5 * docs.count() < result.select("doc_id").distinct().count() < docs.count()
