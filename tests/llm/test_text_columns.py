"""Operators that work on one text at a time, on odd texts and against plain versions."""

from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe, chunk_fingerprints, packing, quality_classifier, quality_rules, queries
from ledgerlens.llm.html_blocks import blocks
from ledgerlens.llm.labelled_pages import MARK, labelled_pages
from ledgerlens.llm.main_text import main_text, main_text_of, trained_field
from ledgerlens.llm.pretokens import SPLIT

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = str(FOLDER / "byte_bpe_multi_50k.tiktoken")
PARTS = ["a", " ", "  ", "\n", "the", "'s", "1", "é", "ing", "\t", "　", "!!", "aaaa", "中", "\x85", "\x1f", "<|endoftext|>"]


def random_texts(count: int) -> list[str]:
    """Made-up texts that mix words with white space and symbols of all kinds."""
    pick = random.Random(1)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(count)] + ["ab" * 30_000, "x " * 30_000]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """NULL, empty, blank, repeated and very long texts, beside columns that clash with results."""
    texts = [None, "", " \n ", "one two", "one two", "long text " * 50_000]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "id long, text string, ids string, kept string")


def test_byte_bpe_equals_the_merges(spark, odd_rows):
    lines = (line.split() for line in Path(RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(data): int(rank) for data, rank in lines}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.ByteBpe(ranks)
    for text in random_texts(3_000):
        ids = vocabulary.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()
    ids = odd_rows.select("text", byte_bpe.encode(F.col("text"), RANKS).alias("packed"))
    for row in ids.select("text", byte_bpe.decode(F.col("packed"), RANKS).alias("back")).collect():
        assert row.back == (row.text or "").encode()
    assert ids.limit(0).collect() == []
    both = odd_rows.select("text", byte_bpe.round_trip(F.col("text"), RANKS).alias("both")).select("text", "both.*")
    assert sorted((row.ids, row.decoded) for row in both.collect()) == sorted(
        (row.packed, (row.text or "").encode()) for row in ids.collect())
    assert both.limit(0).collect() == []


def test_pieces_have_the_ids_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoder = packing._encoder((FOLDER / "byte_bpe_50k.tiktoken").read_bytes())
    for text in random_texts(2_000):
        assert np.frombuffer(encoder.encode_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_fingerprints_survive_edits(spark, odd_rows):
    pick = random.Random(2)
    text = " ".join("".join(pick.choices("abcdefg", k=6)) for _ in range(2_000)).encode()
    assert b"".join(chunk_fingerprints.chunks(text)) == text
    one, moved, other = map(chunk_fingerprints.fingerprint_of, (text, b"new start " + text, text[::-1]))
    assert chunk_fingerprints.containment_of(one, moved) > 0.98
    assert chunk_fingerprints.containment_of(one, other) < 0.02
    prints = odd_rows.select(chunk_fingerprints.fingerprint(F.col("text")).alias("p"))
    found = [row.p for row in prints.collect()]
    assert found[:2] == ["", ""] and found[3] == found[4]
    shares = prints.select(chunk_fingerprints.containment(F.col("p"), F.lit(found[3]))).collect()
    assert [row[0] for row in shares][:5] == [0.0, 0.0, 0.0, 1.0, 1.0]


def test_quality_rules_count_and_judge(spark, odd_rows):
    pick = random.Random(3)
    prose = " ".join("".join(pick.choices("etaoinshr", k=pick.randint(1, 9))) for _ in range(400))
    noise = " ".join(base64.b64encode(pick.randbytes(30)).decode() for _ in range(200))
    texts = {"prose": (prose, True), "noise": (noise, False), "same": ("again and " * 200, False),
             "short": ("a b c", False), "half bad": (prose + " " + "x" * 20_000, False)}
    compressor = quality_rules.zstandard.ZstdCompressor(level=3)
    for name, (text, kept) in texts.items():
        assert quality_rules.judge(text.encode(), compressor)[6] is kept, name
    counts = quality_rules.judge("é# b\n\né# b\n c a b a b a".encode(), compressor)[:6]
    assert counts == (10, 12, 2, 1, 5, True)
    rows = odd_rows.select(quality_rules.verdict(F.col("text")).alias("v")).select("v.*").collect()
    assert [row.n_words for row in rows] == [0, 0, 0, 2, 2, 100_000] and not any(row.kept for row in rows)


def test_compression_limits_part_good_from_bad(spark, sf01):
    limits = queries.rule_limits(spark, sf01)
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    unseen = docs.join(labels.where(queries.is_held_out() | (F.col("quality") == 0)), "doc_id")
    rows = unseen.select("quality", quality_rules.verdict(F.col("text"), limits).alias("v")).where("not v.base_failed").collect()
    good, bad = ([row.v.kept for row in rows if row.quality == quality] for quality in (1, 0))
    assert len(good) > 40 and sum(good) >= 0.97 * len(good)
    assert len(bad) > 15 and sum(bad) < 0.5 * len(bad)
    pick = random.Random(5)
    compressor = quality_rules.zstandard.ZstdCompressor(level=3)
    for size in (700, 1_000, 5_000, 20_000, 200_000):  # made-up encoded text, in words of twelve characters
        noise = " ".join(base64.b64encode(pick.randbytes(9)).decode() for _ in range(size // 13 + 1)).encode()
        for used in (limits, quality_rules.GENERAL):
            assert quality_rules.judge(noise, compressor, used)[5:7] == (False, False), size


def test_classifier_tells_shouting_from_prose(spark, odd_rows):
    pick = random.Random(4)

    def text(good: bool) -> str:
        words = ["".join(pick.choices("etaoinshr", k=pick.randint(1, 9))) for _ in range(60)]
        return " ".join(words if good else [word.upper() + "!!" for word in words])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(None, None, None), (900, None, 1)], "doc_id long, text string, quality int")
    model = quality_classifier.train(docs, docs.where("doc_id < 200 or doc_id = 900"))
    held_out = docs.where("doc_id between 200 and 300").select("quality", quality_classifier.score(F.col("text"), model))
    assert all((score >= 0.5) == (quality == 1) for quality, score in held_out.collect())
    assert all(0 <= row[0] <= 1 for row in odd_rows.select(quality_classifier.score(F.col("text"), model)).collect())
    assert quality_classifier.train(docs, docs.limit(0)).score("any") == 0.5


def test_classifier_learns_from_every_labelled_text(spark):
    """Each made-up word is in three of 12,000 texts, all good or all bad, so a part of the texts would not tell."""
    docs = spark.range(12_000).selectExpr("id as doc_id", "cast(id % 4000 % 2 as int) as quality",
                                          "translate(cast(10000 + id % 4000 as string), '0123456789', 'abcdefghij') as text")
    model = quality_classifier.train(docs, docs)
    words = docs.where("doc_id < 4000").select("text", "quality").collect()
    assert sum((model.score(row.text) >= 0.5) == (row.quality == 1) for row in words) > 0.9 * len(words)


def test_classifier_hashes_only_labelled_texts(spark, monkeypatch):
    """A twentieth of the made-up texts has labels, one of them two; ids are of different types."""
    hashed, cells = spark.sparkContext.accumulator(0), quality_classifier.cells

    def counted(text: str) -> np.ndarray:
        hashed.add(1)
        return cells(text)

    docs = spark.range(4_000).selectExpr("id as doc_id", "if(id % 40 = 0, 'BUY 1 NOW', 'a calm line') as text")
    labels = spark.range(0, 4_000, 20).selectExpr("cast(id as int) as doc_id", "cast(id % 40 > 0 as int) as quality")
    with monkeypatch.context() as patch:
        patch.setattr(quality_classifier, "cells", counted)
        model = quality_classifier.train(docs, labels.union(labels.where("doc_id = 20")))
    assert hashed.value == 200
    assert model.score("BUY 1 NOW") < 0.5 < model.score("a calm line")


def test_classifier_knows_a_rare_class_in_every_group(spark):
    """Made-up texts: 3 of 2,000 are bad, fewer than there are groups."""
    docs = spark.range(2_000).selectExpr("id as doc_id", "cast(id >= 3 as int) as quality",
                                         "if(id < 3, 'BUY 1 NOW', 'a calm line') as text")
    model = quality_classifier.train(docs, docs, group=100)
    assert model.score("BUY 1 NOW") < 0.5 < model.score("a calm line")


@pytest.mark.parametrize("page, texts", [
    ("<p>So <math><semantics><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow>"
     "<annotation encoding='tex'>a=b^2</annotation></semantics></math> holds.<p>Next", ["So a=b2 holds.", "Next"]),
    ("<p>One <math><mi>x</mi><p>Two", ["One x", "Two"]),
    ("<div>One<svg><path d='M0'><text>icon</div><p>Two<p>Three", ["One", "Two", "Three"]),
    ("<p>One<object data='a'>none<p>Two<object>none</object><p>Three", ["One", "Two", "Three"]),
    ("<p>One<svg><svg><text>a</text></svg><text>b</text></svg><p>Two", ["One", "Two"]),
    ("<p>One<svg>a", ["One"]),
    ("<p title=it's fine>Hello<p title='a > b' class=\"c > d\">there<a href=x'y\">!</a>", ["Hello", "there!"]),
    ("<p>One<noscript>off<p>Two<noscript>no</noscript><p>Three", ["One", "Three"]),
    ("<p>One<template><b>off</b><div>Two", ["One", "Two"]),
    ("<p>One<script>var a = '<p>b'", ["One"]),
])
def test_formulas_and_unclosed_drawings_keep_the_text(page, texts):
    assert [block.text for block in blocks(page)] == texts


def test_elements_below_the_deepest_level_close_themselves():
    deep = "<footer>" + "<div>" * 600 + "a" + "</div>" * 600 + "<p>b</p></footer><p>c"
    assert [(block.text, any(e.tag == "footer" for e in block.around)) for block in blocks(deep)] == [
        ("a", True), ("b", True), ("c", False)]


def test_limits_move_with_the_number_of_good_texts():
    pick = random.Random(12)
    good = [[2.0 ** pick.uniform(9, 13), pick.gauss(0.45, 0.01), *(pick.gauss(0.5, 0.01) for _ in range(3))] for _ in range(300)]
    widths = []
    for count in (0, 1, 20, 60, 99, 100, 300):
        limits = quality_rules.fit_limits(good[:count])
        widths.append(limits.chunk.highest - limits.chunk.lowest)
        assert all(limits.allow(2_000, ratio) for ratio in (0.44, 0.45, 0.46))
        assert not limits.allow(2_000, 0.80)
    assert widths[0] > widths[1] > widths[2] > widths[-1]
    book = [[2.0 ** 20, 0.45, *[0.7] * 500]]  # one long text of another kind
    assert quality_rules.fit_limits(good + book).chunk.highest < 0.6


def test_limits_are_fitted_to_all_good_texts(spark):
    """One good text of 5,000 is far longer than the others; the limits reach up to its length, whatever its id."""
    ids = spark.range(5_000).withColumnRenamed("id", "doc_id")
    for last in (F.xxhash64("doc_id"), F.col("doc_id")):
        long = ids.orderBy(last.desc()).first()[0]
        words = F.transform(F.sequence(F.lit(1), F.when(F.col("doc_id") == long, 5_000).otherwise(60)),
                            lambda at: F.substring(F.sha2(F.concat_ws(" ", "doc_id", at), 256), 1, 5))
        docs = ids.select("doc_id", F.array_join(words, " ").alias("text"))
        limits = quality_rules.learn_limits(docs, ids.withColumn("quality", F.lit(1)))
        assert abs(limits.lengths[-1] - np.log2(5_000 * 6)) < 0.1


def test_main_text_on_pages_it_was_not_trained_on(spark):
    right = total = 0
    for page in labelled_pages(100, seed=5):
        found = blocks(page)
        labels = trained_field().decode([block._replace(text=block.text.lstrip(MARK)) for block in found])
        right += sum(block.text.startswith(MARK) == label for block, label in zip(found, labels))
        total += len(found)
    assert right / total > 0.98
    page = ("<title>t</title><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n <b>two</b>.<p>Three."
            "</article><script>x='<p>'</script><footer>&copy; Me</footer>")
    assert main_text_of(page, trained_field()) == "A & B\nOne two.\nThree."
    pages = spark.createDataFrame([(None,), ("",), ("<a " * 20_000,), ("<div>" * 5_000 + "x",), ("<!-- open",)], "html string")
    assert [row[0] for row in pages.select(main_text(F.col("html"))).collect()][:2] == ["", ""]
