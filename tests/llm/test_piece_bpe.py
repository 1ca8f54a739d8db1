"""SentencePiece encoding and decoding against the library of that name."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import piece_bpe

MODEL = str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
PARTS = [" ", "  ", "     ", "a", "the", "ing", "1", "12", "é", "é", "\n", "\t", "\x00", "▁", "🦙", "中", "...", "aaaa", "<s>"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return piece_bpe.PieceBpe(Path(MODEL).read_bytes())


def test_ids_equal_those_of_the_library(library, vocabulary):
    pick = random.Random(4)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 40))) for _ in range(4_000)]
    for text in [*texts, "ab" * 20_000, " " * 5_000, "word " * 20_000]:
        ids = vocabulary.encode(text)
        assert ids.tolist() == library.encode(text)
        assert vocabulary.decode(ids) == library.decode(ids.tolist())


def test_any_ids_decode_as_in_the_library(library, vocabulary):
    pick = random.Random(5)
    for _ in range(4_000):
        ids = [pick.choice([0, 1, 2, pick.randrange(3, 259), pick.randrange(259, 32_000)]) for _ in range(pick.randrange(9))]
        assert vocabulary.decode(np.array(ids, dtype=np.int32)) == library.decode(ids)


def test_odd_rows(spark, library):
    texts = [None, "", " \n ", "one two", "one two", "long text " * 50_000]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "id long, text string, ids string, decoded string")
    both = rows.select("id", "text", piece_bpe.round_trip(F.col("text"), MODEL).alias("both")).select("id", "text", "both.*")
    found = both.orderBy("id").collect()
    assert [row.ids for row in found] == library.encode([t or "" for t in texts])
    assert [row.decoded for row in found] == [t or "" for t in texts]
    ids = rows.select("id", piece_bpe.encode(F.col("text"), MODEL).alias("ids"))
    assert [row.ids for row in ids.orderBy("id").collect()] == [row.ids for row in found]
    back = ids.select("id", piece_bpe.decode(F.when(F.col("id") > 0, F.col("ids")), MODEL).alias("back"))
    assert [row.back for row in back.orderBy("id").collect()] == [t or "" for t in texts]
    assert both.limit(0).collect() == []
