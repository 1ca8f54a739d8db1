"""From raw documents to packed training sequences in five stages.

Each stage takes what the one before kept, and its result is written before
the next one starts, so that a lost executor repeats one stage at most.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import packing, quality_classifier, quality_rules, repeated_passages, simhash
from ledgerlens.llm.queries import GOOD, quality_model, rule_limits, tokenizer_file
from ledgerlens.session import ensure_checkpoint_dir, fresh_workspace
from ledgerlens.sources.tables import table_path


def keep_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules: too short, repetitive or incompressible ones.

    NULL and empty texts are too short; copies of a row share its verdict.
    """
    return docs.where(quality_rules.verdict(docs["text"], rule_limits(spark, root)).getField("kept"))


def keep_by_score(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, fitted to the labelled ones under ``root``, scores as bad.

    A NULL text scores like an empty one; copies of a row share its score.
    """
    return docs.where(quality_classifier.score(docs["text"], quality_model(spark, root)) >= GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id; rows with a NULL id stay.

    ``docs`` is read from Parquet files.  A row is known by its place in them,
    so ids may repeat: texts that differ are judged apart, and of equal rows one stays.
    """
    ensure_checkpoint_dir(spark)
    place = "place"
    while place in docs.columns:
        place += "_"
    located = docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(place))
    prints = located.where("doc_id is not null").select(
        F.struct("doc_id", F.col(place).alias("place")).alias("at"),
        simhash.fingerprint(docs["text"], shingle=4).alias("fingerprint")).checkpoint()
    groups = simhash.near_duplicates(prints.select(F.col("fingerprint").alias("id"), "fingerprint").distinct(), distance=4)
    # Copies are one row each before they meet, so a large group costs no more than a small one.
    firsts = prints.groupBy("fingerprint").agg(F.min("at").alias("at")).join(groups.select("fingerprint", "component"), "fingerprint")
    kept = firsts.groupBy("component").agg(F.min("at").alias("at")).select(F.col("at.place").alias(place))
    dropped = prints.select(F.col("at.place").alias(place)).join(kept, place, "left_anti")
    return located.join(dropped, place, "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; other texts keep their layout.

    Rows with a NULL text or id stay as they are, and so do copies that share an id.
    """
    left = repeated_passages.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("doc.text"))
    replaced = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept").cast("long"))
                .otherwise(F.col("doc.n_chars"))}
    return left.select(*(replaced.get(name, F.col("doc").getField(name)).alias(name) for name in docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document's pieces a place in sequences of 2048 tokens.

    NULL and empty texts are one piece that holds the separator; rows that repeat an id are packed each on its own.
    """
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_score),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    folder = fresh_workspace(spark, "corpus")
    result = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, result, root).write.parquet(path)
        result = spark.read.parquet(path)
    return result
