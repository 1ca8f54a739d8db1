"""License notices in texts, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and every block is compared
with a table of license templates: short phrases whose words must all stand in
order, and notices that a block must contain to a large part.  Only words of
the templates matter.  They are ordered by how often they occur in all texts,
rarest first, and blocks meet a template only through its rarest words: a block
that has none of them cannot reach the threshold.  What meets is narrowed by
the number of template words in the block and by the position of the first
common word, then counted exactly.  Everything is expressed in DataFrame
functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

#: Words between the starts of two blocks at least.  A block is twice as long, so that each template lies whole in one.
STRIDE = 32
#: Share of a notice's distinct words that a block must contain.  Shorter notices must be complete.
CONTAINED, SHORT = 0.8, 10


class Template(NamedTuple):
    label: str
    words: str
    is_phrase: bool = False


PHRASES = (Template("mit", "mit license", True), Template("apache", "apache license", True),
           Template("gpl", "general public license", True))

#: Opening words of common license notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files"),
    Template("apache", "licensed under the apache license version 2 0"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("gpl", "licensed under the gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of "
                    "the gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
)


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all non-ASCII characters, A-Z in lower case.

    ``lower`` would also turn the Kelvin sign into a plain k, so that sign is
    replaced by another letter first.  Other non-ASCII letters may change
    case, which no template has.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _template_table(docs: DataFrame, templates: tuple[Template, ...]) -> tuple[DataFrame, list[str]]:
    """Templates with a row for each word of their prefix, and all template words, rarest first."""
    vocabulary = sorted({word for template in templates for word in template.words.split()})
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("word")).where(F.col("word").isin(vocabulary))
              .groupBy("word").count().collect())
    times = {row[0]: row[1] for row in counts}
    ordered = sorted(vocabulary, key=lambda word: (times.get(word, 0), word))
    rows = []
    for number, template in enumerate(templates):
        distinct = sorted(set(template.words.split()), key=ordered.index)
        complete = template.is_phrase or len(distinct) < SHORT
        needed = len(distinct) if complete else math.ceil(CONTAINED * len(distinct))
        for position, word in enumerate(distinct[:len(distinct) - needed + 1]):
            rows.append((number, template.label, template.words.split(), template.is_phrase, distinct, needed,
                         position, word))
    return docs.sparkSession.createDataFrame(
        rows, "template int, label string, words array<string>, is_phrase boolean, distinct_words array<string>, "
              "needed int, position int, word string"), ordered


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Every block of a text that contains a template, with the places of phrases.

    ``docs`` has (id, text); other columns are ignored.  Returns (id, version,
    template, label, is_phrase, containment, places): ``version`` is a hash of
    the text, which tells rows apart that repeat an id; ``places`` lists the
    first words of a phrase, counted from 0 in the text, each in one block
    only, and is empty for notices.  NULL and empty texts have no words.  The
    result is a checkpoint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("id", "text")
    table, ordered = _template_table(docs, templates)
    prefixes = [row[0] for row in table.select("word").distinct().collect()]
    hold = _literal(prefixes)
    stride = max(STRIDE, *(len(template.words.split()) for template in templates))

    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(stride))
        parts = F.transform(starts, lambda at: F.struct(at.alias("start"), F.slice(words, at + 1, 2 * stride).alias("block")))
        return F.filter(parts, lambda part: F.arrays_overlap(part["block"], hold))

    # As the argument of a lambda the words are split once for each text, not once for each block.
    parts = F.flatten(F.transform(F.array(words_of(F.col("text"))), cut))
    # array_intersect keeps the order of its first argument: the block's template words, rarest first.
    blocks = docs.select("id", F.xxhash64("text").alias("version"), F.inline(parts)).withColumn(
        "known", F.array_intersect(_literal(ordered), F.col("block")))
    met = (blocks.withColumn("word", F.explode(F.array_intersect("known", hold)))
           .join(F.broadcast(table), "word")
           .where(F.size("known") >= F.col("needed"))
           .where(F.least(F.size("distinct_words") - F.col("position"),
                          F.size("known") - F.array_position("known", F.col("word")) + 1) >= F.col("needed")))
    common = F.array_intersect("distinct_words", F.col("known"))
    places = F.filter(F.sequence(F.lit(0), F.least(F.size("block"), F.lit(stride)) - 1),
                      lambda at: F.slice("block", at + 1, F.size("words")) == F.col("words"))
    return (met.withColumn("common", common)
            .where(F.size("common") >= F.col("needed"))
            .where(F.col("word") == F.element_at("common", 1))  # of several common prefix words, the first counts
            .select("id", "version", "template", "label", "is_phrase",
                    (F.size("common") / F.size("distinct_words")).alias("containment"),
                    F.when(F.col("is_phrase"), F.transform(places, lambda at: at + F.col("start")))
                    .otherwise(F.array().cast("array<int>")).alias("places"))
            .where(~F.col("is_phrase") | (F.size("places") > 0))
            .distinct().checkpoint())


def scan(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """One row for each text with the licenses found in it.

    ``docs`` has (id, text).  Returns (id, n_words, n_base, first_word,
    last_word, base_labels, labels, score).  ``n_base`` counts the places of
    phrases, ``first_word`` and ``last_word`` are the smallest and largest
    start among them (NULL without any).  ``labels`` adds those of notices.
    Both label lists are distinct, sorted and joined by commas.  ``score`` is
    the highest containment of a template, 0 without one.
    """
    found = find_licenses(docs, templates).groupBy("id", "version").agg(
        F.sum(F.size("places")).alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("is_phrase"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("containment").alias("score"))
    texts = docs.select("id", F.xxhash64("text").alias("version"),
                        F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return texts.join(found, ["id", "version"], "left").select(
        "id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        *(F.coalesce(F.array_join(F.array_sort(name), ","), F.lit("")).alias(name) for name in ("base_labels", "labels")),
        F.coalesce("score", F.lit(0.0)).alias("score"))
