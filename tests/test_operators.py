"""Building blocks against brute force on generated rows (including NULLs and ties)."""

from __future__ import annotations

import datetime as dt
import random
from ledgerlens.operators.patterns import skew_safe_join


def _first_come(pairs, candidates):
    taken, accepted = set(), set()
    for b in sorted(candidates):
        keys = {k for bb, k in pairs if bb == b}
        if keys & taken:
            continue
        accepted.add(b)
        taken |= keys
    return accepted


def test_skew_safe_join_equals_a_plain_join(spark):
    facts = [(i, None if i % 50 == 0 else 7 if i % 3 else i % 40) for i in range(2000)]  # key 7 holds two thirds
    fact = spark.createDataFrame(facts, "i long, k long")
    dim = spark.createDataFrame([(k, f"d{k}") for k in [*range(30), 7, None]], "k long, d string")
    for how in ("inner", "left"):
        got, plain = (sorted(map(str, df.select("i", "k", "d").collect()))
                      for df in (skew_safe_join(fact, dim, "k", how), fact.join(dim, "k", how)))
        assert got == plain
    assert skew_safe_join(fact.limit(0), dim, "k").count() == 0
