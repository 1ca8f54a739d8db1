"""Conversation repair against a plain search over all edits.  All conversations here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from ledgerlens.llm.conversation_repair import cheapest_edits, repair


def plain(signs):
    """Least (cost, audit) by improving every node until nothing changes."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    wanted = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {(i, said): (10**9, "") for i in range(len(signs) + 1) for said in after.values()} | {
        (i, ""): (10**9, "") for i in range(len(signs) + 1)}
    best[len(signs), ""] = best[len(signs), "a"] = (0, "")
    changed = True
    while changed:
        changed = False
        for i, said in sorted(best, reverse=True):
            ways = [(5, "I", (i, wanted[said]))]
            if i < len(signs):
                sign, left_in = signs[i], 5 * signs[i].isupper()
                ways.append((2, "D", (i + 1, said)))
                if sign != "-":
                    ways.append((1 + left_in, "R", (i + 1, wanted[said])))
                    ways += [(left_in, "K", (i + 1, after[said, sign.lower()]))] if (said, sign.lower()) in after else []
            least = min((cost + best[node][0], letter + best[node][1]) for cost, letter, node in ways)
            if least < best[i, said]:
                best[i, said], changed = least, True
    return best[0, ""]


def test_edits_are_the_cheapest_and_first():
    pick = random.Random(8)
    short = map("".join, itertools.chain.from_iterable(itertools.product("suaxSUAX-", repeat=n) for n in range(4)))
    long = ("".join(pick.choices("suauauauaxUA-", k=pick.randint(5, 30))) for _ in range(2_000))
    for signs in itertools.chain(short, long):
        assert cheapest_edits(signs) == plain(signs)


def test_a_very_long_conversation():
    assert cheapest_edits("ua" * 50_000 + "u") == (2, "K" * 100_000 + "D")


def found(spark, rows):
    table = spark.createDataFrame([(*row, "x", 0) for row in rows],
                                  "conv_id long, turn long, role string, text string, audit string, cost int")
    return {row.conv_id: row for row in repair(table).collect()}


def test_faults_and_repairs(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
            (2, 4, "user", "Hello there."), (2, 4, "user", "Hello there."), (2, 7, "user", "Yes."), (2, None, "tool", " \n"),
            (3, None, None, None),
            (4, 1, None, "Alone."), (4, 2, "user", None),
            (5, 1, "user", "cut off in the"), (5, 2, "assistant", "Done!")]
    by_id = found(spark, rows)
    assert by_id.keys() == {1, 2, 3, 4, 5}
    assert (by_id[1].cost, by_id[1].audit, by_id[1].illegal) == (0, "KKK", 0)
    second = by_id[2]
    assert (second.gaps, second.blank, second.duplicate, second.truncated, second.illegal) == (2, 1, 1, 0, 3)
    assert (second.cost, second.audit) == (5, "DKDR")
    assert [tuple(turn) for turn in second.repaired] == [("user", "Hello there."), ("assistant", "Yes.")]
    assert (by_id[3].gaps, by_id[3].cost, by_id[3].audit, by_id[3].repaired) == (0, 0, "", [])
    assert (by_id[4].blank, by_id[4].cost, by_id[4].audit) == (1, 4, "DD")
    assert (by_id[5].truncated, by_id[5].cost, by_id[5].audit) == (1, 4, "DD")
    assert found(spark, []) == {}


def test_repaired_turns_alternate(spark):
    pick = random.Random(9)
    rows = [(conv, pick.choice([None, turn]), pick.choice(["system", "user", "assistant", "tool", "", None]),
             pick.choice(["One.", "Two?", "three", "", None, "long " * 20_000 + "."])) for conv in range(60) for turn in range(pick.randint(1, 12))]
    for row in found(spark, rows).values():
        assert re.fullmatch("(s?(ua)+)?", "".join(turn.role[0] for turn in row.repaired))
