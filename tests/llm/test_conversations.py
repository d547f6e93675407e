"""Repair of conversations against a search through every list of edits."""
import random
import re
from itertools import product

from plumeline.llm.conversations import cheapest_edits, repair_conversations


def _every_repair(turns):
    """The least ``(cost, audit)`` over all edits with at most two new turns in a place."""
    best = None
    new = [[""], *(list(map("".join, product("ua", repeat=n))) for n in (1, 2))]
    inserts = [text for group in new for text in group]

    def go(at, cost, audit, roles):
        nonlocal best
        for added in inserts:
            price, edits, written = cost + 5 * len(added), audit + "I" * len(added), roles + added
            if best and price > best[0]:
                continue
            if at == len(turns):
                if re.fullmatch("(s?(ua)+)?", written):
                    best = min(best or (price, edits), (price, edits))
                continue
            turn, short = turns[at].lower(), 5 * turns[at].isupper()
            go(at + 1, price + 2, edits + "D", written)
            if turn != "-":
                go(at + 1, price + short, edits + "K", written + turn)
                for role in "ua":
                    go(at + 1, price + 1 + short, edits + "R", written + role)

    go(0, 0, "", "")
    return best


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(5)
    for turns in ["", "s", "-", "U", "uaua", "suaua", *("".join(rng.choices("suauaxUA-", k=rng.randint(1, 5))) for _ in range(150))]:
        cost, audit, sources, roles = cheapest_edits(turns)
        assert (cost, audit) == _every_repair(turns), turns
        left = "".join((role or turns[source - 1])[0].lower() for source, role in zip(sources, roles))
        assert re.fullmatch("(s?(ua)+)?", left)


def test_long_conversation():
    cost, audit, *_ = cheapest_edits("s" + "ua" * 5000 + "u")
    assert (cost, audit) == (2, "K" * 10001 + "D")


def test_faults_and_repairs(spark):
    # Made-up chat turns, some of them damaged on purpose.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two. \n"), (2, 5, "user", None),
        (3, None, None, "Who?"), (3, 4, "assistant", "Me"), (None, None, "user", " \t"),
        (4, 1, "tool", "A."), (4, 2, "tool", "B.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as cost")
    found = {r.conv_id: r for r in repair_conversations(turns.repartition(3)).collect()}
    read = lambda key: (*found[key][1:8], [tuple(t) for t in found[key].repaired])
    assert read(1) == (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")])
    assert read(2) == (3, 1, 1, 0, 3, 5, "KDRD", [("user", "One."), ("assistant", "Two. \n")])
    assert read(3) == (0, 0, 0, 1, 1, 4, "DD", [])
    assert read(4) == (0, 0, 0, 0, 1, 2, "RR", [("user", "A."), ("assistant", "B.")])
    assert read(None) == (0, 1, 0, 0, 0, 2, "D", [])
    assert repair_conversations(turns.limit(0)).count() == 0
