"""Structure of conversations: faults are counted and mended with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. Every way to mend one is a path through a lattice: a node is the number of turns used so
far and the role of the last turn written, an edge is one edit. Two Dijkstra searches, from the
start and from the end, share the work. They stop once no cheaper or equal path can be left, so
every cheapest path crosses from one search to the other. Among those paths the one whose audit,
the list of edits, comes first in ASCII order is taken.

What an edit costs depends on a turn's role and fault alone, so the search sees one letter per
turn and the texts never leave Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
#: What the last turn written was: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: A new or renamed turn after each of them: the only role that may follow and can be written.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {(NOTHING, "s"): SYSTEM} | {(last, "ua"[new == ASSISTANT]): new for last, new in _NEXT.items()}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

Node = tuple[int, int]


def _edits(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """``(letter, cost, next node)`` of every edit possible at a node.

    A turn is ``s``, ``u`` or ``a`` by its role, ``x`` for any other, in upper case if its text
    is cut short, and ``-`` if it must go.
    """
    used, last = node
    if used < len(turns):
        turn, short = turns[used].lower(), 5 * turns[used].isupper()
        if turn != "-":
            if (last, turn) in _KEPT:
                yield "K", short, (used + 1, _KEPT[last, turn])
            yield "R", 1 + short, (used + 1, _NEXT[last])
        yield "D", 2, (used + 1, last)
    yield "I", 5, (used, _NEXT[last])


def _edits_into(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """The same edges the other way: ``(letter, cost, node it comes from)``."""
    for used in (node[0] - 1, node[0]):
        for last in range(4):
            if used >= 0:
                yield from ((edit, cost, (used, last)) for edit, cost, to in _edits(turns, (used, last)) if to == node)


def cheapest_edits(turns: str) -> tuple[int, str, list[int], list[str | None]]:
    """``(cost, audit, sources, roles)`` of the cheapest way to mend a conversation.

    ``sources`` has the number of the original turn behind each turn that is left, from 1, or 0
    for a new one; ``roles`` has the role given to it, or ``None`` where it keeps its own.
    """
    ends = {(len(turns), NOTHING): 0, (len(turns), ASSISTANT): 0}
    reached = ({(0, NOTHING): 0}, dict(ends))
    heaps = ([(0, (0, NOTHING))], sorted((0, node) for node in ends))
    settled: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    least = float("inf")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        least = min(least, cost + reached[1 - side].get(node, least))
        for _, price, other in (_edits, _edits_into)[side](turns, node):
            if cost + price < reached[side].get(other, float("inf")):
                reached[side][other] = cost + price
                heappush(heaps[side], (cost + price, other))

    # The cost still to come: known behind the crossings, and before them on cheapest paths.
    rest = ends | settled[1]
    waiting = list(rest)
    while waiting:
        node = waiting.pop()
        for _, price, before in _edits_into(turns, node):
            if before not in rest and settled[0].get(before, least + 1) + price + rest[node] == least:
                rest[before] = price + rest[node]
                waiting.append(before)

    node, audit, sources, roles = (0, NOTHING), [], [], []
    while node[0] < len(turns) or rest[node]:
        edit, _, after = min(e for e in _edits(turns, node) if e[2] in rest and e[1] + rest[e[2]] == rest[node])
        audit.append(edit)
        if edit != "D":
            sources.append(0 if edit == "I" else after[0])
            roles.append(None if edit == "K" else _ROLES[after[1]])
        node = after
    return int(least), "".join(audit), sources, roles


def _mend(turns: pd.Series) -> pd.DataFrame:
    mended = {each: cheapest_edits(each) for each in turns.unique()}
    return pd.DataFrame(list(turns.map(mended)), columns=["cost", "audit", "sources", "roles"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored, a null role or
    text is one space, and rows without a ``conv_id`` form one conversation. Rows are read by
    ``turn``, those without one first, then by role and text. A turn has at most one fault:

    * ``blank``: nothing but white space;
    * ``duplicate``: an earlier turn has the same role and text;
    * ``truncated``: the last character is no full stop, exclamation or question mark.

    ``gaps`` counts the missing turn numbers and ``illegal`` the neighbours that may not follow
    each other. Edits are Keep (0), Rerole to user or assistant (1), Delete (2; blank and
    duplicate turns must go) and Insert of an empty user or assistant turn (5); a truncated
    turn that stays adds 5. ``audit`` lists their initials and ``repaired`` holds ``role, text``
    of the turns that are left, none if all had to go. A conversation is one value of the
    result, so the turns of one meet in one task.
    """
    text = F.coalesce("text", F.lit(" "))
    seen = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    trimmed = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(trimmed == "", "blank").when(F.col("_copy") > 1, "duplicate").when(
        ~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    # Dealt by conversation once; the search for copies and the grouping keep that order.
    marked = seen.repartition("conv_id").withColumn("_copy", F.row_number().over(alike)).withColumn(
        "fault", fault).withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(
            F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    mend = F.pandas_udf(_mend, "cost long, audit string, sources array<int>, roles array<string>")
    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    whole = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "_copy", "letter"))).alias("_turns"))
    initials = F.transform("_turns", lambda turn: F.substring(turn["role"], 1, 1))
    neighbours = F.zip_with(initials, F.slice(initials, 2, F.size("_turns")), lambda one, other: F.concat(one, other))
    mended = whole.withColumn(
        "illegal", F.size(F.filter(neighbours, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")).withColumn(
        "_mended", mend(F.array_join(F.transform("_turns", lambda turn: turn["letter"]), "")))
    source = lambda number: F.get("_turns", number - 1)
    repaired = F.zip_with("_mended.sources", "_mended.roles", lambda number, role: F.struct(
        F.coalesce(role, source(number)["role"]).alias("role"),
        F.coalesce(source(number)["text"], F.lit("")).alias("text")))
    return mended.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_mended.cost",
                         "_mended.audit", repaired.alias("repaired"))
