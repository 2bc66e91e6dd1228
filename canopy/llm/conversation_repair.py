"""Cheapest repair of conversations whose turns are missing, repeated, cut short or out of order.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns by turns, ending with the assistant.  Edits, in the order in
which they are tried, are D to delete a turn, I to insert an empty user or
assistant turn, K to keep a turn, and R to make it the user's or assistant's.
``cheapest_edits`` finds the cheapest ones by iterative-deepening A*.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COST = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED_COST = 5  # of a truncated turn that isn't deleted
WHITE = " \t\n\v\f\r"

# What was written last: nothing, the system, the user or the assistant; and what may follow.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_MAY_FOLLOW = {_NOTHING: "su", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_AT_END = [0, 2 * COST["I"], COST["I"], 0]  # cost of what is missing after the last turn, by what was written last
_BLOCK = 8  # turns


def _edits(turn: str, last: int) -> tuple[tuple[str, int, int, int], ...]:
    """Edits possible at a turn, in order: letter, cost, turns consumed, and what is then written last."""
    made = _AFTER[_MAY_FOLLOW[last][-1]]  # the role that an inserted or changed turn must have
    insert = ("I", COST["I"], 0, made)
    if not turn:
        return (insert,)
    found = [("D", COST["D"], 1, last), insert]
    if turn != "-":
        more = TRUNCATED_COST if turn.isupper() else 0
        if turn.lower() in _MAY_FOLLOW[last]:
            found.append(("K", COST["K"] + more, 1, _AFTER[turn.lower()]))
        found.append(("R", COST["R"] + more, 1, made))
    return tuple(found)


_EDITS = {turn: [_edits(turn, last) for last in range(4)] for turn in ["", *"suaoSUAO-"]}


def _first_path(turns: str, least: list[list[int]], at: int, last: int, settled: int) -> list[str] | None:
    """Depth-first search from a state within the cost that it needs at least.

    A state that fails gets a higher least cost, so it isn't entered again
    without the means.  The search ends where ``least`` is ``settled``.
    """
    path, open_states = [], [(at, last, least[at][last], iter(_EDITS[turns[at : at + 1]][last]))]
    while open_states:
        at, last, budget, edits = open_states[-1]
        for letter, cost, step, then in edits:
            if cost + least[at + step][then] <= budget:
                path.append(letter)
                at += step
                if at == settled or (at == len(turns) and not _AT_END[then]):
                    return path
                open_states.append((at, then, budget - cost, iter(_EDITS[turns[at : at + 1]][then])))
                break
        else:
            least[at][last] = min(cost + least[at + step][then] for _, cost, step, then in _EDITS[turns[at : at + 1]][last])
            open_states.pop()
            if path:
                path.pop()
    return None


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a repair and its edits; of several, those first in ASCII order.

    ``turns`` has a letter per turn: s, u, a or o for the role (system, user,
    assistant, other), in upper case if the turn is truncated, and - if it must go.
    Costs are bounded from below by the deletions still due, and the bound rises
    until a path keeps within it.  Long conversations are searched from the
    back first, some turns at a time, so that what failed there bounds the search before it.
    """
    if not turns:
        return 0, ""
    least, settled = [list(_AT_END) for _ in range(len(turns) + 1)], len(turns)
    while settled:
        start, bound = max(settled - _BLOCK, 0), min(least[settled])
        for at in range(settled - 1, start - 1, -1):
            bound += COST["D"] * (turns[at] == "-" or turns[at].isupper())
            least[at] = [bound] * 4
        for last in range(4 if start else 0):
            while _first_path(turns, least, start, last, settled) is None:
                pass
        settled = start
    while (path := _first_path(turns, least, 0, _NOTHING, -1)) is None:
        pass
    return least[0][_NOTHING], "".join(path)


def _written(edits: str, turns: str) -> list[dict]:
    """The turns that the edits leave: the number of the old turn (None: inserted) and its new role (None: its own)."""
    rows, at, last = [], 0, _NOTHING
    for letter in edits:
        step, then = next((step, then) for x, _, step, then in _EDITS[turns[at : at + 1]][last] if x == letter)
        if letter != "D":
            rows.append({"place": at + 1 if step else None, "role": None if letter == "K" else _ROLES[then]})
        at, last = at + step, then
    return rows


_REPAIR = "struct<cost:long,audit:string,written:array<struct<place:int,role:string>>>"


def _repair(codes: pa.Array) -> pa.Array:
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()),
                      ("written", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))])
    found = []
    for turns in codes.to_pylist():
        cost, edits = cheapest_edits(turns)
        found.append({"cost": cost, "audit": edits, "written": _written(edits, turns)})
    return pa.array(found, kind)


def _count(condition: Column) -> Column:
    return F.count_if(condition).cast("long")


def inspect_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place`` (from 1), ``fault`` and two flags.

    Turns are taken by turn, role and text, nulls first.  A fault is ``blank``,
    ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (the
    text doesn't end with . ! or ?), whichever applies first.  ``illegal`` tells
    that the turn can't follow the one before it, ``new_turn`` that its number isn't that one's.
    Null roles and texts are empty.  Rows with a null id form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    said = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (F.when(said == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    before = F.lag(F.left("role", F.lit(1))).over(by_turn)
    return (rows.withColumns({
        "place": F.row_number().over(by_turn),
        "illegal": before.isNotNull() & ~F.concat(before, F.left("role", F.lit(1))).isin("su", "ua", "au"),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by_turn))})
        .withColumn("fault", fault))


def audit_conversations(inspected: DataFrame) -> DataFrame:
    """One row per conversation of ``inspect_turns``: its faults, the cost and edits of its cheapest repair, and ``written``.

    Of each turn only a number and a letter are brought together in one task.
    """
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda x: x.code), "")
    per = inspected.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(_count(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")),
        _count(F.col("illegal")).alias("illegal"), codes.alias("codes"))
    repaired = per.withColumn("repair", F.arrow_udf(_repair, _REPAIR)("codes"))
    return repaired.select(*[c for c in per.columns if c != "codes"], "repair.*")


def repaired_turns(inspected: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), role and text."""
    written = audits.select(F.col("conv_id").alias("id"), F.posexplode("written").alias("position", "new"))
    old = inspected.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    return (written.join(old, written.id.eqNullSafe(old.conv_id) & (F.col("new.place") == old.place), "left")
            .select(F.col("id").alias("conv_id"), "position", F.coalesce("new.role", "old_role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))
