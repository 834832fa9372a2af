"""Repair of conversations whose turns are missing, doubled, cut off or in the wrong role.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, given another role, deleted or inserted,
each at a price, and the cheapest edits that make a conversation sound are
found by dynamic programming over four states: nothing yet, after a system,
after a user and after an assistant turn.

Costs are computed backwards, so that walking forward always tells which edits
still lead to the cheapest end; of several, the first in ASCII order is taken.
Only about the square root of all cost vectors is stored, as checkpoints, and
the ones between are computed anew while walking.

The search sees one letter a turn, never the texts: these stay in a table in
conversation order and meet their edits through a join on the place.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import saved

#: Costs of the edits; TRUNCATED is added where a cut-off turn stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: State after the turn that is due: states 0 to 3 are nothing yet, after system, after user, after assistant.
DUE_STATE = (2, 2, 3, 2)
#: Initial of the role that is due in each state.
DUE = "uuau"
ROLES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 60

#: Faults of a turn, in the order in which they count.
SOUND, BLANK, DUPLICATE, CUT = "-bdt"


def _with_inserts(cost: tuple[int, ...]) -> tuple[int, ...]:
    """Costs when up to two turns may be inserted first; more never pay."""
    one = [INSERT + cost[DUE_STATE[s]] for s in range(4)]
    two = [INSERT + one[DUE_STATE[s]] for s in range(4)]
    return tuple(map(min, cost, one, two))


END = _with_inserts((0, _NEVER, _NEVER, 0))


def _row_edits(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in a state, in ASCII order, as (letter, cost, next state)."""
    edits = [("D", DELETE, state)]
    if fault in (BLANK, DUPLICATE):
        return edits
    more = TRUNCATED if fault == CUT else 0
    if role == "s" and state == 0:
        edits.append(("K", more, 1))
    elif role == DUE[state]:
        edits.append(("K", more, DUE_STATE[state]))
    edits.append(("R", REROLE + more, DUE_STATE[state]))
    return edits


_EDITS = {(r, f): [_row_edits(r, f, s) for s in range(4)] for r in "sua?" for f in (SOUND, BLANK, DUPLICATE, CUT)}


def _before(turn: tuple[str, str], after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn from those after it."""
    return _with_inserts(tuple(min(c + after[t] for _, c, t in edits) for edits in _EDITS[turn]))


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, list[str]]:
    """Cost and edits of each turn, given as (role initial, fault).

    The edits of a turn are capital letters in order: D delete, I insert, K
    keep, R give another role. The initial of the new role follows I and R.
    Inserts stand with the next turn, those at the end with the last one.
    """
    n = len(turns)
    width = math.isqrt(n) + 1
    at_end, cost = {}, END
    for i in range(n - 1, -1, -1):
        if (i + 1) % width == 0 or i == n - 1:
            at_end[i // width] = cost
        cost = _before(turns[i], cost)
    total, state, out = cost[0], 0, []
    for block in range((n + width - 1) // width):
        first, last = block * width, min(n, (block + 1) * width)
        costs = [at_end[block]]
        for i in range(last - 1, first - 1, -1):
            costs.append(_before(turns[i], costs[-1]))
        costs.reverse()
        for i in range(first, last):
            now, after, letters = costs[i - first], costs[i - first + 1], ""
            while True:
                tight = [(e, t) for e, c, t in _EDITS[turns[i]][state] if c + after[t] == now[state]]
                if (not tight or tight[0][0] > "I") and INSERT + now[DUE_STATE[state]] == now[state]:
                    letters += "I" + DUE[state]
                    state = DUE_STATE[state]
                    continue
                edit, following = tight[0]
                letters += edit + (DUE[state] if edit == "R" else "")
                state = following
                break
            out.append(letters)
    while n and state not in (0, 3):
        out[-1] += "I" + DUE[state]
        state = DUE_STATE[state]
    return total, out


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns in conversation order, with their place and what can be told from one turn alone.

    Order: conversation, turn (nulls first), role, text. The place `at` grows
    in that order over the whole table. A null role or text counts as one space.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.filter("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return turns.select(
        F.monotonically_increasing_id().alias("at"),
        *order,
        F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"), 256).alias("digest"),
        F.when(ending == "", BLANK).when(~ending.isin(".", "!", "?"), CUT).otherwise(SOUND).alias("fault"),
    )


def _coded(turns: DataFrame) -> DataFrame:
    """For each conversation the letters of its turns, as runs that start at known places.

    A run holds what one task of the ordered table has of a conversation; inside it places have no gaps.
    """
    # A turn is new if no earlier one says the same. Joined by place, no text of many copies is a hot key.
    new = turns.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when((F.col("fault") != BLANK) & F.col("new").isNull(), DUPLICATE).otherwise(F.col("fault"))
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)
    coded = turns.select("conv_id", "at", "role", "fault").join(new, "at", "left").select("conv_id", "at", letters.alias("code"))
    sorted_codes = F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda x: x["code"])
    runs = coded.groupBy("conv_id", F.shiftright("at", 33).alias("task")).agg(
        F.min("at").alias("start"), F.array_join(sorted_codes, "").alias("codes")
    )
    return runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "codes"))).alias("runs"))


def _repair(codes: pd.Series) -> pd.DataFrame:
    out = []
    for text in codes:
        turns = list(zip(text[::2], text[1::2], strict=True))
        cost, edits = cheapest_edits(turns)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(text[::2], text[2::2], strict=False))
        out.append((cost, illegal, edits))
    return pd.DataFrame(out, columns=["cost", "illegal", "edits"])


def plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of a saved table of ordered turns.

    Columns: conv_id, blank, duplicate, truncated (turns with that first
    fault), illegal (neighbours whose roles cannot follow each other), cost,
    edits (an array with the edits of each turn) and runs (where they stand).
    """
    coded = _coded(turns).withColumn("codes", F.array_join(F.col("runs")["codes"], ""))
    search = F.pandas_udf(_repair, "cost long, illegal long, edits array<string>")
    found = coded.select("conv_id", "runs", "codes", search("codes").alias("r"))
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": CUT}
    # Faults and roles are different letters, so that single letters can be counted.
    return found.select(
        "conv_id",
        *[(F.length("codes") - F.length(F.translate("codes", f, ""))).cast("long").alias(name) for name, f in faults.items()],
        F.col("r.illegal").alias("illegal"),
        F.col("r.cost").alias("cost"),
        F.col("r.edits").alias("edits"),
        F.transform("runs", lambda r: F.struct(r["start"], (F.length(r["codes"]) / 2).cast("int").alias("n"))).alias("runs"),
    )


def repaired_turns(turns: DataFrame, planned: DataFrame) -> DataFrame:
    """(conv_id, at, part, edit, role, text) of every turn that the repaired conversations hold.

    `at` and `part` order them; inserted turns have empty texts and stand where they were inserted.
    """
    # Edits of all runs stand in one array; each run takes its stretch of it.
    begun = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("n"), F.array().cast("array<struct<start: bigint, from: int, n: int>>").alias("out")),
        lambda a, r: F.struct(
            (a["n"] + r["n"]).alias("n"),
            F.concat(a["out"], F.array(F.struct(r["start"].alias("start"), a["n"].alias("from"), r["n"].alias("n")))).alias("out"),
        ),
        lambda a: a["out"],
    )
    runs = planned.select("edits", F.explode(begun).alias("run"))
    edits = runs.select("run.start", F.posexplode(F.slice("edits", F.col("run.from") + 1, F.col("run.n"))).alias("k", "edits"))
    placed = edits.select((F.col("start") + F.col("k")).alias("at"), "edits")
    steps = turns.select("conv_id", "at", "role", "text").join(placed, "at")
    steps = steps.select("conv_id", "at", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("[A-Z][a-z]?"), F.lit(0))).alias("part", "step"))
    edit, due = F.substring("step", 1, 1), F.substring("step", 2, 1)
    role = F.when(due == "", F.col("role"))
    for initial, name in ROLES.items():
        role = role.when(due == initial, name)
    return steps.filter(edit != "D").select(
        "conv_id", "at", "part", edit.alias("edit"), role.alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text")
    )


def repair(conversations: DataFrame) -> DataFrame:
    """The turns of all repaired conversations; `at` and `part` give their order.

    Input has conv_id, turn, role and text; other columns are left out, and so
    are turns without a conv_id. Blank and repeated turns always go, even where
    nothing of a conversation is left.
    """
    turns = saved(ordered_turns(conversations), "turns")
    return repaired_turns(turns, saved(plans(turns), "edits"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair takes.

    Columns: conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate, truncated, illegal, cost, audit (letters of all
    edits in order) and repaired_sha256 (digest of the repaired turns as
    role:text, one a line). Conversations without rows have no row.
    """
    turns = saved(ordered_turns(conversations), "turns")
    planned = saved(plans(turns), "edits")
    numbers = turns.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))

    # Two steps, so that a long conversation is joined in parts before its parts meet.
    line = F.struct("at", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = repaired_turns(turns, planned).groupBy("conv_id", F.shiftright("at", 33).alias("task"))
    parts = lines.agg(F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]), "\n").alias("lines"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("task", "lines"))), lambda x: x["lines"]), "\n")
    digests = parts.groupBy("conv_id").agg(F.sha2(whole.cast("binary"), 256).alias("repaired_sha256"))

    audit = F.regexp_replace(F.array_join("edits", ""), "[a-z]", "")
    return planned.join(gaps, "conv_id").join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
