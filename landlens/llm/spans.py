"""Places in texts, found and rewritten with built-in functions only.

A span is a struct of `start` and `end` (code points, end exclusive) and `text`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches that are placed one after the other.
BLOCK = 128
SPAN = "array<struct<start: int, end: int, text: string>>"


def matches(text: Column, pattern: str, holds: str | None = None) -> Column:
    """All matches of a pattern, leftmost first and without overlap, as an array of spans.

    The pattern must not match the empty string. What stands between the
    matches gives their places: cutting the text at the same pattern yields one
    more gap than there are matches. Null texts have none. `holds` names a piece
    of text that every match contains: texts without it are passed over quickly.
    """
    worth = F.regexp_like(text, F.lit(pattern)) if holds is None else F.contains(text, F.lit(holds))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))
    none = F.array().cast(SPAN)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("text"))
        more = F.when(pair["hit"].isNotNull(), F.concat(state["out"], F.array(span))).otherwise(state["out"])
        return F.struct(F.coalesce(end, start).alias("at"), more.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def block(some: Column, k: Column) -> Column:
        """Spans of a few matches, counted from where the first gap begins, and how far they reach."""
        return F.aggregate(F.slice(some, k * BLOCK + 1, F.lit(BLOCK)), begin, add)

    def shift(state: Column, part: Column) -> Column:
        moved = F.transform(
            part["out"],
            lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["text"].alias("text")),
        )
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["out"], F.array(moved)).alias("out"))

    def place(some: Column) -> Column:
        # An array that grows is copied at every step, so many matches are placed in blocks.
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(some) - 1) / BLOCK).cast("int")), lambda k: block(some, k))
        whole = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
        many = F.aggregate(parts, whole, shift, lambda state: F.flatten(state["out"]))
        return F.when(F.size(some) <= BLOCK, F.aggregate(some, begin, add, lambda state: state["out"])).otherwise(many)

    # As the only element of an array, the matches are worked out once for all blocks.
    placed = F.transform(F.array(pairs), place)[0]
    return F.when(worth, placed).otherwise(none)


def labelled(spans: Column, kind: str, order: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of one kind whose text passes `keep`, as structs that sort by start, then kind."""
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["text"]))
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def listed(spans: Column) -> Column:
    """Labelled spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    """Number of labelled spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column) -> Column:
    """The text with every labelled span, in sorted order, replaced by its kind in angle brackets.

    Of spans that overlap, the first one names the replacement of all they cover.
    """

    def add(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        fresh = s["start"] >= state["at"]
        out = F.when(fresh, F.concat(state["out"], between, F.lit("<"), s["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    tail = F.aggregate(spans, begin, add, lambda x: F.concat(x["out"], F.substr(text, x["at"] + 1)))
    return F.when(F.size(spans) > 0, tail).otherwise(text)
