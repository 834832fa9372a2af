"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import saved


def _order(column: str, turn: int) -> Column:
    """Which of two ids comes first: the smaller one, or in every other round a draw."""
    return F.col(column) if turn % 2 == 0 else F.xxhash64(column, F.lit(turn))


def _contracted(edges: DataFrame) -> DataFrame:
    """The edges of each partition replaced by stars around the smallest id of each of its groups."""

    def stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top: dict[int, int] = {}

        def root(i: int) -> int:
            while (up := top.setdefault(i, i)) != i:
                top[i] = top[up]
                i = up
            return i

        for rows in batches:
            for a, b in zip(rows["a"].tolist(), rows["b"].tolist(), strict=True):
                a, b = root(a), root(b)
                top[max(a, b)] = min(a, b)
        ids = [i for i in top if root(i) != i]
        yield pd.DataFrame({"a": [root(i) for i in ids], "b": ids}, dtype="int64")

    return edges.mapInPandas(stars, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in the edges (a, b); a component is named by its smallest id.

    Each round first contracts the edges within every partition, then points
    every id to its first neighbour and replaces the ids of all edges by what
    they point to. Edges within a group vanish. Every other round orders ids by
    a new draw, so that their number falls by a constant factor whatever the
    graph looks like, and no id ever needs all its neighbours in one place.
    Loops and null ids are ignored.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b").distinct()
    edges = saved(_contracted(edges), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(_order("b", turn).alias("o"), "b")).alias("m"))
        own = F.struct(_order("a", turn).alias("o"), F.col("a").alias("b"))
        step = saved(first.select(F.col("a").alias("id"), F.least(own, "m")["b"].alias("to")), "step")
        steps.append(step)
        for end in ("a", "b"):
            edges = edges.join(step.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("to", end)
        edges = saved(_contracted(edges.filter("a <> b").distinct()), "edges")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        further = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
        found = found.join(further, "to", "left").select("id", F.coalesce("next", "to").alias("to"))
    found = saved(found, "components")
    names = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(names, "to").select("id", "component")
