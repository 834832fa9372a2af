"""Similarity join of texts: Jaccard similarity of their word n-grams.

Texts with the same n-grams are one text from the start. Bands of MinHash
values bring together the texts that can be similar at all. Such pairs are
compared by more and more MinHash values, and a pair is dropped as soon as it is
improbable that it reaches the threshold; the exact similarity decides on the rest.

Texts are put into places of a bounded size, next to texts they share a band with.
Two places meet only if they share a band, so long chains of texts that are each
a little like the next cost no more than their links. Each meeting is one piece of
work. Pieces report how many links each text has and how texts hang together,
never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.llm.components import connected_components
from landlens.llm.corpus import saved, shingles

THRESHOLD = 0.8
WORDS = 5
#: 42 bands of 6 values miss a pair at similarity 0.8 three times in a million.
BANDS, ROWS = 42, 6
#: After so many MinHash values a pair may be dropped.
STEPS = (36, 84, 252)
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
#: Texts in one place, on average at most.
PLACE = 128

_rng = np.random.default_rng(20240607)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each of 252 hash functions over the n-grams of a text."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32)
    for k in range(0, len(low), 1024):
        np.minimum(least, (_FACTORS * low[k : k + 1024] + _OFFSETS).min(axis=1), out=least)
    return least


def least_matches(threshold: float, tolerance: float, steps: tuple[int, ...] = STEPS) -> list[int]:
    """For each step, the fewest equal MinHash values with which a pair stays.

    With every similarity equally probable beforehand, m equal values of n leave
    a beta distribution of the similarity, whose part above the threshold is the
    chance of at most m hits in n + 1 draws at that threshold.
    """
    fewest = []
    for n in steps:
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def _signed(documents: DataFrame, words: int) -> DataFrame:
    """Id, a digest of the n-gram set, and one hash for each band; texts without words are left out."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, same, bands = [], [], []
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                grams = shingles(text, words)
                if not len(grams):
                    continue
                ids.append(doc_id)
                same.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                h = minhashes(grams).astype(np.uint64).reshape(BANDS, ROWS)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = (key ^ h[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                bands.append(key.view(np.int64))
            yield pd.DataFrame({"doc_id": pd.Series(ids, dtype="int64"), "same": same, "bands": bands})

    texts = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    return texts.mapInPandas(sign, "doc_id long, same binary, bands array<long>")


def _compare(threshold: float, words: int):
    """Work on one pair of places after another; rows arrive sorted by piece."""
    fewest = least_matches(threshold, TOLERANCE)

    def piece(rows: pd.DataFrame) -> pd.DataFrame:
        grams = [shingles(t, words) for t in rows["text"]]
        values = np.stack([minhashes(g) for g in grams])
        sizes = np.array([len(g) for g in grams])
        ids, copies = rows["doc_id"].to_numpy(), rows["copies"].to_numpy()
        place, first, second = rows["place"].to_numpy(), rows["first"].iloc[0], rows["second"].iloc[0]
        flat, number = np.unique(np.concatenate(grams), return_inverse=True)
        ends = np.cumsum(sizes)
        number = np.split(number, ends[:-1])
        links, top = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        mark = np.zeros(len(flat), dtype=bool)
        for i in range(len(ids)):
            others = np.arange(i + 1, len(ids))
            if first != second:  # pairs of one place belong to another piece
                others = others[place[others] != place[i]]
            near = np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])
            others, done, equal = others[near], 0, 0
            for n, m in zip(STEPS, fewest, strict=True):
                if not len(others):
                    break
                equal = equal + (values[others, done:n] == values[i, done:n]).sum(axis=1)
                others, equal, done = others[equal >= m], equal[equal >= m], n
            if not len(others):
                continue
            mark[number[i]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            common = np.add.reduceat(mark[np.concatenate([number[j] for j in others])], starts, dtype=np.int64)
            mark[number[i]] = False
            others = others[common >= threshold * (sizes[others] + sizes[i] - common) - 1e-9]
            links[i] += copies[others].sum()
            links[others] += copies[i]
            for j in others:
                _join(top, i, j)
        hub = ids[[_top(top, i) for i in range(len(ids))]]
        return pd.DataFrame({"doc_id": ids, "links": links, "hub": hub})

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows: list[pd.DataFrame] = []
        for rows in batches:
            keys = rows[["first", "second"]]
            cuts = np.flatnonzero((keys != keys.shift()).any(axis=1))
            for start, end in zip(cuts, [*cuts[1:], len(rows)], strict=True):
                part = rows.iloc[start:end]
                if open_rows and not (open_rows[0][keys.columns].iloc[0] == part[keys.columns].iloc[0]).all():
                    yield piece(pd.concat(open_rows, ignore_index=True))
                    open_rows = []
                open_rows.append(part)
        if open_rows:
            yield piece(pd.concat(open_rows, ignore_index=True))

    return work


def _top(top: np.ndarray, i: int) -> int:
    while top[i] != i:
        top[i] = top[top[i]]
        i = top[i]
    return i


def _join(top: np.ndarray, i: int, j: int) -> None:
    a, b = _top(top, i), _top(top, j)
    top[max(a, b)] = min(a, b)


def _meetings(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places (id, place) of the texts that share a band, and which places meet (first, second).

    `members` has one row (id, band) for each band of a text. A text goes to the
    smallest id that it shares a band with; where many do, they are spread over
    several places.
    """
    shared = members.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    shared = saved(members.join(shared.drop("most"), "band"), "shared-bands")
    near = shared.groupBy("id").agg(F.min("least").alias("near"))
    spread = near.groupBy("near").agg(F.ceil(F.count("*") / PLACE).alias("places"))
    place = F.xxhash64("near", F.pmod(F.xxhash64("id"), "places"))
    placed = saved(near.join(spread, "near").select("id", place.alias("place")), "places")

    within = placed.groupBy("place").agg(F.count("*").alias("n")).filter("n > 1")
    bands = shared.join(placed, "id").select("band", "place").distinct()
    several = bands.groupBy("band").agg(F.min("place").alias("least"), F.max("place").alias("most")).filter("least < most")
    bands = saved(bands.join(several, "band", "left_semi"), "bands-of-places")
    across = bands.withColumnRenamed("place", "first").join(bands.withColumnRenamed("place", "second"), "band").filter("first < second")
    own = within.select(F.col("place").alias("first"), F.col("place").alias("second"))
    return placed, own.unionByName(across.select("first", "second").distinct())


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    `n_links` counts the other documents whose n-grams have at least the given
    Jaccard similarity, copies included. `class_id` is the smallest doc_id that
    can be reached over such links. A text shorter than `words` is one n-gram;
    null texts and texts without words are linked to nothing. Rows without a
    doc_id are left out; repeated ids count as one document each time.
    """
    signed = saved(_signed(documents, words), "signatures")
    same = signed.groupBy("same").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    same = saved(same, "copies")
    distinct = signed.join(same.select(F.col("id").alias("doc_id"), "copies"), "doc_id", "left_semi")
    placed, meetings = _meetings(distinct.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")))
    ends = F.array_distinct(F.array("first", "second"))
    placed = (
        placed.join(same, "id")
        .join(meetings.withColumn("place", F.explode(ends)), "place")
        .select(F.col("id").alias("doc_id"), "copies", "place", "first", "second")
    )
    texts = documents.select("doc_id", "text").filter("text is not null").dropDuplicates(["doc_id"])
    pieces = placed.join(texts, "doc_id").repartition("first", "second")
    compared = saved(
        pieces.sortWithinPartitions("first", "second").mapInPandas(
            _compare(threshold, words), "doc_id long, links long, hub long"
        ),
        "links",
    )
    groups = connected_components(compared.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))
    links = compared.groupBy(F.col("doc_id").alias("id")).agg(F.sum("links").alias("links"))
    texts = same.join(links, "id", "left").join(groups, "id", "left")
    texts = texts.select("same", F.coalesce("component", "id").alias("class_id"), "copies", "links")
    found = signed.join(texts, "same").select(
        "doc_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    ids = documents.select("doc_id").filter("doc_id is not null")
    return ids.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_of_each(documents: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """The documents without those that are similar to a kept one: the smallest id of each class stays.

    Rows without a doc_id stay, since nothing can be said about them.
    """
    found = similar_documents(documents.select("doc_id", "text"), threshold, words)
    return documents.join(found.filter("class_id <> doc_id").select("doc_id"), "doc_id", "left_anti")
