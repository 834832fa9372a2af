"""Passages that repeat across documents, found with enhanced suffix arrays.

Every 50-byte string is assigned to one short run of bytes inside it, its
anchor, by the string alone. Equal strings therefore have equal anchors, and a
text falls into pieces of at most 80 bytes, one for each anchor. Pieces meet
where their anchors are equal; a piece whose anchor is found in one document
only cannot repeat and goes no further.

A task puts the pieces it gets into a suffix array. A scan with a stack walks the
tree of common-prefix intervals and reports each maximal repeat, one that
neither a byte to the right nor one to the left extends, with all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import run_hashes, saved

#: Bytes of the shortest repeat.
LEAST = 50
#: Bytes of an anchor. Longer ones are shared by chance less often, shorter ones are fewer.
ANCHOR = 20
#: Different pieces with one anchor that go into one suffix array.
GROUP = 5_000


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the anchor, start and end of each piece; a text shorter than a repeat has none."""
    if len(text) < LEAST:
        return (np.zeros(0, dtype=np.int64),) * 3
    n = len(text) - ANCHOR + 1
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    low = words[:n] * np.uint64(0x9E3779B97F4A7C15) + words[8 : n + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    low ^= low >> np.uint64(32)
    low = (low + words[ANCHOR - 8 : n + ANCHOR - 8]) * np.uint64(0xBF58476D1CE4E5B9)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0x94D049BB133111EB)
    # The smallest hash of each 50-byte string, from ever longer runs of anchors.
    least, width, span = low, LEAST - ANCHOR + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    # The leftmost anchor with that hash is another one than before if it was the first of the string, or the hash is new.
    moved = (low[: len(least) - 1] == least[:-1]) | (least[1:] != least[:-1])
    starts = np.concatenate([[0], np.flatnonzero(moved) + 1])
    ends = np.concatenate([starts[1:], [len(least)]]) + LEAST - 1
    return least[starts].view(np.int64), starts, ends


def pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the anchor, hash of the bytes, start and end of each piece."""
    grams, starts, ends = anchors(text)
    if not len(grams):
        return grams, grams, starts, ends
    parts = run_hashes(np.frombuffer(text, dtype=np.uint8), starts, ends)
    return grams, parts.view(np.int64), starts, ends


def maximal_repeats(texts: list[bytes], least: int = LEAST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each maximal repeat of at least `least` bytes: its length, and the texts and starts of all its places.

    The suffixes are compared as they are, so the texts should be short.
    """
    sizes = np.array([len(t) for t in texts])
    width, n = int(sizes.max()), np.maximum(sizes - least + 1, 0)
    number = np.repeat(np.arange(len(texts)), n)
    starts = np.arange(len(number)) - np.repeat(np.cumsum(n) - n, n)
    padded = b"".join(t.ljust(2 * width, b"\xff") for t in texts)
    places = number * 2 * width + starts
    suffixes = np.ndarray((len(padded) - width + 1,), f"S{width}", padded, strides=(1,))[places]
    order = np.argsort(suffixes)
    letters = suffixes[order].view(np.uint8).reshape(-1, width)
    before = np.where(starts > 0, np.frombuffer(padded, dtype=np.uint8)[places - 1], 256 + number)[order].tolist()
    number, starts = number[order], starts[order]
    left = sizes[number] - starts
    differ = letters[1:] != letters[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    deep = np.concatenate([[False], common >= least, [False]])
    edges = np.flatnonzero(deep[1:] != deep[:-1])
    depths = common.tolist()
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        # Open intervals: common length, first suffix, and the byte before all of them (-1: they differ).
        stack: list[tuple[int, int, int]] = []
        for k in range(first, end + 1):
            depth, begin, left = depths[k] if k < end else 0, k, before[k]
            while stack and stack[-1][0] > depth:
                length, begin, other = stack.pop()
                left = left if left == other else -1
                if left == -1:
                    yield length, number[begin : k + 1], starts[begin : k + 1]
            if stack and stack[-1][0] == depth:
                _, begin, other = stack.pop()
                left = left if left == other else -1
            stack.append((depth, begin, left))


def _covered(rows: pd.DataFrame) -> pd.DataFrame:
    """Parts of pieces that are also in a piece of an earlier document."""
    firsts = rows["first"].to_numpy()
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    for length, texts, starts in maximal_repeats(rows["piece"].tolist()):
        later = firsts[texts] > firsts[texts].min()
        found.append((texts[later], starts[later], starts[later] + length))
    texts, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    names = rows[["gram", "part"]].iloc[texts].reset_index(drop=True)
    return names.assign(start=starts, end=ends)


def _by_anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Work on whole groups; rows arrive sorted by anchor."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        last = rows["gram"] == rows["gram"].iloc[-1]
        rest = rows[last]
        if not last.all():
            yield _covered(rows[~last])
    if rest is not None:
        yield _covered(rest)


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [np.unique(anchors(t)[0]) for t in rows["text"]]
        ids = np.repeat(rows["doc_id"].to_numpy(), [len(g) for g in found])
        yield pd.DataFrame({"doc_id": ids, "gram": np.concatenate([np.zeros(0, dtype=np.int64), *found])})


def _shared_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out, own = [(np.zeros(0, dtype=np.int64),) * 3], []
        for doc_id, text, shared in zip(rows["doc_id"], rows["text"], rows["grams"], strict=True):
            grams, parts, starts, ends = pieces(text)
            at = np.flatnonzero(np.isin(grams, shared))
            at = at[np.unique(parts[at], return_index=True)[1]]
            out.append((np.full(len(at), doc_id), grams[at], parts[at]))
            own += [text[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        ids, grams, parts = (np.concatenate(x) for x in zip(*out, strict=True))
        yield pd.DataFrame({"doc_id": ids, "gram": grams, "part": parts, "piece": pd.Series(own, dtype=object)})


def _removed(text: bytes, marked: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[dict[str, int]]]:
    """What is left of a text without the marked parts of its pieces, and the runs of bytes that go."""
    order = np.argsort(marked)
    marked, starts, ends = marked[order], starts[order], ends[order]
    _, parts, begins, stops = pieces(text)
    first, last = np.searchsorted(marked, parts), np.searchsorted(marked, parts, "right")
    n = last - first
    mark = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    begins, stops = np.repeat(begins, n), np.repeat(stops, n)
    size = len(text) + 1
    opened = np.bincount(begins + starts[mark], minlength=size)
    closed = np.bincount(np.minimum(begins + ends[mark], stops), minlength=size)
    gone = np.concatenate([[False], np.cumsum(opened - closed) > 0])
    edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
    runs = list(zip(edges[::2], edges[1::2], strict=True))
    kept = [text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)], strict=True)]
    return b"".join(kept), [{"start": a, "end": b} for a, b in runs]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = [
            (t, []) if parts is None else _removed(t, parts, starts, ends)
            for t, parts, starts, ends in zip(rows["text"], rows["parts"], rows["starts"], rows["ends"], strict=True)
        ]
        yield pd.DataFrame({"doc_id": rows["doc_id"], "kept": [k for k, _ in out], "removed": [r for _, r in out]})


def _ranges(found: DataFrame) -> DataFrame:
    """(gram, part, start, end): what an earlier document holds of a piece, but in another piece."""
    several = found.groupBy("gram").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a < b")
    distinct = found.join(saved(several.select("gram"), "several"), "gram").groupBy("gram", "part", "piece")
    distinct = saved(distinct.agg(F.min("doc_id").alias("first")), "distinct")
    groups = distinct.join(distinct.groupBy("gram").count(), "gram")
    small = groups.filter(F.col("count") <= GROUP).select("gram", "part", "piece", "first")
    schema = "gram long, part long, start int, end int"
    ranges = small.repartition("gram").sortWithinPartitions("gram").mapInPandas(_by_anchor, schema)
    # Anchors with more pieces are those of very common phrases: each 50-byte string of theirs is looked up by itself.
    places = F.sequence(F.lit(0), F.length("piece") - LEAST)
    strings = (
        groups.filter(F.col("count") > GROUP)
        .select("gram", "part", "piece", "first", F.explode(places).alias("start"))
        .select("gram", "part", "first", "start", F.expr(f"substring(piece, start + 1, {LEAST})").alias("string"))
    )
    earliest = strings.groupBy("string").agg(F.min("first").alias("earliest"))
    common = strings.join(earliest, "string").filter("first > earliest")
    return ranges.unionByName(common.select("gram", "part", "start", (F.col("start") + LEAST).alias("end")))


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, kept, removed) of every document, as UTF-8 bytes and as runs of bytes.

    A byte goes when it lies in a string of 50 bytes that a document with a
    smaller doc_id holds as well. Null texts count as empty. Rows without a
    doc_id keep all their text and take nothing from others. Rows with the same
    doc_id take nothing from each other.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    long = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= LEAST))
    grams = long.mapInPandas(_anchors, "doc_id long, gram long")
    shared = grams.groupBy("gram").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    held = grams.join(saved(shared.select("gram"), "anchors"), "gram")
    held = saved(held.groupBy("doc_id").agg(F.collect_list("gram").alias("grams")), "held")
    found = long.join(held, "doc_id").select("doc_id", "text", "grams")
    found = saved(found.mapInPandas(_shared_pieces, "doc_id long, gram long, part long, piece binary"), "pieces")

    # All of a piece goes where an earlier document has the same one, else what other pieces hold of it.
    ranges = saved(_ranges(found), "ranges").groupBy("gram", "part").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    firsts = found.groupBy("gram", "part").agg(F.min("doc_id").alias("first"))
    firsts = saved(firsts.join(ranges, ["gram", "part"], "left"), "firsts")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.lit(2 * LEAST).alias("end")))
    marks = found.select("doc_id", "gram", "part").join(firsts, ["gram", "part"])
    marks = marks.select("doc_id", "part", F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(F.col("ranges"))).alias("r"))
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("part", "r.start", "r.end")).alias("m"))
    marks = saved(marks.select("doc_id", *[F.col(f"m.{c}").alias(f"{c}s") for c in ("part", "start", "end")]), "marks")
    return texts.join(marks, "doc_id", "left").mapInPandas(_cut, "doc_id long, kept binary, removed array<struct<start: int, end: int>>")
