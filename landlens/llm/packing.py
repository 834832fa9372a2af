"""Packing of examples into training sequences under several limits at once.

A sequence holds at most so many tokens, so many segments and so many tokens
that bear loss. That makes it a bin with three measures, and an example an item
with three: its tokens, one segment, and what of its tokens is not prompt. Of
the items that still fit, the one whose measures have the largest dot product
with the room left goes in next. Where none fits whole, one is cut, so that
sequences fill up; where the segments run out first, the sequence ends at a
power of two, a length that needs no padding, and the rest goes into later ones.

Every task packs what it reads and holds back about a million tokens to choose
from. No row is sent anywhere.
"""

from __future__ import annotations

import array
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words whose ids a Python worker remembers at most, before it starts anew.
TABLE_WORDS = 1_000_000
#: Tokens and examples that a task holds back to choose from.
POOL_TOKENS, POOL_ITEMS = 1_000_000, 2_000
#: Marks that end a word without changing its ids.
_MARKS = ".,!?"

PACKED = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers, worked out when a word is first asked for.

    For tokenizers that drop white space, whose ids of a text therefore are those
    of its words, and that read letters without regard to case.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread a task
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.library = Tokenizer.from_str(tokenizer)
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        if core.isalpha() and "Σ" not in core and unicodedata.is_normalized("NFC", core):
            small = core.lower()
            if small != word:
                ids = self[small] + (self[word[len(core) :]] if core != word else b"")
            else:
                # A small word is one piece of text for the model, without the steps before it.
                letters = small if small.isascii() else self.as_bytes(small)[0][0]
                ids = array.array("I", [t.id for t in self.library.model.tokenize(letters)]).tobytes()
        else:
            ids = array.array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; none for null and empty texts."""
        if len(self) > TABLE_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """The table of a Python worker, which later tasks find filled."""
    return WordIds(tokenizer)


@dataclass
class Item:
    """Tokens `start` to `end` of an example; those before `prompt` bear no loss."""

    doc_id: int | None
    ids: np.ndarray
    prompt: int
    start: int
    end: int

    def needs(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, self.end - max(self.start, min(self.prompt, self.end))

    def cut(self, length: int) -> tuple[Item, Item]:
        middle = self.start + length
        parts = (self.start, middle), (middle, self.end)
        return tuple(Item(self.doc_id, self.ids, self.prompt, a, b) for a, b in parts)


class Packer:
    """Items that wait for a sequence."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        if self.limits.min() < 1:
            raise ValueError("each limit must be 1 or more")
        self.items: list[Item] = []
        self.needs = np.zeros((64, 3), dtype=np.int64)
        self.tokens = 0

    def add(self, item: Item) -> None:
        if item.end == item.start:
            return
        if len(self.items) == len(self.needs):
            self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)])
        self.needs[len(self.items)] = item.needs()
        self.items.append(item)
        self.tokens += item.end - item.start

    def _take(self, k: int) -> Item:
        item, last = self.items[k], self.items.pop()
        if item is not last:
            self.items[k] = last
            self.needs[k] = self.needs[len(self.items)]
        self.tokens -= item.end - item.start
        return item

    def next_sequence(self) -> list[Item]:
        """Items of one sequence, taken from those that wait."""
        free, taken = self.limits.copy(), []
        while self.items and free[0] and free[1]:
            needs = self.needs[: len(self.items)]
            scores = np.where((needs <= free).all(axis=1), (needs / self.limits) @ (free / self.limits), -1.0)
            k = int(scores.argmax())
            if scores[k] < 0:
                # None fits whole: cut the one of which most fits.
                fitting = np.minimum(free[0], needs[:, 0] - needs[:, 2] + free[2])
                k = int(fitting.argmax())
                if not fitting[k]:
                    break
                head, tail = self._take(k).cut(int(fitting[k]))
                self.add(tail)
            else:
                head = self._take(k)
            taken.append(head)
            free -= head.needs()
        used = int(self.limits[0] - free[0])
        return taken if used == self.limits[0] else self._ended_at(1 << (used.bit_length() - 1), taken, used)

    def _ended_at(self, length: int, taken: list[Item], used: int) -> list[Item]:
        """The items up to a length; what lies behind it waits again."""
        while used > length:
            last = taken.pop()
            used -= last.end - last.start
            if used < length:
                head, last = last.cut(length - used)
                taken.append(head)
                used = length
            self.add(last)
        return taken


def packed(
    documents: DataFrame,
    tokenizer: str,
    limits: Limits = Limits(),
    text: str | Column = "text",
    prompt: str | Column | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Pieces of all documents, each with its sequence and its place there.

    `tokenizer` is the content of a tokenizers JSON file. The tokens of a
    document are those of its prompt, if there is one, those of its text, and
    `end_id`; null texts count as empty. Columns: doc_id, start (tokens of the
    document before the piece), length, ids (little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset. Sequences are full or as long as a power of two.
    """
    columns = [F.col(c) if isinstance(c, str) else c for c in (text, F.lit(None).cast("string") if prompt is None else prompt)]
    end = array.array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, packer = _word_ids(tokenizer), Packer(limits)
        sequence, rows = TaskContext.get().partitionId() << 33, []

        def close() -> None:
            nonlocal sequence
            offset = 0
            for item in packer.next_sequence():
                n = item.end - item.start
                rows.append((item.doc_id, item.start, n, item.ids[item.start : item.end].tobytes(), len(item.ids), sequence, offset))
                offset += n
            sequence += 1

        for batch in batches:
            for doc_id, body, asked in zip(batch["doc_id"], batch["text"], batch["prompt"], strict=True):
                before = table.encode(asked)
                ids = np.frombuffer(before + table.encode(body) + end, dtype="<u4")
                packer.add(Item(None if pd.isna(doc_id) else int(doc_id), ids, len(before) // 4, 0, len(ids)))
                while packer.tokens > POOL_TOKENS or len(packer.items) > POOL_ITEMS:
                    close()
            yield _frame(rows)
            rows.clear()
        while packer.items:
            close()
        yield _frame(rows)

    names = documents.select("doc_id", columns[0].alias("text"), columns[1].alias("prompt"))
    return names.mapInPandas(pack, PACKED)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [part.split()[0] for part in PACKED.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
