"""SentencePiece ids of whole texts, and texts of ids.

No piece of the usual models holds a space after a letter, so the pieces of a
text never cross from one word, with the spaces before it, into the next. Each
task therefore segments every distinct word once, keeps its ids in a table,
and puts the ids of a text together by word position. Joining the words of all
documents with one table for the whole corpus would give the same ids, but
would send every word over the network.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct words a task keeps before it starts a new table.
TABLE_WORDS = 100_000
#: Characters of text that are cut into words at once.
SLICE = 1_000_000

_CHUNK = re.compile(" [ ]*[^ ]*")


class WordTable:
    """Ids of distinct words, segmented once each."""

    def __init__(self, model: bytes, max_words: int = TABLE_WORDS):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.max_words = max_words
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        crossing = any(SPACE in p.lstrip(SPACE) for p in pieces)
        plain = self.library.normalize("a  ﬁ ") == f"{SPACE}a{SPACE * 2}ﬁ{SPACE}"
        #: Whether words can be segmented one by one; else whole texts are.
        self.by_word = plain and not crossing
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)

    def _learn(self, words: set[str]) -> None:
        new = sorted(words)
        lists = self.library.encode(new, num_threads=1)
        if new[0] == "":  # a lone space at the end of a text, which the library sees only after a word
            lists[0] = self.library.encode("a ")[len(self.library.encode("a")) :]
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
        lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in lists for i in x), dtype=np.int32)])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= SLICE:
                yield from self._encode(some)
                some, size = [], 0
        yield from self._encode(some)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(x, dtype=np.int32) for x in self.library.encode(texts, num_threads=1)]
        texts = [t.replace(SPACE, " ") for t in texts]
        words = [
            [] if not t else t.split(" ") if "  " not in t and t[0] != " " else [c[1:] for c in _CHUNK.findall(" " + t)]
            for t in texts
        ]
        if len(self.index) > self.max_words:
            self._clear()
        if new := set().union(*words) - self.index.keys():
            self._learn(new)
        return [self._joined(w) for w in words]

    def _joined(self, words: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.index.__getitem__, words), dtype=np.int64, count=len(words))
        starts, lengths = self.starts[at], self.starts[at + 1] - self.starts[at]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def encode(model: bytes, text: str | Column = "text") -> Column:
    """Ids of a text as the sentencepiece library gives them; none for null and empty texts."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(model)
        for texts in batches:
            yield pd.Series(list(table.encode(texts.fillna("").tolist())), dtype=object)

    return ids(F.col(text) if isinstance(text, str) else text)


def decode(model: bytes, ids: str | Column = "ids") -> Column:
    """Text of an array of ids, by the library's own decoder; empty for null and no ids."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for arrays in batches:
            yield arrays.map(lambda x: library.decode(x.tolist()) if x is not None and len(x) else "")

    return text(F.col(ids) if isinstance(ids, str) else ids)


def coded(model: bytes, text: str | Column = "text") -> Column:
    """Struct of the ids of a text and the text they decode to, made in one go by one Python worker."""

    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model)
        for texts in batches:
            ids = list(table.encode(texts.fillna("").tolist()))
            yield pd.DataFrame({"ids": ids, "text": [table.library.decode(x.tolist()) if len(x) else "" for x in ids]})

    return both(F.col(text) if isinstance(text, str) else text)
