"""Benchmark passages in documents, also with other numbers, names and units.

Texts are read as templates: numbers, the units after them, and names become
typed slots. Windows of template words that a document shares with a benchmark
item are found by their hash. What stands in the slots must fit together: the
same value of the item has to be replaced by the same value everywhere. Windows
of plain words, without regard to case, find what is copied word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import mix

WORDS = 5
#: Share of an item's windows that a document must hold.
COVERAGE = 0.8
#: Words besides slots that a window needs at least to say anything.
LITERALS = 3
#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 20_000_000
UNITS = frozenset(
    "mm cm m km mg g kg t ml l s min h ms hz khz mhz ghz w kw mw v a j kj n pa kpa k c f mph kmh "
    "inch inches foot feet mile miles ounce ounces pound pounds gallon gallons dollars euros cents "
    "percent seconds minutes hours days weeks months years metres meters kilometres kilometers "
    "grams kilograms litres liters degrees".split()
)

_TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[.!?:\n]")
NUMBER, UNIT, NAME = 1, 2, 3
_END, _DIGITS, _CAPITAL, _UNIT = 1, 2, 4, 8


class _Words(dict):
    """Code of each token: its number in the benchmark (0: none) times 16, and what kind it is."""

    def __init__(self, numbers: dict[str, int], learn: bool = False):
        super().__init__()
        self.numbers, self.learn = numbers, learn

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        if not token[0].isalnum():
            code = _END
        else:
            word = token.casefold()
            if self.learn:
                self.numbers.setdefault(word, len(self.numbers) + 4)
            kind = _DIGITS if token[0].isdigit() else _CAPITAL * (token != token.lower()) + _UNIT * (word in UNITS)
            code = self.numbers.get(word, 0) * 16 + kind
        self[token] = code
        return code


@dataclass
class _Text:
    """Words of a text: their numbers, the same with slots for numbers and units, and which are capitalised in a sentence."""

    plain: np.ndarray
    kinds: np.ndarray
    names: np.ndarray
    tokens: list[str]
    at: np.ndarray
    #: Words that begin and end a sentence or line; a number before the first one does not count.
    opens: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(cls, text: str, words: _Words) -> _Text:
        tokens = _TOKEN.findall(text)
        codes = np.fromiter(map(words.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        before, after = np.concatenate([[_END], codes[:-1]]), np.concatenate([codes[1:], [_END]])
        at = np.flatnonzero(codes & _END == 0)
        codes, before, closes = codes[at], before[at], after[at] & _END > 0
        opens = before & _END > 0
        opens |= np.concatenate([[False], (opens & (codes & _DIGITS > 0))[:-1]]) if len(at) else opens
        plain, unit = codes // 16, (codes & _UNIT > 0) & (before & _DIGITS > 0)
        kinds = np.where(codes & _DIGITS > 0, NUMBER, np.where(unit, UNIT, plain))
        return cls(plain, kinds, (codes & _CAPITAL > 0) & (before & _END == 0) & ~unit, tokens, at, opens, closes)

    def words(self) -> list[str]:
        return [self.tokens[k].casefold() for k in self.at.tolist()]


@cache
def _steps(width: int) -> np.ndarray:
    return mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)


def _sums(numbers: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of so many words."""
    n, h = len(numbers) - width + 1, mix(numbers.astype(np.uint64))
    out = np.full(max(n, 0), width, dtype=np.uint64)
    for k, step in enumerate(_steps(width) if n > 0 else ()):
        out += h[k : k + n] * step
    return out


class _Index:
    """Rows and places of windows by their hash."""

    def __init__(self, found: list[tuple[np.ndarray, int, np.ndarray]]):
        keys = np.concatenate([np.zeros(0, dtype=np.uint64), *[h for h, _, _ in found]])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rows = np.repeat(np.array([r for _, r, _ in found], dtype=np.int64), [len(h) for h, _, _ in found])[order]
        self.owns = np.concatenate([np.zeros(0, dtype=np.int64), *[own for _, _, own in found]])[order]
        # Most windows of a document are in no item: a table of the first bits of the hashes tells so at once.
        bits = min(max(16, len(keys).bit_length() + 6), 24)
        self.shift = np.uint64(64 - bits)
        self.some = np.zeros(1 << bits, dtype=bool)
        self.some[keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row, place in the item and place in the document of each window that both have."""
        at = np.flatnonzero(self.some[hashes >> self.shift])
        if not len(at):
            return np.zeros((3, 0), dtype=np.int64)
        first, last = np.searchsorted(self.keys, hashes[at]), np.searchsorted(self.keys, hashes[at], "right")
        n = last - first
        own = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.stack([self.rows[own], self.owns[own], np.repeat(at, n)])


@dataclass
class _Item:
    """A benchmark item: how many windows it has, how many of them are templates, its names, and what its slots hold."""

    item_id: int
    windows: int
    templates: int
    names: np.ndarray
    slots: dict[int, str]


@dataclass
class Benchmark:
    """Windows of a block of benchmark items, as plain words and as templates.

    Windows of few words besides slots say too little as templates and count as
    plain words only. An item shorter than a window is one window of its own.
    """

    width: int = WORDS
    numbers: dict[str, int] = field(default_factory=dict)
    items: list[_Item] = field(default_factory=list)
    #: Which words of a window are names, for each way that this occurs.
    masks: list[tuple[int, ...]] = field(default_factory=list)

    @classmethod
    def of(cls, items: list[tuple[int, str]], width: int = WORDS) -> Benchmark:
        self = cls(width)
        words, plain, templates, masks = _Words(self.numbers, learn=True), defaultdict(list), [], set()
        for item_id, text in items:
            read = _Text.of(text, words)
            if not len(read.plain):
                continue
            row, size = len(self.items), min(width, len(read.plain))
            n = len(read.plain) - size + 1
            # Capitals tell names only where other words have none.
            names = read.names & (not (text.isupper() or text.istitle()))
            kinds = np.where(names, NAME, read.kinds)
            literal = sum((kinds[k : k + n] > NAME).astype(np.int64) for k in range(size))
            own = np.flatnonzero((literal >= min(LITERALS, width)) & (size == width))
            if len(own):
                templates.append((_sums(kinds, width)[own], row, own))
                masks |= {tuple(np.flatnonzero(m).tolist()) for m in np.unique(names[own[:, None] + np.arange(width)], axis=0)}
            plain[size].append((_sums(read.plain, size), row, np.arange(n)))
            tokens = read.words()
            slots = {k: tokens[k] for k in np.flatnonzero(kinds <= NAME).tolist()}
            self.items.append(_Item(item_id, n, len(own), names, slots))
        self.plain = {size: _Index(found) for size, found in plain.items()}
        self.templates, self.masks = _Index(templates), sorted(masks)
        self.sizes = np.array([(i.windows, i.templates) for i in self.items], dtype=np.int64).reshape(-1, 2)
        return self

    def _as_templates(self, read: _Text) -> np.ndarray:
        """Template windows that a text shares with items. Any word can stand for a name, however it is written."""
        n = len(read.kinds) - self.width + 1
        if n < 1 or not self.masks:
            return np.zeros((3, 0), dtype=np.int64)
        own = _sums(read.kinds, self.width)
        change = mix(np.where(read.kinds == NUMBER, 0, NAME).astype(np.uint64)) - mix(read.kinds.astype(np.uint64))
        changes = [change[k : k + n] * step for k, step in enumerate(_steps(self.width))]
        return np.concatenate([self.templates.find(sum((changes[k] for k in mask), own)) for mask in self.masks], axis=1)

    def matches(self, text: str | None, words: _Words, coverage: float) -> list[dict]:
        """The items that a text holds."""
        if not text or not self.items:
            return []
        read = _Text.of(text, words)
        found = {size: index.find(_sums(read.plain, size)) for size, index in self.plain.items()}
        for size in found.keys() - {self.width}:
            # A few words stand in many texts by chance: they have to be a sentence or line of their own.
            at = found[size][2]
            found[size] = found[size][:, read.opens[at] & read.closes[at + size - 1]]
        plain = np.concatenate(list(found.values()), axis=1)
        templates = self._as_templates(read)
        both = np.concatenate([plain, templates], axis=1)
        if not both.shape[1]:
            return []
        rows = np.unique(both[0])
        held = [np.searchsorted(rows, np.unique(f[:2], axis=1)[0]) for f in (both, templates)]
        held = np.stack([np.bincount(h, minlength=len(rows)) for h in held], axis=1)
        enough = (held > 0) & (held >= coverage * self.sizes[rows])
        out, tokens = {}, None
        for row in rows[enough.any(axis=1)].tolist():
            tokens = tokens or read.words()
            item = self.items[row]
            share, changed = self._share(item, *(f[1:, f[0] == row] for f in (plain, templates)), read.names, tokens, coverage)
            if share >= coverage:
                out.setdefault(item.item_id, {"item_id": item.item_id, "coverage": share, "changed_slots": changed})
        return list(out.values())

    def _share(
        self, item: _Item, plain: np.ndarray, templates: np.ndarray, names: np.ndarray, tokens: list[str], coverage: float
    ) -> tuple[float, int]:
        """Share of an item's windows that a text holds, and how many values are other ones.

        Word for word, all windows count. With other values, the templates are
        enough if capitals show the names; if not, all windows count again.
        """
        verbatim = len(np.unique(plain[0])) / item.windows
        if verbatim >= coverage:
            return verbatim, 0
        span = np.arange(self.width)
        shown = (names[templates[1][:, None] + span] == item.names[templates[0][:, None] + span]).all(axis=1)
        best = (0.0, 0)
        for found, size in ((templates[:, shown], item.templates), (np.concatenate([plain, templates], axis=1), item.windows)):
            windows = defaultdict(set)
            for own, start in found.T.tolist():
                windows[own].add(start)
            if size and len(windows) >= coverage * size:
                fitting, changed = self._fitting(item.slots, windows, tokens)
                best = max(best, (fitting / size, changed), key=lambda b: b[0])
        return best

    def _fitting(self, slots: dict[int, str], windows: dict[int, set[int]], tokens: list[str]) -> tuple[int, int]:
        """How many windows agree on what each value is replaced by, and how many values changed."""
        votes = defaultdict(lambda: defaultdict(int))
        pairs = {
            own: [[(slots[k], tokens[s + k - own]) for k in range(own, own + self.width) if k in slots] for s in starts]
            for own, starts in windows.items()
        }
        for choices in pairs.values():
            for value, other in {p for c in choices for p in c}:
                votes[value][other] += 1
        agreed = {value: max(sorted(others), key=others.get) for value, others in votes.items()}
        fitting = sum(any(all(agreed[v] == o for v, o in c) for c in choices) for choices in pairs.values())
        return fitting, sum(v != o for v, o in agreed.items())


def benchmark_blocks(benchmark: DataFrame, width: int = WORDS, chars: int = BLOCK_CHARS) -> Iterator[Benchmark]:
    """The benchmark in blocks of about `chars` characters, so that what tasks receive stays bounded.

    Items without an id or without a word match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = int(total // chars) + 1
    for k in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).collect()
        yield Benchmark.of([(r[0], r[1]) for r in rows], width)


def items_held(block: Benchmark, text: str | Column = "text", coverage: float = COVERAGE) -> Column:
    """Array of the benchmark items of a block that a text holds; empty for null and empty texts."""

    @F.pandas_udf("array<struct<item_id: long, coverage: double, changed_slots: int>>")
    def held(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _Words(block.numbers)
        for texts in batches:
            yield pd.Series([block.matches(t, words, coverage) for t in texts], dtype=object)

    return held(F.col(text) if isinstance(text, str) else text)


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, changed_slots) for each benchmark item that a document holds."""
    out = None
    for block in benchmark_blocks(benchmark):
        found = documents.select("doc_id", F.explode(items_held(block, "text", coverage)).alias("hit"))
        found = found.select("doc_id", "hit.*")
        out = found if out is None else out.unionByName(found)
    return out


def decontaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for block in benchmark_blocks(benchmark):
        documents = documents.filter(F.size(items_held(block, "text", coverage)) == 0)
    return documents
