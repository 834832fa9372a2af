"""Listing cards from stored result pages, so that a change of the card parsers needs no new crawl.

A page holds its cards as elements of class content-item inside its content-items
element. Each card carries the page number, its position and the time of the
crawl as data attributes, and its texts as elements with a class of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.schema import CARD_SCHEMA

LIST_CLASS, CARD_CLASS, PARKING_CLASS = "content-items", "content-item", "parking"
TEXT_CLASSES = {
    "date_text": "ct_date",
    "address_text": "ct_dis",
    "area_text": "ct_dt",
    "size_text": "ct_kt",
    "road_text": "road-width",
    "floors_text": "floors",
    "bedroom_text": "bedroom",
    "price_text": "ct_price",
}
CARD_ATTRIBUTES = {"page_no": "data-page", "post_index": "data-index", "crawled_at": "data-crawled-at"}
#: Without these a card is no listing.
NEEDED = ("date_text", "address_text")

_FIELDS = {name: field for field, name in TEXT_CLASSES.items()}
#: Elements that HTML never closes.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class _Cards(HTMLParser):
    """Collects the cards of one page; the first element of a class in a card gives its text."""

    def __init__(self) -> None:
        super().__init__()
        self.cards: list[dict] = []
        # Open elements, each with what ends when it is closed: the list, a card, or a field.
        self.open: list[tuple[str, str | None]] = []
        self.parts: dict[str, list[str]] = {}
        self.card: dict | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = dict(reversed(attrs))
        classes = (given.get("class") or "").split()
        part = None
        if self.card is not None:
            self.card["has_parking"] |= PARKING_CLASS in classes
            part = next((_FIELDS[c] for c in classes if c in _FIELDS and _FIELDS[c] not in self.card), None)
            if part:
                self.card[part] = ""
                self.parts[part] = []
        elif CARD_CLASS in classes and any(p == LIST_CLASS for _, p in self.open):
            part = CARD_CLASS
            self.card = {"has_parking": False, **{field: given.get(name) for field, name in CARD_ATTRIBUTES.items()}}
        elif LIST_CLASS in classes:
            part = LIST_CLASS
        if tag in _VOID:
            self._end(part)
        else:
            self.open.append((tag, part))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # As in browsers, the slash of <div/> closes nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        # What is left open inside an element ends with it; an end without a start says nothing.
        if any(t == tag for t, _ in self.open):
            while True:
                opened, part = self.open.pop()
                self._end(part)
                if opened == tag:
                    break

    def handle_data(self, data: str) -> None:
        for texts in self.parts.values():
            texts.append(data)

    def _end(self, part: str | None) -> None:
        if part == CARD_CLASS:
            if all(field in self.card for field in NEEDED):
                self.cards.append(self.card)
            self.card = None
        elif part in self.parts:
            self.card[part] = "".join(self.parts.pop(part)).strip()

    def finish(self) -> list[dict]:
        self.close()
        while self.open:
            self._end(self.open.pop()[1])
        return self.cards


def page_cards(html: str | None) -> list[dict]:
    """The cards of a page in their order, all values as text; none for a null or empty page."""
    page = _Cards()
    page.feed(html or "")
    return page.finish()


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """One row per card of all pages (column html), with the columns of crawled cards.

    Texts lose white space at both ends. A missing element gives null, an empty
    one an empty text; a page number, position or time that cannot be read is null.
    Cards without a date or address element are passed over.
    """
    names = [f.name for f in CARD_SCHEMA.fields]
    schema = ", ".join(f"{name} {'boolean' if name == 'has_parking' else 'string'}" for name in names)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch["html"]:
                rows = [[card.get(name) for name in names] for card in page_cards(html)]
                yield pd.DataFrame(rows, columns=names, dtype=object)

    cards = pages.select("html").mapInPandas(read, schema)
    return cards.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in CARD_SCHEMA.fields])
