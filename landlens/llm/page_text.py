"""Main text of web pages, without what a site repeats on its pages.

Every page is read into a tree of elements, and each element that can be part
of a site's template is hashed with all it holds. Spark counts on how many pages
of its host each hash occurs. An element found in several different articles is
template and goes; what is left of the article is the text.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import saved

#: An element is template on at least so many pages of a host with different texts, however large the host is.
MIN_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
DROPPED = frozenset(
    "head title script style noscript template iframe object svg canvas nav footer aside form button select textarea "
    "input dialog menu".split()
)
#: Words in class, id or role that mark what is not the article.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
    "footer menu modal nav navigation navbar newsletter notice notices popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe widget replies respond".split()
)
#: Those of them whose elements often hold articles that are not the page's own.
OTHERS = frozenset("comment comments disqus related replies respond".split())
#: Words that say what a marked element is made of: "share-buttons" is for sharing, "related-work" may be a chapter.
PLACES = frozenset(
    "area bar block body bottom box button buttons container content footer form header icon icons inner item items left "
    "link links list main outer panel post posts right section signup title top widget widgets wrap wrapper".split()
)
#: Elements that hold the article whatever they are marked as.
WHOLE = frozenset("page html body main article".split())
#: Elements that recur in articles without being template, and all they hold.
RECURRING = frozenset("table caption thead tbody tfoot tr td th ul ol li dl dt dd blockquote pre".split())
#: Elements that a start tag of the same group ends.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

#: Quotes hold a value, and any > in it, only right after an equals sign.
_PART = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""", re.S)
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
#: Elements inside each other that are told apart, as in browsers; what lies deeper belongs to the last of them.
MAX_DEPTH = 200
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """An element: what it is called and marked as, and its texts and elements in order."""

    tag: str
    marks: str = ""
    parts: list[Element | str] = field(default_factory=list)
    #: Names of elements inside that tell where the article is: h1, main, article.
    around: set[str] = field(default_factory=set)

    def digest(self, found: dict[int, list[Element]], article: bool) -> bytes:
        """Hash of the element with all it holds; `found` collects those that may be template, in an article or a whole page."""
        inside = {} if article and self.tag in RECURRING else found
        parts = (p.digest(inside, article) if isinstance(p, Element) else " ".join(p.split()).encode() for p in self.parts)
        own = hashlib.blake2b(b"\0".join([self.tag.encode(), self.marks.encode(), *parts]), digest_size=8).digest()
        recurring = self.tag in WHOLE or (article and self.tag in RECURRING)
        if not recurring and self.tag not in INLINE and (self.marks or self.tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6")):
            found.setdefault(int.from_bytes(own, "big", signed=True), []).append(self)
        return own

    def dropped(self) -> bool:
        """Whether its name or its marks say that it is no part of the article."""
        return self.tag in DROPPED or (bool(_marks(self.marks)) and not self.around & {"h1", "main"} and self.tag not in ("html", "body"))

    def dropped_inside(self) -> bool:
        """The same for an element in an article, where a single word of a longer name says little."""
        return self.dropped() and (self.tag in DROPPED or _only_marks(self.marks))


@lru_cache(10_000)
def _marks(marks: str) -> frozenset[str]:
    return MARKS.intersection(w.lower() for w in _WORDS.findall(marks))


@lru_cache(10_000)
def _only_marks(marks: str) -> bool:
    """Whether some name is made of marking words and places alone."""
    names = ([w.lower() for w in _WORDS.findall(name)] for name in marks.split())
    return any(MARKS.intersection(words) and (MARKS | PLACES).issuperset(words) for words in names)


def _marking(attributes: str) -> str:
    """The values of class, id and role."""
    if "=" not in attributes:
        return ""
    return " ".join(v.strip("\"'") for name, v in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role"))


def parse(page: str) -> Element:
    """Tree of a page; tags left open end where their parent does, and paragraphs where a block begins."""
    root = Element("page")
    stack, at = [root], 0
    deeper: Counter[str] = Counter()
    while (m := _PART.search(page, at)) is not None:
        if m.start() > at:
            stack[-1].parts.append(entities.unescape(page[at : m.start()]))
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            if deeper[tag]:
                deeper[tag] -= 1
                stack[-1].parts.append(Element(tag))
                continue
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth and not (tag in INLINE and any(e.tag not in INLINE for e in stack[depth + 1 :])):
                del stack[depth:]
            continue
        if tag not in INLINE:
            open_p = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag not in INLINE), 0)
            if open_p and stack[open_p].tag == "p":
                del stack[open_p:]
        if tag in ENDS:
            ended, limits = ENDS[tag]
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in limits:
                    break
                if stack[k].tag in ended:
                    del stack[k:]
                    break
        element = Element(tag, _marking(m[3]))
        stack[-1].parts.append(element)
        if tag in ("h1", "main", "article") and not any(e.tag in DROPPED for e in stack):
            for e in stack:
                e.around.add(tag)
        if tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not m[3].endswith("/"):
            if len(stack) < MAX_DEPTH:
                stack.append(element)
            else:
                deeper[tag] += 1
    tail = page[at:]
    stack[-1].parts.append(entities.unescape(tail if "<" not in tail else tail[: tail.rindex("<")]))
    return root


def _articles(element: Element, tags: tuple[str, ...], wrapped: bool = False) -> list[Element]:
    """The outermost elements of the given names that are part of the page's text.

    With `wrapped`, also those in marked elements, unless these hold comments or the like.
    """
    out: list[Element] = []
    for part in element.parts:
        if not isinstance(part, Element) or part.tag in DROPPED:
            continue
        if part.tag in tags:
            out.append(part)
        elif part.tag in WHOLE or not part.dropped() or (wrapped and not _marks(part.marks) & OTHERS):
            out += _articles(part, tags, wrapped)
    return out


def _content(root: Element) -> list[Element]:
    """The elements that hold the article; the whole page if none is named so."""
    if found := _articles(root, ("article",)) or _articles(root, ("main",)):
        return found
    # Articles in marked elements can be the page's own in a wrapper, or teasers beside its text.
    wrapped = _articles(root, ("article",), wrapped=True) if "article" in root.around else []
    return wrapped if len(_text(wrapped)) > len(_text([root])) else [root]


def _elements(articles: list[Element]) -> dict[int, list[Element]]:
    """The elements in an article that may be template, by their hash."""
    found: dict[int, list[Element]] = {}
    for article in articles:
        for part in article.parts:
            if isinstance(part, Element):
                part.digest(found, article.tag != "page")
    return found


def _template(articles: list[Element], template: Mapping[int, int]) -> set[int]:
    """id() of the elements that go, given on how many pages each hash is.

    The most common go first. Those that would take most of an article with them
    are the article, which the site has on several pages.
    """
    gone: set[int] = set()
    found = sorted(((template[h], id(e)) for h, same in _elements(articles).items() if h in template for e in same), reverse=True)
    least = len(_text(articles)) / 2 if found and articles[0].tag != "page" else 0
    for _, level in groupby(found, key=lambda f: f[0]):
        more = gone | {e for _, e in level}
        if len(_text(articles, more)) < least:
            break
        gone = more
    return gone


def _text(articles: list[Element], gone: set[int] | frozenset[int] = frozenset()) -> str:
    """Text of some elements, one block a line, without the elements whose id() is in `gone`."""
    blocks, line = [], []
    inside = bool(articles) and articles[0].tag != "page"

    def read(element: Element) -> None:
        if id(element) in gone or (element.tag == "header" and articles[0].tag == "page"):
            return
        block = element.tag not in INLINE
        if block:
            close()
        elif element.tag == "br":
            line.append(" ")
        for part in element.parts:
            if not isinstance(part, Element):
                line.append(part)
            elif not (part.dropped_inside() if inside else part.dropped()):
                read(part)
        if block:
            close()

    def close() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    for article in articles:
        read(article)
    close()
    return "\n".join(blocks)


def main_text(page: str | None, template: Mapping[int, int] | None = None) -> str:
    """Text of a page's article, one block a line; empty for null and empty pages.

    Elements whose hash is in `template`, with the number of pages that have it, go, but never most of an article.
    """
    if not page:
        return ""
    articles = _content(parse(page))
    return _text(articles, _template(articles, template) if template else frozenset())


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def page_templates(pages: DataFrame) -> DataFrame:
    """(page_id, template): hashes of the elements of each page that its host repeats, and on how many different texts.

    Copies of an article count once, so that they do not make its parts template.
    """

    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, hosts, hashes, texts = [], [], [], []
            for page_id, host, page in zip(rows["page_id"], rows["host"], rows["html"], strict=True):
                articles = _content(parse(page))
                if not (found := _elements(articles)):
                    continue
                text = hashlib.blake2b(_text(articles).encode("utf-8", "replace"), digest_size=8).digest()
                ids += [page_id] * len(found)
                hosts += [host] * len(found)
                hashes += found
                texts += [int.from_bytes(text, "big", signed=True)] * len(found)
            columns = {"page_id": (ids, rows["page_id"].dtype), "host": (hosts, object), "hash": (hashes, "int64"), "text": (texts, "int64")}
            yield pd.DataFrame({name: pd.Series(values, dtype=kind) for name, (values, kind) in columns.items()})

    read = pages.select("page_id", _host(F.col("url")).alias("host"), "html")
    read = read.filter("page_id is not null and host <> '' and html is not null")
    kind = pages.schema["page_id"].dataType.simpleString()
    found = saved(read.mapInPandas(elements, f"page_id {kind}, host string, hash long, text long"), "elements")
    often = found.groupBy("host", "hash", "text").count().groupBy("host", "hash")
    often = often.agg(F.count("*").alias("texts"), F.sum("count").alias("pages")).filter(F.col("texts") >= MIN_PAGES)
    return found.join(often, ["host", "hash"]).groupBy("page_id").agg(F.collect_list(F.struct("hash", "pages")).alias("template"))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; pages without an id or a readable host keep all of their article."""

    @F.pandas_udf("string")
    def extract(html: pd.Series, hashes: pd.Series, counts: pd.Series) -> pd.Series:
        known = [None if h is None else dict(zip(h.tolist(), n.tolist(), strict=True)) for h, n in zip(hashes, counts, strict=True)]
        return pd.Series([main_text(h, t) for h, t in zip(html, known, strict=True)], dtype=object)

    joined = pages.select("page_id", "url", "html").join(saved(page_templates(pages), "templates"), "page_id", "left")
    return joined.select("page_id", "url", extract("html", "template.hash", "template.pages").alias("text"))
