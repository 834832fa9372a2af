"""Secrets in texts, searched by rule through an inverted index of trigrams.

Every rule is a regular expression. What any of its matches must contain gives
a Boolean query over trigrams. The index lists, for each trigram that some
query asks for, the documents that hold it; intersecting the lists leaves few
candidates, and only those are searched with the expression. Rules without a
mandatory trigram search every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import saved
from landlens.llm.spans import labelled, matches


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and what a match must satisfy besides."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None


def _long_value(text: Column) -> Column:
    return F.length(F.regexp_extract(text, r"""^[^:=]*[:=]\x20*["']?(.+)$""", 1)) >= 6


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
        _long_value,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
)
MORE_RULES = (
    # The key goes to its END line; without one, only the BEGIN line is certain.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}+"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
    Rule("url_login", r"://[A-Za-z0-9._%-]++:[A-Za-z0-9._%!$&*+-]{4,}+@"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternative sets of trigrams, one of which every match holds whole, in lower case.

    None if some match holds no trigram for certain. Runs of literal characters
    give the trigrams; whatever is optional, or one of several characters, ends
    a run.
    """
    from re import _constants as kinds
    from re import _parser as parser

    def joined(items) -> list[frozenset[str]]:
        options, run = [frozenset()], ""

        def close() -> None:
            nonlocal run, options
            grams = frozenset(run[k : k + 3] for k in range(len(run) - 2))
            options, run = [o | grams for o in options], ""

        for kind, value in items:
            if kind is kinds.LITERAL:
                run += chr(value).lower()
                continue
            close()
            if kind is kinds.SUBPATTERN:
                inner = joined(value[3])
            elif kind is kinds.BRANCH:
                inner = [o for part in value[1] for o in joined(part)]
            elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT) and value[0] > 0:
                inner = joined(value[2])
            else:
                continue
            options = [a | b for a in options for b in inner]
        close()
        return options

    options = list(dict.fromkeys(joined(parser.parse(pattern))))
    return options if all(options) else None


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given trigrams, without regard to case."""
    lower = documents.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(g)), F.lit(g)) for g in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, kinds): the rules whose query a document satisfies."""
    asked = [(kind, k, gram, len(grams)) for kind, q in queries.items() for k, grams in enumerate(q) for gram in sorted(grams)]
    asked = index.sparkSession.createDataFrame(asked, "kind string, option int, trigram string, n int")
    held = index.distinct().join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "option", "n").count()
    return held.filter("count = n").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) of every document; null and empty texts have no spans.

    Spans are sorted by start, then in the order of the rules. Documents
    without a doc_id are not in the index, so every rule searches them.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) is not None}
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if queries:
        grams = sorted({g for q in queries.values() for o in q for g in o})
        found = saved(candidates(saved(trigram_index(texts, grams), "trigrams"), queries), "candidates")
        texts = texts.join(found, "doc_id", "left")
    else:
        texts = texts.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    parts = []
    for k, rule in enumerate(rules):
        part = labelled(matches(F.col("text"), rule.pattern), rule.kind, k, rule.keep)
        if rule.kind in queries:
            search = F.col("doc_id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
            part = F.when(search, part).otherwise(none)
        parts.append(part)
    return texts.select("doc_id", F.array_sort(F.concat(*parts)).alias("spans"))
