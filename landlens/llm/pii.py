"""Personal data: exact patterns, and a span classifier taught by weak labelers.

Emails, addresses of machines, payment cards and international phone numbers
are certain by their form. Other candidates (personal names, account numbers,
numbers written in groups) are not. For these, labelers by format, by word
lists and by context vote or abstain; expectation-maximisation on how often
each combination of votes occurs estimates how reliable every labeler is; and
the probabilities it gives train the classifier that decides on each span.
Everything that touches a text is a built-in function.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import saved
from landlens.llm.spans import labelled, matches

# Possessive quantifiers keep long runs linear; \G lets a match begin where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Candidates without a certain form: numbers in groups, account numbers, two capitalised words.
CANDIDATE = (
    r"(?=[0-9\p{Lu}])(?:(?<![0-9A-Za-z+./-])[0-9]{2,4}+(?:[\x20./-][0-9]{2,4}+){2,5}+(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![0-9A-Za-z])"
    r"|(?<![\p{L}])\p{Lu}\p{Ll}++\x20\p{Lu}\p{Ll}++(?![\p{L}]))"
)
GIVEN_NAMES = (
    "Alice Anna Anne Carlos Carmen Christine David Elena Emma Francois Hans Ivan James Jean John José Juan Julia Karl "
    "Laura Lucas Luis Maria Marie Mark Martin Mary Michael Paul Peter Pierre Robert Sarah Sophie Thomas William"
).split()
NOT_NAMES = (
    "January February March April May June July August September October November December Monday Tuesday Wednesday "
    "Thursday Friday Saturday Sunday New North South East West San Los General Public United The This In And"
).split()
PERSONAL_CONTEXT = r"(?i)(?<!\p{L})(?:mr|mrs|ms|dr|name|contact|call|tel|phone|fax|account|iban|ssn|born|passport)\b[^\n]{0,12}$"
OTHER_CONTEXT = r"(?i)(?<!\p{L})(?:version|page|isbn|order|price|total|chapter|section|figure|table|copyright)\b[^\n]{0,12}$"
PERSONAL_FORM = r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|[A-Z]{2}[0-9]{2}.*)$"
DATE_FORM = r"^(?:[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{2,4}|[0-9]{4}([./-])[0-9]{2}\2[0-9]{2})$"
LABELERS = ("form", "given_name", "not_name", "personal_context", "other_context", "digits")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    digits = F.reverse(_digits(text))

    def weigh(total: Column, k: Column) -> Column:
        d = F.substring(digits, k, 1).cast("int")
        return total + F.when(k % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0


def _byte_parts(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split(text, r"\."), lambda p: F.right(p, F.lit(9)).cast("int") <= 255
    )


def certain_spans(text: Column) -> Column:
    """Emails, IP addresses, cards and phone numbers, sorted by start and then in that order of kinds."""

    def length(low: int, high: int):
        return lambda t: F.length(_digits(t)).between(low, high)

    return F.array_sort(
        F.concat(
            labelled(matches(text, EMAIL, "@"), "email", 0),
            labelled(matches(text, IP), "ip", 1, _byte_parts),
            labelled(matches(text, CARD), "card", 2, lambda t: F.when(length(14, 19)(t), _luhn(t)).otherwise(False)),
            labelled(matches(text, PHONE, "+"), "phone", 3, length(10, 15)),
        )
    )


def _vote(*cases: tuple[Column, int]) -> Column:
    vote = F.lit(0)
    for condition, value in reversed(cases):
        vote = F.when(condition, value).otherwise(vote)
    return vote


def uncertain_spans(text: Column, certain: Column) -> Column:
    """Candidates that overlap no certain span, each with its kind, shape and the labelers' votes.

    A vote is 1 for personal, -1 for not personal, 0 for no opinion.
    """

    def judged(s: Column) -> Column:
        found = s["text"]
        before = F.substring(text, F.greatest(s["start"] - 29, F.lit(1)), F.least(s["start"], F.lit(30)))
        first = F.substring_index(found, " ", 1)
        number, n = found.rlike("^[0-9]"), F.length(_digits(found))
        votes = (
            _vote((found.rlike(PERSONAL_FORM), 1), (found.rlike(DATE_FORM), -1)),
            _vote((first.isin(GIVEN_NAMES), 1)),
            _vote((first.isin(NOT_NAMES) | F.substring_index(found, " ", -1).isin(NOT_NAMES), -1)),
            _vote((before.rlike(PERSONAL_CONTEXT), 1)),
            _vote((before.rlike(OTHER_CONTEXT), -1)),
            _vote((number & (n >= 9), 1), (number, -1)),
        )
        kind = F.when(number, "number").when(found.rlike("^[A-Z]{2}"), "account").otherwise("name")
        shape = F.when(number, F.regexp_replace(found, "[0-9]", "9")).otherwise(kind)
        return F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            kind.alias("kind"),
            shape.alias("shape"),
            F.concat_ws(",", *votes).alias("votes"),
        )

    free = F.filter(
        matches(text, CANDIDATE),
        lambda s: ~F.exists(certain, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])),
    )
    return F.transform(free, judged)


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a candidate is personal: a start value, and what its shape and each vote add."""

    start: float = -3.0
    shapes: dict[str, float] = field(default_factory=dict)
    votes: dict[tuple[int, int], float] = field(default_factory=dict)

    def personal(self, s: Column) -> Column:
        """Whether the log-odds of a candidate are above zero."""
        total = F.lit(self.start)
        if self.shapes:
            table = F.create_map(*[F.lit(x) for pair in sorted(self.shapes.items()) for x in pair])
            total += F.coalesce(F.try_element_at(table, s["shape"]), F.lit(0.0))
        votes = F.split(s["votes"], ",")
        for (k, value), weight in sorted(self.votes.items()):
            total += F.when(votes[k] == str(value), weight).otherwise(0.0)
        return total > 0


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is personal for each combination of votes, by expectation-maximisation.

    Every labeler has one rate of each vote per class. It starts out as right in
    four of five votes, and made-up counts in that proportion keep it from
    turning round where votes are rare.
    """
    total = sum(patterns.values())
    belief = {v: 1 / (1 + math.exp(-1.4 * sum(v))) for v in patterns}
    for _ in range(rounds):
        share = (sum(belief[v] * n for v, n in patterns.items()) + 1) / (total + 4)
        odds = dict.fromkeys(patterns, math.log(share / (1 - share)))
        for k in range(len(LABELERS)):
            rate = {(c, x): 8.0 if c == x else 2.0 if x else 10.0 for c in (1, -1) for x in (-1, 0, 1)}
            for v, n in patterns.items():
                rate[1, v[k]] += belief[v] * n
                rate[-1, v[k]] += (1 - belief[v]) * n
            sums = {c: sum(rate[c, x] for x in (-1, 0, 1)) for c in (1, -1)}
            for v in patterns:
                if v[k]:
                    odds[v] += math.log(rate[1, v[k]] / sums[1]) - math.log(rate[-1, v[k]] / sums[-1])
        belief = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for v, x in odds.items()}
    return belief


def train(candidates: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidates, given as a column `uncertain` of arrays.

    Only the counts of each shape with each combination of votes come to the
    driver; the patterns leave few shapes. Without candidates nothing is personal.
    """
    one = candidates.select(F.explode("uncertain").alias("s")).groupBy("s.shape", "s.votes").count().collect()
    if not one:
        return SpanClassifier()
    rows = [(r["shape"], tuple(map(int, r["votes"].split(","))), r["count"]) for r in one]
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for _, votes, n in rows:
        patterns[votes] += n
    belief = reliabilities(patterns)
    sums: dict = defaultdict(lambda: [1.0, 1.0])
    for shape, votes, n in rows:
        for key in ("all", shape, *((k, v) for k, v in enumerate(votes) if v)):
            sums[key][0] += belief[votes] * n
            sums[key][1] += (1 - belief[votes]) * n
    start = math.log(sums["all"][0] / sums["all"][1])
    weight = {k: math.log(a / b) - start for k, (a, b) in sums.items()}
    return SpanClassifier(
        start,
        {k: w for k, w in weight.items() if isinstance(k, str) and k != "all"},
        {k: w for k, w in weight.items() if isinstance(k, tuple)},
    )


def spans_of(classifier: SpanClassifier, certain: Column, uncertain: Column) -> Column:
    """Certain spans and the candidates that the classifier takes for personal, sorted."""
    chosen = F.transform(
        F.filter(uncertain, classifier.personal),
        lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return F.array_sort(F.concat(certain, chosen))


def with_candidates(documents: DataFrame) -> DataFrame:
    """The documents with columns `certain` and `uncertain`; a null text has no spans."""
    documents = documents.withColumn("certain", certain_spans(F.col("text")))
    return documents.withColumn("uncertain", uncertain_spans(F.col("text"), F.col("certain")))


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, certain, spans) of every document: the spans certain by form, and all personal ones."""
    found = saved(with_candidates(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).drop("text"), "personal")
    return found.select("doc_id", "certain", spans_of(train(found), F.col("certain"), F.col("uncertain")).alias("spans"))
