"""Repeated passages against a brute-force search."""

import random
from collections import defaultdict

import pandas as pd

from landlens.llm.repeats import _anchors, maximal_repeats, pieces, without_repeats


def removed_bytes(docs, least=50):
    """For each document, which bytes lie in a string that starts in an earlier one."""
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        if doc_id is not None:
            for k in range(len(data) - least + 1):
                first[data[k : k + least]] = min(doc_id, first.get(data[k : k + least], doc_id))
    out = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = set()
        if doc_id is not None:
            for k in range(len(data) - least + 1):
                if first[data[k : k + least]] < doc_id:
                    gone.update(range(k, k + least))
        out.append((doc_id, bytes(b for k, b in enumerate(data) if k not in gone), len(gone)))
    return out


def made_up_documents():
    """Texts made up for the test: shared passages with random surroundings, copies, runs and odd rows."""
    draw = random.Random(3)
    words = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(n))
    shared = [words(n) for n in (9, 12, 15, 40)]
    docs = [(k, words(draw.randint(0, 20)) + draw.choice(shared)[draw.randint(0, 9) :] + words(draw.randint(0, 20))) for k in range(150)]
    docs += [(200 + k, docs[k][1]) for k in range(10)]
    docs += [(300, "a" * 120), (301, "b" + "a" * 70), (302, "ab" * 60), (303, "a" * 49), (304, "a" * 50)]
    return docs + [(305, None), (306, ""), (None, docs[0][1]), (7, docs[40][1]), (7, docs[7][1])]


def check(spark):
    docs = made_up_documents()
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, keys string")
    found = [(r["doc_id"], bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["removed"])) for r in without_repeats(table).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(found, key=order) == sorted(removed_bytes(docs), key=order)


def test_removes_what_brute_force_removes(spark):
    check(spark)


def test_very_common_phrases_give_the_same(spark, monkeypatch):
    monkeypatch.setattr("landlens.llm.repeats.GROUP", 3)
    check(spark)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_strings_fall_into_pieces_with_equal_anchors():
    passage = "the quick brown fox jumps over the lazy dog near the river bank"
    anchor = {}
    for text in (f"abc {passage} xyz", f"something else {passage}!"):
        data = text.encode()
        grams, _, starts, ends = pieces(data)
        assert starts[0] == 0 and ends[-1] == len(data) and max(ends - starts) <= 80
        for g, s, e in zip(grams, starts, ends):
            for k in range(s, e - 49):
                assert anchor.setdefault(data[k : k + 50], g) == g


def test_maximal_repeats_are_those_of_brute_force():
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab", k=30)).encode() for _ in range(6)]
    places = defaultdict(set)
    for t, text in enumerate(texts):
        for s in range(len(text)):
            for e in range(s + 4, len(text) + 1):
                places[text[s:e]].add((t, s))
    expected = {}
    for string, at in places.items():
        before = {texts[t][s - 1] if s else (t,) for t, s in at}
        after = {texts[t][s + len(string)] if s + len(string) < len(texts[t]) else (t,) for t, s in at}
        if len(at) > 1 and len(before) > 1 and len(after) > 1:
            expected[string] = at
    found = {}
    for length, numbers, starts in maximal_repeats(texts, 4):
        at = set(zip(numbers.tolist(), starts.tolist()))
        t, s = min(at)
        found[texts[t][s : s + length]] = at
    assert found == expected


def test_anchors_are_found_without_hashing_the_pieces(monkeypatch):
    texts = [(t or "").encode() for _, t in made_up_documents()]
    expected = [sorted(set(pieces(t)[0].tolist())) for t in texts]
    monkeypatch.setattr("landlens.llm.repeats.run_hashes", None)
    found = next(_anchors(iter([pd.DataFrame({"doc_id": range(len(texts)), "text": texts})])))
    assert found.groupby("doc_id")["gram"].apply(list).to_dict() == {k: g for k, g in enumerate(expected) if g}
