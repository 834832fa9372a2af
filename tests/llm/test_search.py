"""Near duplicates, benchmark leaks and nearest vectors against brute force, with rows made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from landlens.llm import decontamination, jaccard, neighbours


def grams(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_links_and_classes_are_those_of_brute_force(spark):
    draw = random.Random(2)
    vocabulary = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    base = [draw.choices(vocabulary, k=60) for _ in range(8)]
    docs = []
    for k in range(120):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(60)] = draw.choice(vocabulary)
        docs.append((k, " ".join(words)))
    docs += [(500, None), (501, ""), (502, "?!"), (503, "one two"), (504, "One, two!"), (505, docs[0][1])]
    sets = {i: grams(t or "") for i, t in docs}
    links, top = dict.fromkeys(sets, 0), {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = sorted((top[i], top[j]), reverse=True)
                top = {k: new if t == old else t for k, t in top.items()}
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, links int")
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.similar_documents(table).collect()}
    assert found == {i: (top[i], links[i]) for i in sets}
    kept = jaccard.one_of_each(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(top.values())
    assert jaccard.similar_documents(table.limit(0)).count() == 0


def test_only_places_that_share_a_band_meet(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PLACE", 3)
    words = [f"w{i}" for i in range(3_200)]
    docs = [words[i * 10 : i * 10 + 200] for i in range(300)]  # each is a little like the next
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    links = [0] * len(docs)
    for i, a in enumerate(docs):
        for j in range(i + 1, min(i + 5, len(docs))):
            common = len(set(a) & set(docs[j])) - 4  # runs of five words
            if common >= 0.8 * (2 * 196 - common):
                links[i] += 1
                links[j] += 1
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.similar_documents(table).collect()}
    assert found == {i: (0, n) for i, n in enumerate(links)}
    bands = jaccard._signed(table, 5).select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    placed, meetings = jaccard._meetings(bands)
    places = placed.select("place").distinct().count()
    assert places > 50 and meetings.count() < places**2 / 6


def test_benchmark_items_are_found_with_other_values(spark):
    item = "A train leaves the old station at 60 km per hour and reaches the harbour after 45 minutes, so how far did it travel on that day?"
    other = item.replace("60", "80").replace("45", "30")
    filler = "nothing of this is part of any test at all and it goes on for a while "
    docs = [(1, filler + item + filler), (2, filler + other), (3, filler * 20), (4, None), (5, ""), (5, item)]
    documents = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item, ""), (8, None, ""), (9, "short", ""), (None, item, "")], "item_id long, text string, doc_id string")
    found = decontamination.contaminated(documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7), (5, 7)}
    assert sorted(r.doc_id for r in decontamination.decontaminated(documents, benchmark).collect()) == [3, 4, 5]
    assert decontamination.decontaminated(documents, benchmark.limit(0)).count() == len(docs)


def held(items, *texts):
    """For each text, the items that it holds."""
    block = decontamination.Benchmark.of(items)
    words = decontamination._Words(block.numbers)
    return [{m["item_id"] for m in block.matches(t, words, decontamination.COVERAGE)} for t in texts]


def test_benchmark_items_are_found_in_any_case():
    item = "On Monday a train leaves the old station of Leeds at 60 km per hour and reaches the harbour after 45 minutes in heavy rain."
    other = item.replace("60", "80").replace("Leeds", "York")
    texts = [f"so it says here {t} and more" for t in (item, other)]
    assert held([(7, item)], *texts, *map(str.upper, texts), *map(str.lower, texts), *map(str.title, texts)) == [{7}] * 8
    assert held([(7, item.upper())], *texts[:1], texts[1].replace("York", "Leeds")) == [{7}] * 2


def test_short_items_and_items_of_names_and_numbers_are_found():
    items = ["Did Barack Obama meet Angela Merkel in Berlin?", "12 + 30 = 42, 7 * 8 = 56", "Name three primes.", "?!", "Paris"]
    texts = [f"5 {t} 6" for t in items[:3]] + ["name three  PRIMES", "did they meet in Berlin, 12 + 31 = 43", "", "three primes"]
    assert held(list(enumerate(items)), *texts) == [{0}, {1}, {2}, {2}, set(), set(), set()]


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1500, 16)) + 3 * draw.standard_normal((30, 16))[draw.integers(0, 30, 1500)]
    vectors[10] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 10 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q in range(0, 1500, 10):
        score = unit @ unit[q]
        score[q] = -2
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(score[i] - s) < 1e-9 for _, i, s in own)
        right += len({i for _, i, _ in own} & set(np.argsort(-score, kind="stable")[:5].tolist()))
    assert right >= 0.9 * 5 * 150
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_a_few_words_count_only_as_a_line_of_their_own():
    items = [(0, "Yes"), (1, "in the end")]
    assert held(items, "Yes", "He said yes. So be it", "Well.\nYes.\nNo", "2) yes!", "That is it in the end, or not", "So: in the end.") == [{0}, set(), {0}, {0}, set(), {1}]


def test_equally_near_vectors_come_by_id(spark):
    rows = [(k, [float(k), 2.0 * k, 0.5 * k]) for k in range(1, 400)] + [(0, [1.0, 2.0, 0.5]), (500, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id in (0, 3, 300)")).collect()
    for query, near in ((0, [1, 2, 3, 4, 5]), (3, [0, 1, 2, 4, 5]), (300, [0, 1, 2, 3, 4])):
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == near
