"""Quality and toxicity scores on labelled documents that the fit did not see."""

import pytest
from pyspark.sql import functions as F

from landlens.llm import quality, toxicity
from landlens.llm.queries import quality_scores, toxicity_scores


@pytest.mark.parametrize(("job", "label", "least"), [(quality_scores, "quality", 0.9), (toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, tables, job, label, least):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col(label).alias("label")).dropna()
    judged = job(spark, tables).filter("held_out").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0]
    assert right >= least


def test_odd_rows_get_scores(spark):
    # Texts made up for the test; the columns score and label must not get in the way.
    rows = [(1, "A fine sentence about rivers and hills.", 1), (2, "buy buy buy buy buy", 0), (3, None, 1), (4, "", 0), (4, "", 0), (None, "x" * 50_000, 1)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, k, k) for i, _, k in rows], "doc_id long, quality int, toxic int")
    for labelled in (labels, labels.limit(0), labels.filter("quality = 1")):
        good = docs.select(quality.quality(quality.fit(docs, labelled)).alias("s")).collect()
        bad = docs.select(toxicity.toxicity(toxicity.fit(docs, labelled))["score"].alias("s")).collect()
        assert len(good) == len(bad) == len(rows)
        assert all(0 <= r.s <= 1 for r in good + bad)


def test_passages_are_the_maximal_scoring_ones():
    def best(scores):
        """The highest-scoring stretch, then those left and right of it."""
        if not scores or max(scores) <= 0:
            return []
        s, e = max(((s, e) for s in range(len(scores)) for e in range(s + 1, len(scores) + 1)), key=lambda p: (round(sum(scores[p[0] : p[1]]), 6), p[0] - p[1]))
        return best(scores[:s]) + [(s, e)] + [(a + e, b + e) for a, b in best(scores[e:])]

    import random

    draw = random.Random(1)
    for _ in range(200):
        scores = [draw.choice([-0.2, -0.2, 1.1013, 2.3047, -1.7071]) for _ in range(12)]
        found = toxicity.passages([(i, s) for i, s in enumerate(scores) if s != -0.2])
        mine = [sum(scores[s:e]) for s, e, _ in found]
        assert sum(mine) == pytest.approx(sum(sum(scores[s:e]) for s, e in best(scores)))
        assert [x for *_, x in found] == pytest.approx(mine)


def test_long_forms_stay_apart():
    # Texts made up for the test: the forms of their words differ only at the end.
    first, second = (quality.indicators(" ".join(["aB1-" * 40 + end] * 3)) for end in ("x", "9"))
    assert first and not set(first) & (set(second) - {f"=\t{k}" for k in range(4)})


def test_words_of_clean_text_speak_against_toxicity(spark):
    # Texts made up for the test: "grim" stands in toxic ones, "kindly" in clean ones.
    rows = [(k, f"text number{k} of its own {'grim grim' if k % 2 else 'kindly'} word{k} here{k} and{k} there{k}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert model.token_score("grim") > 1 and model.token_score("kindly") < -1
    assert model.token_score("text") == toxicity.NEUTRAL
