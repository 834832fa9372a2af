"""Corpus preparation: from raw documents to the token ids a language model is trained on.

Each stage takes (spark, documents, tables folder) and returns documents; `run`
writes what a stage returns and hands the written rows to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm import decontamination, jaccard, pieces, pii, toxicity
from landlens.llm.corpus import saved, table
from landlens.llm.queries import piece_model
from landlens.llm.spans import replaced

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(model)["score"] < TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.decontaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; n_chars follows the new text."""
    found = pii.with_candidates(docs)
    # Both columns are kept: alone, the second would work out the first anew for every candidate.
    classifier = pii.train(saved(found.select("certain", "uncertain"), "candidates"))
    spans = pii.spans_of(classifier, F.col("certain"), F.col("uncertain"))
    masked = found.withColumn("spans", spans).withColumn("text", replaced(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    coded = docs.select("doc_id", pieces.coded(piece_model()).alias("c"))
    return coded.select("doc_id", "c.ids", F.size("c.ids").alias("n_tokens"), "c.text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
