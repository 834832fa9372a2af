"""Ready-made jobs of the corpus operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm import (
    decontamination,
    jaccard,
    neighbours,
    packing,
    page_text,
    pieces,
    pii,
    quality,
    repeats,
    secret_scan,
    toxicity,
    whitening,
)
from landlens.llm.corpus import in_fold, table
from landlens.llm.spans import count, listed

PIECE_MODEL, WORD_TOKENIZER = "piece_bpe_32k.model", "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ids is kept out of the fit."""
    documents, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = in_fold("doc_id", 3, 1)
    model = toxicity.fit(documents, labels.filter(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("t"))
    return judged.select(
        "doc_id",
        "held_out",
        F.col("t.score").alias("score"),
        (F.col("t.score") >= 0.7).cast("int").alias("predicted"),
        F.size("t.passages").alias("n_passages"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard.similar_documents(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, as pairs of ids."""
    return decontamination.contaminated(*(table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizers, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the SentencePiece ids of every document and of the text they decode to."""
    documents = table(spark, tables_dir, "documents")
    return documents.select("doc_id", pieces.coded(piece_model()).alias("c")).select("doc_id", "c.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = pii.personal_data(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[count(F.col("certain"), kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(listed(F.col("certain")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    found = secret_scan.secrets(table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.withColumn("base", base).select(
        "doc_id",
        *[count(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled ids is kept out of the fit."""
    documents, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = in_fold("doc_id", 5, 0)
    model = quality.fit(documents, labels.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.page_texts(table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    found = repeats.without_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every vector, with what each explains and how exact they are."""
    vectors = whitening.fixed_point(table(spark, tables_dir, "embeddings"))
    model = whitening.fit(vectors, components=16)
    sums = F.lit(model.sums.tolist()).cast("array<long>")
    gaps = F.zip_with("x", sums, lambda x, s: x * model.n - s)
    shares = F.lit((model.variances / model.total).tolist() if model.n else []).cast("array<double>")
    return (
        whitening.whitened(vectors, model)
        .withColumn("deviation", F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: total + g * g))
        .select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
        .select(
            "vec_id",
            (F.col("k") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("k")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer of words in a folder of tokenizers, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences."""
    pieces = packing.packed(table(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
