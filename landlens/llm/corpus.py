"""Helpers shared by the corpus operators: tables, word hashes, label samples."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.session import run_dir

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 16
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, _CHUNK), _powers(_INVERSE, _CHUNK)

#: Bytes that belong to words: ASCII letters and digits, and every byte of a non-ASCII character.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few MB: texts can be long, and a batch is held several times."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a folder of tables."""
    _bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, written below the shared checkpoint folder and read back.

    This cuts the lineage, so that a lost executor costs no earlier stage, and
    frees what the rows took on the way: their shuffle files go with the write.
    """
    spark = df.sparkSession
    _bound_batches(spark)
    path = os.path.join(run_dir(spark, name), "rows")
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.select("*").write.parquet(path)  # the setting counts where a DataFrame is made
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True where the checksum of the id, written as text, falls into `fold`."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def label_sample(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most `limit` labelled ids, the same ones on every run, as (doc_id, label)."""
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of some runs of bytes, which depends on the bytes alone, not on where they stand."""
    # Powers of an odd base, so that a sum over a run can be shifted back to position 0.
    short = len(data) <= _CHUNK
    up = _UP[: len(data)] if short else _powers(_BASE, len(data))
    down = _DOWN if short else _powers(_INVERSE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order, without regard to case.

    A word is a run of letters and digits; characters outside ASCII count as
    letters. Each hash depends on the word alone, not on where it stands.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _WORD_BYTE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return run_hashes(data, starts, ends)


def shingles(text: str, width: int = 5) -> np.ndarray:
    """The distinct hashes of all runs of `width` words, sorted; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    h = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        h = h * np.uint64(_BASE) + words[k : k + n]
    return np.unique(mix(h))
