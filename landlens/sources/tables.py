"""Batch sources: listing tables, landing area, published views, indicators."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from landlens.functions.listing import month_from_label, utc_date
from landlens.ledger import Ledger
from landlens.schema import (
    CARD_SCHEMA,
    DISTRICT_VIEW_SCHEMA,
    INDICATOR_FACTORS,
    INDICATOR_SCHEMA,
    LANDED_COLUMNS,
    LANDED_LISTING_SCHEMA,
    MESSAGE_SCHEMA,
)
from landlens.sources.written import read_written


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed listing records, in the declared column order."""
    return spark.read.schema(LANDED_LISTING_SCHEMA).parquet(table_path(tables_dir, "listings")).select(*LANDED_COLUMNS)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_messages").select(
        *[f.name for f in MESSAGE_SCHEMA.fields]
    )


def read_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_cards").select(
        *[f.name for f in CARD_SCHEMA.fields]
    )


def read_listings_json(spark: SparkSession, path: str) -> DataFrame:
    """Listing files holding one JSON array document each (crawler output)."""
    return (
        spark.read.schema(LANDED_LISTING_SCHEMA)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .json(path)
    )


#: Folder of a landing area that holds the merged files of compacted days; readers of all files pass over it.
MERGED = "_merged"

_LANDED_BY_DAY = StructType([*LANDED_LISTING_SCHEMA.fields, StructField("landing_date", DateType())])


def from_landing_area(
    spark: SparkSession,
    base: str,
    read: Callable[[str, str], DataFrame],
    from_date: str | None = None,
    to_date: str | None = None,
) -> DataFrame | None:
    """What `read(root, path)` finds in the files that count for a range of days, with their landing_date.

    Days that were compacted come from their merged files, the others from the
    files they landed in. With both ends given, each path is a pattern that
    names just the day folders of the range, so an area holding years of days is
    not listed in full for a short range. None if the range has no day.
    """
    parts = dict(Ledger(spark, os.path.join(base, MERGED)).folders())
    merged = [d for days in parts.values() for d in days]
    parts = {folder: [d for d in days if (from_date or d) <= d <= (to_date or d)] for folder, days in parts.items()}
    found = []
    if from_date and to_date:
        start, end = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
        days = [str(start + dt.timedelta(days=i)) for i in range((end - start).days + 1)]
        parts[base] = [d for d in days if d not in merged]
    else:
        rows, day = read(base, base), F.col("landing_date").cast("string")
        found.append(rows.filter(~day.isin(merged) & day.between(from_date or "0", to_date or "9")) if merged or from_date or to_date else rows)
    for root, days in parts.items():
        if days:
            found.append(read(root, os.path.join(root, f"landing_date={{{','.join(days)}}}")))
    return reduce(DataFrame.unionByName, found) if found else None


def read_landed(
    spark: SparkSession,
    base: str,
    from_date: str | None = None,
    to_date: str | None = None,
) -> DataFrame:
    """Listing records of a landing area laid out as base/landing_date=YYYY-MM-DD/.

    The date filter is on the partition column, so only the folders of the
    requested days are read (partition pruning).
    """

    def read(root: str, path: str) -> DataFrame:
        return read_written(spark, path, _LANDED_BY_DAY, "json", basePath=root)

    rows = from_landing_area(spark, base, read, from_date, to_date)
    return spark.createDataFrame([], _LANDED_BY_DAY) if rows is None else rows


def read_landed_dated_folders(spark: SparkSession, base: str, from_date: str, to_date: str) -> DataFrame:
    """Listing records of a landing area laid out as base/YYYY/MM/DD/*.jsonl.

    Bare date folders carry no partition column, so the reader is handed one
    pattern naming only the folders of the requested days; days with no
    folder are skipped, on local disk and on cluster file systems alike.
    """
    start, end = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    if end < start:
        return spark.createDataFrame([], LANDED_LISTING_SCHEMA)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    folders = ",".join(f"{d.year:04d}/{d.month:02d}/{d.day:02d}" for d in days)
    reader = spark.read.schema(LANDED_LISTING_SCHEMA).option("recursiveFileLookup", True)
    try:
        return reader.json(os.path.join(base, f"{{{folders}}}"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_LISTING_SCHEMA)


def write_landing_area(df: DataFrame, base: str, max_records_per_file: int = 1_000_000, compression: str = "none") -> None:
    """Write listing records into a landing area partitioned by the UTC day landed.

    Rows are range-partitioned on (day, landing time, row hash) before the
    write, so each task holds a contiguous run of days and the area gets about
    one file per task plus one per day, not one per task and day (records that
    arrive out of order would otherwise put a small file of every day in every
    task). The landing time and the row hash split a day holding a large share
    of the rows over several tasks; the hash is of the row itself, so a retried
    task sends every row to the same place. Readers take compressed files as they are.
    """
    day = utc_date("landed_at")
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    (
        df.withColumn("landing_date", day)
        .repartitionByRange("landing_date", "landed_at", row_hash)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("compression", compression)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .partitionBy("landing_date")
        .json(base)
    )


def read_batch_view(spark: SparkSession, path: str) -> DataFrame:
    """A published district view: explicit schema, city from the partition folders."""
    return spark.read.schema(DISTRICT_VIEW_SCHEMA).json(path)


def read_indicators(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Monthly indicators with a declared schema (JSON documents or Parquet)."""
    reader = spark.read.schema(INDICATOR_SCHEMA)
    df = reader.parquet(path) if fmt == "parquet" else reader.json(path)
    return df.select("year_month", *INDICATOR_FACTORS)


def indicator_months(indicators: DataFrame) -> DataFrame:
    """Indicator rows with a readable month, each given its first day as `month`.

    Revised months given twice stay as two rows; nothing is merged.
    """
    return indicators.select(
        month_from_label("year_month").alias("month"), "year_month", *INDICATOR_FACTORS
    ).filter(F.col("month").isNotNull())
