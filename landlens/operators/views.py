"""Batch views of the serving layer: per-city aggregates over all landed rows.

Each view is one scan, one partial + final aggregation and a sort of the
small result. Repeated rows count, as they always have in these views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.functions.listing import (
    as_double,
    month_label,
    not_blank,
    parse_post_date,
    price_per_m2,
)
from landlens.operators.clean import (
    DISTRICT_AVG,
    DISTRICT_COUNT,
    MONTH_AVG,
    MONTH_MEDIAN,
    apply_profile,
    with_city,
)

# percentile_approx accuracy: the rank is off by at most rows/accuracy. The
# sketch merges values only from about half that many rows on, so medians of
# groups of up to 10,000 rows are exact.
MEDIAN_ACCURACY = 40_000


def _ppm2(df: DataFrame) -> DataFrame:
    return df.withColumn("ppm2", price_per_m2("gia_ban", "dien_tich"))


def month_avg_price(listings: DataFrame) -> DataFrame:
    """Mean price per m2 by city and posting month (yyyy-MM)."""
    rows = _ppm2(apply_profile(with_city(listings), MONTH_AVG))
    return (
        rows.groupBy("city_norm", month_label(parse_post_date("ngay_dang")).alias("month"))
        .agg(F.avg("ppm2").alias("gia_tb_m2_trieu"))
        .orderBy("city_norm", "month")
    )


def month_median_price(listings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median and mean price per m2 by city and posting month."""
    rows = _ppm2(apply_profile(with_city(listings), MONTH_MEDIAN))
    return (
        rows.groupBy("city_norm", month_label(parse_post_date("ngay_dang")).alias("month"))
        .agg(
            F.percentile_approx("ppm2", 0.5, accuracy).alias("gia_trung_vi_m2_trieu"),
            F.avg("ppm2").alias("gia_tb_m2_trieu"),
        )
        .orderBy("city_norm", "month")
    )


def district_avg_price(listings: DataFrame) -> DataFrame:
    """Mean price per m2 by city and raw district name, highest first."""
    rows = _ppm2(apply_profile(with_city(listings), DISTRICT_AVG))
    return (
        rows.groupBy("city_norm", "quan_huyen")
        .agg(F.avg("ppm2").alias("gia_tb_m2_trieu"))
        .orderBy("city_norm", F.desc("gia_tb_m2_trieu"))
    )


def district_listing_count(listings: DataFrame) -> DataFrame:
    """Number of listing rows by city and raw district name, largest first."""
    rows = apply_profile(with_city(listings), DISTRICT_COUNT)
    return (
        rows.groupBy("city_norm", "quan_huyen")
        .agg(F.count(F.lit(1)).alias("so_luong_tin"))
        .orderBy("city_norm", F.desc("so_luong_tin"))
    )


def district_price_profile(listings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Count, mean and approximate median price per m2 by city and raw district."""
    rows = _ppm2(apply_profile(with_city(listings), DISTRICT_AVG))
    return rows.groupBy("city_norm", "quan_huyen").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("ppm2").alias("avg_price_m2"),
        F.percentile_approx("ppm2", 0.5, accuracy).alias("median_price_m2"),
    )


def price_outliers(listings: DataFrame, column: str = "gia_ban", bound: float = 1000.0) -> DataFrame:
    """Rows whose price is a number strictly above the bound (prices entered in millions)."""
    return listings.filter(as_double(column) > bound)


def month_listing_volume(listings: DataFrame) -> DataFrame:
    """Rows, priced rows and distinct raw districts per city and posting month.

    Undated rows form the month null. The distinct count is exact and runs
    as two aggregations: per (city, month, district) first, which combines
    map-side and shrinks the data to one row per district and month, then
    per (city, month) over that small table.
    """
    rows = with_city(listings).select(
        "city_norm",
        month_label(parse_post_date("ngay_dang")).alias("month"),
        F.coalesce(as_double("gia_ban") > 0, F.lit(False)).alias("_priced"),
        F.when(not_blank("quan_huyen"), F.col("quan_huyen")).alias("_district"),
    )
    cells = rows.groupBy("city_norm", "month", "_district").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_priced").alias("_priced_rows")
    )
    return cells.groupBy("city_norm", "month").agg(
        F.sum("_rows").cast("bigint").alias("listing_count"),
        F.sum("_priced_rows").cast("bigint").alias("priced_count"),
        F.count("_district").alias("distinct_districts"),
    )


def serving_district_view(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Current mean price per m2 by city and raw district, from history and what arrived since.

    Both hold listing fields: the landed rows up to the last batch run, and the
    typed messages from then on. Each is summed on its own, and only the sums
    meet, so the history's part can be stored. Columns: rows of each part, the
    mean of the history, and the mean over both, in which each row weighs the same.
    """

    def sums(rows: DataFrame, part: str) -> DataFrame:
        kept = _ppm2(apply_profile(with_city(rows), DISTRICT_AVG)).groupBy("city_norm", "quan_huyen")
        return kept.agg(F.count(F.lit(1)).alias("n"), F.sum("ppm2").alias("total")).withColumn("part", F.lit(part))

    def of(part: str, column: str) -> Column:
        return F.sum(F.when(F.col("part") == part, F.col(column)))

    merged = sums(batch, "batch").unionByName(sums(stream, "stream")).groupBy("city_norm", "quan_huyen")
    return merged.agg(
        F.coalesce(of("batch", "n"), F.lit(0)).alias("batch_count"),
        F.coalesce(of("stream", "n"), F.lit(0)).alias("stream_count"),
        (of("batch", "total") / of("batch", "n")).alias("batch_gia_tb_m2_trieu"),
        (F.sum("total") / F.sum("n")).alias("gia_tb_m2_trieu"),
    ).orderBy("city_norm", F.desc("gia_tb_m2_trieu"))


def district_avg_price_typed(rows: DataFrame) -> DataFrame:
    """District mean price per m2 over typed listing rows (numeric price and area).

    Used for records that arrive with JSON types, such as parsed messages:
    a text price there is already null.
    """
    kept = with_city(rows).filter(
        (F.col("gia_ban") > 0)
        & (F.col("gia_ban") < 1000)
        & (F.col("dien_tich") >= 10)
        & not_blank("quan_huyen")
    )
    return (
        _ppm2(kept)
        .groupBy("city_norm", "quan_huyen")
        .agg(F.avg("ppm2").alias("gia_tb_m2_trieu"))
        .orderBy("city_norm", F.desc("gia_tb_m2_trieu"))
    )
