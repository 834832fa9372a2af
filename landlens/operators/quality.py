"""Data-quality reports and district profiles over landed listings.

These tell data owners what the market analyses drop, merge or double count:
city and district spellings, failed checks, exact copies, re-listings, late
arrivals, and coverage. All are grouped aggregations with partial combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions.listing import (
    as_double,
    as_float,
    city_norm,
    clean_district,
    month_from_label,
    month_label,
    not_blank,
    parse_post_date,
    utc_date,
)
from landlens.operators.analysis import district_panel
from landlens.operators.clean import clean_listings_before_dedup
from landlens.schema import LANDED_COLUMNS


def city_name_variants(listings: DataFrame) -> DataFrame:
    """Every distinct raw city value with its row count and the code it maps to."""
    return (
        listings.groupBy("thanh_pho")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("thanh_pho", city_norm("thanh_pho").alias("city_norm"), "row_count")
        .orderBy(F.desc("row_count"))
    )


def district_name_variants(listings: DataFrame) -> DataFrame:
    """Raw district spellings per city with the cleaned name each merges into."""
    rows = listings.withColumn("city_norm", city_norm("thanh_pho")).filter(
        F.col("city_norm").isNotNull()
    )
    return (
        rows.groupBy("city_norm", "quan_huyen")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "city_norm",
            "quan_huyen",
            clean_district("quan_huyen").alias("quan_huyen_clean"),
            "row_count",
        )
        .orderBy("city_norm", F.desc("row_count"))
    )


def _failed_checks(listings: DataFrame) -> DataFrame:
    # Single precision, as in the clean table, so that both agree next to the limits.
    price, area = as_float("gia_ban"), as_float("dien_tich")
    return listings.select(
        city_norm("thanh_pho").alias("city_norm"),
        F.coalesce(~((price > 0) & (price < 100)), F.lit(True)).alias("bad_price"),
        F.coalesce(~((area >= 10) & (area < 1000)), F.lit(True)).alias("bad_area"),
        parse_post_date("ngay_dang").isNull().alias("bad_date"),
        (~not_blank("quan_huyen")).alias("no_district"),
    )


def listing_validation_report(listings: DataFrame) -> DataFrame:
    """Per city code (null for unknown cities): rows failing each check."""
    checks = _failed_checks(listings)
    return (
        checks.groupBy("city_norm")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("bad_price").alias("bad_price_rows"),
            F.count_if("bad_area").alias("bad_area_rows"),
            F.count_if("bad_date").alias("bad_date_rows"),
            F.count_if("no_district").alias("no_district_rows"),
            F.count_if(
                F.col("city_norm").isNotNull() & ~F.col("bad_price") & ~F.col("bad_area")
            ).alias("valid_rows"),
        )
        .orderBy("city_norm")
    )


def quarantine_reason(listings: DataFrame) -> DataFrame:
    """All rows with `reason`: the first failed check, or null when the row is accepted."""
    price = as_double("gia_ban")
    reason = (
        F.when(city_norm("thanh_pho").isNull(), F.lit("unknown_city"))
        .when(~F.coalesce(price > 0, F.lit(False)), F.lit("bad_price"))
        .when(~F.coalesce(F.col("dien_tich") > 0, F.lit(False)), F.lit("bad_area"))
        .when(parse_post_date("ngay_dang").isNull(), F.lit("bad_date"))
    )
    return listings.select(*LANDED_COLUMNS, reason.alias("reason"))


def quarantine_invalid_listings(listings: DataFrame) -> DataFrame:
    """Rows no analysis can use, each with the first check it fails."""
    return quarantine_reason(listings).filter(F.col("reason").isNotNull())


def accepted_listings(listings: DataFrame) -> DataFrame:
    """Rows passing every quarantine check, unchanged."""
    return quarantine_reason(listings).filter(F.col("reason").isNull()).drop("reason")


def exact_duplicate_listings(listings: DataFrame) -> DataFrame:
    """Rows landed more than once with identical values in every column.

    Hardly any rows are equal, so counting them before the shuffle would only hold
    all rows of an input file in memory. They are dealt out first, and each task
    counts a small share.
    """
    return (
        listings.repartition(*LANDED_COLUMNS)
        .groupBy(*LANDED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def relisted_listings(listings: DataFrame) -> DataFrame:
    """Groups of rows the clean table merges into one property (2+ postings).

    Two aggregations keep the distinct date count exact without expanding
    rows: per (identity, date) first, then per identity.
    """
    rows = clean_listings_before_dedup(listings)
    identity = [
        F.col("city_norm"),
        F.col("dedup_street").alias("street"),
        F.col("dedup_district").alias("district"),
        F.col("dedup_area").alias("area_whole"),
        F.col("gia_ban"),
    ]
    per_date = rows.groupBy(*identity, "ngay_dang_parsed").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_date.groupBy("city_norm", "street", "district", "area_whole", "gia_ban")
        .agg(
            F.sum("_rows").cast("bigint").alias("postings"),
            F.count("ngay_dang_parsed").alias("distinct_dates"),
            F.min("ngay_dang_parsed").alias("first_date"),
            F.max("ngay_dang_parsed").alias("last_date"),
        )
        .filter(F.col("postings") >= 2)
        .withColumn("span_days", F.datediff("last_date", "first_date"))
    )


def late_landed_listings(listings: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per city and posting month: rows landed more than lag_days after posting."""
    posted = parse_post_date("ngay_dang")
    rows = (
        listings.select(
            city_norm("thanh_pho").alias("city_norm"),
            posted.alias("_posted"),
            utc_date("landed_at").alias("_landed"),
        )
        .filter(F.col("city_norm").isNotNull() & F.col("_posted").isNotNull())
        .withColumn("delay_days", F.datediff("_landed", "_posted"))
    )
    return (
        rows.groupBy("city_norm", month_label("_posted").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("delay_days") > lag_days).alias("late_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("total_rows"))
        .orderBy("city_norm", "month")
    )


def city_coverage(clean: DataFrame) -> DataFrame:
    """Per city: records, districts, month span, missing months, cycle readiness.

    The clean table is first reduced to one row per (city, district, month);
    the distinct counts then run over that small table.
    """
    cells = clean.groupBy(
        "city_norm", "quan_huyen_clean", F.trunc("ngay_dang_parsed", "month").alias("m")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    per_city = cells.groupBy("city_norm").agg(
        F.sum("_rows").cast("bigint").alias("records"),
        F.count_distinct("quan_huyen_clean").alias("districts"),
        F.sum(F.when(F.col("m").isNull(), F.col("_rows")).otherwise(0)).cast("bigint").alias("undated"),
        F.min("m").alias("_first"),
        F.max("m").alias("_last"),
        F.count_distinct("m").alias("months_with_data"),
    )
    span = F.months_between("_last", "_first").cast("bigint") + 1
    return per_city.select(
        "city_norm",
        "records",
        "districts",
        "undated",
        month_label("_first").alias("first_month"),
        month_label("_last").alias("last_month"),
        "months_with_data",
        F.coalesce(span - F.col("months_with_data"), F.lit(0)).cast("bigint").alias("months_missing"),
        (F.col("months_with_data") >= 12).alias("cycle_ready"),
    ).orderBy("city_norm")


def district_median_price(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median (exact for up to 100 rows, within 1% of the rank beyond), exact mean and count per cleaned district."""
    return (
        clean.groupBy("city_norm", "quan_huyen_clean")
        .agg(
            F.percentile_approx("gia_m2_trieu", 0.5, accuracy).alias("median_price_m2"),
            F.avg("gia_m2_trieu").alias("avg_price_m2"),
            F.count(F.lit(1)).alias("listing_count"),
        )
        .orderBy("city_norm", F.desc("median_price_m2"))
    )


def district_latest_price(clean: DataFrame) -> DataFrame:
    """Each district's latest recorded month with its mean, count and history size."""
    panel = district_panel(clean)
    latest = F.struct("month_date", "avg_price_m2", "listing_count")
    return (
        panel.groupBy("city_norm", "quan_huyen_clean")
        .agg(
            F.max_by(latest, "month_date").alias("_l"),
            F.count(F.lit(1)).alias("months_recorded"),
            F.sum("listing_count").alias("total_count"),
        )
        .select(
            "city_norm",
            "quan_huyen_clean",
            month_label("_l.month_date").alias("latest_month"),
            F.col("_l.avg_price_m2").alias("avg_price_m2"),
            F.col("_l.listing_count").alias("listing_count"),
            "months_recorded",
            F.col("total_count").cast("bigint").alias("total_count"),
        )
    )


def lot_shape_profile(clean: DataFrame) -> DataFrame:
    """Shape ratio, share of known widths and room density per cleaned district."""
    known = F.col("chieu_ngang") > 0
    return clean.groupBy("city_norm", "quan_huyen_clean").agg(
        F.count(F.lit(1)).alias("listing_count"),
        (F.count_if(known) / F.count(F.lit(1))).alias("known_width_share"),
        F.avg(F.when(known, F.col("shape_ratio"))).alias("avg_shape_ratio"),
        F.avg("rooms_per_100sqm").alias("avg_rooms_per_100sqm"),
    )


def parking_price_gap(clean: DataFrame) -> DataFrame:
    """Mean price per m2 with and without parking per district, and the relative gap."""
    parking = F.coalesce(F.trim("cho_de_xe") == F.lit("Có"), F.lit(False))
    price = F.col("gia_m2_trieu")
    gap = F.when(
        F.col("with_avg").isNotNull()
        & F.col("without_avg").isNotNull()
        & (F.col("without_avg") != 0),
        (F.col("with_avg") / F.col("without_avg") - 1) * 100,
    )
    return (
        clean.groupBy("city_norm", "quan_huyen_clean")
        .agg(
            F.count_if(parking).alias("with_count"),
            F.count_if(~parking).alias("without_count"),
            F.avg(F.when(parking, price)).alias("with_avg"),
            F.avg(F.when(~parking, price)).alias("without_avg"),
        )
        .withColumn("gap_pct", gap)
    )


def floors_price_profile(clean: DataFrame) -> DataFrame:
    """Mean price per m2, mean area and count per city by number of floors."""
    return (
        clean.groupBy("city_norm", "so_tang")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.avg("gia_m2_trieu").alias("avg_price_m2"),
            F.avg(F.col("dien_tich").cast("double")).alias("avg_area"),
        )
        .orderBy("city_norm", "so_tang")
    )


def indicator_validation(indicators: DataFrame) -> DataFrame:
    """Issues of the indicator table: duplicate, missing and unreadable months."""
    rows = indicators.select("year_month", month_from_label("year_month").alias("month"))
    readable = rows.filter(F.col("month").isNotNull())
    per_month = readable.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    dup = per_month.filter(F.col("rows") > 1).select(
        F.lit("duplicate").alias("issue"),
        "month",
        F.lit(None).cast("string").alias("raw_year_month"),
        "rows",
    )
    # Calendar of the span, generated from the bounds (one row per month).
    bounds = readable.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    missing = calendar.join(per_month, "month", "left_anti").select(
        F.lit("missing").alias("issue"),
        "month",
        F.lit(None).cast("string").alias("raw_year_month"),
        F.lit(0).cast("bigint").alias("rows"),
    )
    unreadable = (
        rows.filter(F.col("month").isNull())
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("unreadable").alias("issue"),
            F.lit(None).cast("date").alias("month"),
            F.col("year_month").alias("raw_year_month"),
            "rows",
        )
    )
    return dup.unionByName(missing).unionByName(unreadable)

