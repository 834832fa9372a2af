"""Cleaning of landed listings: city codes, filter profiles, typed clean table.

The clean table is the input of every market analysis. It is deduplicated by
an aggregation (not a window) so that a very frequent key is combined on the
map side and never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions.listing import (
    CITY_CODES,
    as_double,
    as_float,
    city_norm,
    clean_district,
    not_blank,
    parse_post_date,
    price_per_m2,
    unpadded_month_label,
)
from landlens.schema import LANDED_COLUMNS


@dataclass(frozen=True)
class FilterProfile:
    """Row filter of one job. None means the bound is not checked."""

    price_min_excl: float | None = None  # price > bound
    price_max_excl: float | None = None  # price < bound
    area_min_incl: float | None = None  # area >= bound
    area_max_incl: float | None = None  # area <= bound
    need_district: bool = False  # district present and not blank
    need_date: bool = False  # posting date valid yyyy-MM-dd
    given_district: bool = False  # district not null, but it may be blank


# One profile per job; the bounds are those each published view has always used.
MONTH_AVG = FilterProfile(0, 1000, 10, 1000, need_date=True)
MONTH_MEDIAN = FilterProfile(0, None, 5, None, need_date=True)
DISTRICT_AVG = FilterProfile(0, 1000, 10, None, need_district=True)
DISTRICT_COUNT = FilterProfile(need_district=True)
PRICED_STREAM = FilterProfile(0, None, 5, None, given_district=True)


def with_city(df: DataFrame, column: str = "thanh_pho") -> DataFrame:
    """Add city_norm and keep only the two known cities."""
    return df.withColumn("city_norm", city_norm(column)).filter(
        F.col("city_norm").isin(*CITY_CODES)
    )


def apply_profile(df: DataFrame, profile: FilterProfile) -> DataFrame:
    """Keep the rows that pass a filter profile (price read as a number)."""
    price = as_double("gia_ban")
    area = F.col("dien_tich")
    conds = []
    if profile.price_min_excl is not None:
        conds.append(price > profile.price_min_excl)
    if profile.price_max_excl is not None:
        conds.append(price < profile.price_max_excl)
    if profile.area_min_incl is not None:
        conds.append(area >= profile.area_min_incl)
    if profile.area_max_incl is not None:
        conds.append(area <= profile.area_max_incl)
    if profile.need_district:
        conds.append(not_blank("quan_huyen"))
    if profile.given_district:
        conds.append(F.col("quan_huyen").isNotNull())
    if profile.need_date:
        conds.append(parse_post_date("ngay_dang").isNotNull())
    for c in conds:
        df = df.filter(c)
    return df


def typed_listings(listings: DataFrame, *more: str) -> DataFrame:
    """Listings of the two cities, typed, defaults filled, filtered for analysis.

    Area, price, width and length become single precision (text gives null);
    missing widths, lengths, floors and bedrooms become 0 and missing street
    and ward 'Unknown'. Keeps 0 < price < 100 and 10 <= area < 1000. `more`
    names columns that are carried along.
    """
    typed = with_city(listings).select(
        "ngay_dang",
        F.coalesce(F.col("duong_pho"), F.lit("Unknown")).alias("duong_pho"),
        F.coalesce(F.col("phuong_xa"), F.lit("Unknown")).alias("phuong_xa"),
        "quan_huyen",
        "thanh_pho",
        as_float("dien_tich").alias("dien_tich"),
        F.coalesce(as_float("chieu_ngang"), F.lit(0).cast("float")).alias("chieu_ngang"),
        F.coalesce(as_float("chieu_dai"), F.lit(0).cast("float")).alias("chieu_dai"),
        "duong_truoc_nha",
        F.coalesce(F.col("so_tang").cast("int"), F.lit(0)).alias("so_tang"),
        F.coalesce(F.col("so_phong_ngu").cast("int"), F.lit(0)).alias("so_phong_ngu"),
        "cho_de_xe",
        as_float("gia_ban").alias("gia_ban"),
        "landed_at",
        "city_norm",
        *more,
    )
    return typed.filter(
        (F.col("gia_ban") > 0)
        & (F.col("gia_ban") < 100)
        & (F.col("dien_tich") >= 10)
        & (F.col("dien_tich") < 1000)
    )


def with_dedup_identity(typed: DataFrame) -> DataFrame:
    """Add the posting date and the duplicate identity (street, district, whole area)."""
    return typed.withColumns(
        {
            "ngay_dang_parsed": parse_post_date("ngay_dang"),
            "dedup_street": F.lower(F.trim("duong_pho")),
            "dedup_district": F.lower(F.trim("quan_huyen")),
            "dedup_area": F.col("dien_tich").cast("int"),
        }
    )


def derive(df: DataFrame) -> DataFrame:
    """Derived columns of the clean table (district, calendar, ratios, key)."""
    street = F.lower(F.trim("duong_pho"))
    district = F.lower(F.trim("quan_huyen"))
    return df.withColumns(
        {
            "quan_huyen_clean": clean_district("quan_huyen"),
            "year": F.year("ngay_dang_parsed"),
            "month": F.month("ngay_dang_parsed"),
            "year_month": unpadded_month_label("ngay_dang_parsed"),
            "gia_m2_trieu": price_per_m2("gia_ban", "dien_tich"),
            "shape_ratio": F.when(
                F.col("chieu_ngang") > 0,
                F.col("chieu_dai").cast("double") / F.col("chieu_ngang").cast("double"),
            ).otherwise(F.lit(0.0)),
            "rooms_per_100sqm": F.try_divide(
                F.col("so_phong_ngu").cast("double") * 100, F.col("dien_tich").cast("double")
            ),
            "dedup_key": F.concat_ws(
                "|",
                F.col("city_norm"),
                street,
                F.coalesce(district, F.lit("")),
                F.col("dien_tich").cast("int").cast("string"),
                F.col("gia_ban").cast("string"),
            ),
        }
    )


DEDUP_COLUMNS = ["city_norm", "dedup_street", "dedup_district", "dedup_area", "gia_ban"]

CLEAN_COLUMNS = LANDED_COLUMNS + [
    "city_norm",
    "quan_huyen_clean",
    "ngay_dang_parsed",
    "year",
    "month",
    "year_month",
    "gia_m2_trieu",
    "shape_ratio",
    "rooms_per_100sqm",
    "dedup_key",
]

# Columns carried through deduplication; all others derive from them.
_SURVIVOR_COLUMNS = LANDED_COLUMNS + ["city_norm"]


def deduplicate(keyed: DataFrame) -> DataFrame:
    """One row per duplicate group: the earliest posting date wins (null last).

    Implemented as a grouped min over a struct whose leading fields are the
    ordering (date null flag, date) followed by every stored column, so the
    survivor is deterministic and a recomputation after executor loss picks
    the same row. The aggregate combines partially before the shuffle, so a
    very frequent key is reduced on the map side and never gathers in one
    task. Only stored columns travel through the shuffle.
    """
    order = F.struct(
        F.col("ngay_dang_parsed").isNull().alias("_undated"),
        F.col("ngay_dang_parsed").alias("ngay_dang_parsed"),
        *[F.col(c).alias(c) for c in _SURVIVOR_COLUMNS],
    )
    return (
        keyed.groupBy(*DEDUP_COLUMNS)
        .agg(F.min(order).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in _SURVIVOR_COLUMNS + ["ngay_dang_parsed"]])
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Typed, filtered, enriched and deduplicated listings of the two cities."""
    survivors = deduplicate(with_dedup_identity(typed_listings(listings)))
    return derive(survivors).select(*CLEAN_COLUMNS)


#: Areas of 8 m2 and more are whole multiples of this in single precision; below 1000 m2 that takes 30 bits.
_AREA_STEP, _AREA_BITS = 2.0**-20, 30
#: Days since 1970 that stand for no date: later than any.
_UNDATED = 1 << 31


def clean_prices(listings: DataFrame) -> DataFrame:
    """The clean table's rows with only what price analyses read.

    Columns: city_norm, quan_huyen_clean, ngay_dang_parsed, month, gia_m2_trieu.
    The earliest posting of a duplicate group wins, then the smaller area. Both
    are packed into one number, so that the groups are hash-aggregated and
    nothing but them and that number is shuffled.
    """
    keyed = with_dedup_identity(typed_listings(listings))
    day = F.coalesce(F.unix_date("ngay_dang_parsed").cast("long"), F.lit(_UNDATED))
    area = (F.col("dien_tich").cast("double") / _AREA_STEP).cast("long")
    first = keyed.groupBy(*DEDUP_COLUMNS).agg(F.min(F.shiftleft(day, _AREA_BITS) + area).alias("_first"))
    day = F.shiftright("_first", _AREA_BITS)
    area = (F.col("_first") - F.shiftleft(day, _AREA_BITS)).cast("double") * _AREA_STEP
    posted = F.when(day < _UNDATED, F.date_from_unix_date(F.when(day < _UNDATED, day).cast("int")))
    return first.select(
        "city_norm",
        clean_district("dedup_district").alias("quan_huyen_clean"),
        posted.alias("ngay_dang_parsed"),
        F.month(posted).alias("month"),
        price_per_m2("gia_ban", area.cast("float")).alias("gia_m2_trieu"),
    )


def clean_listings_before_dedup(listings: DataFrame) -> DataFrame:
    """The clean table's rows before deduplication, with the identity columns."""
    return derive(with_dedup_identity(typed_listings(listings)))


def dated(clean: DataFrame) -> DataFrame:
    """Clean rows with a posting date, plus the month's first day for ordering."""
    return clean.filter(F.col("ngay_dang_parsed").isNotNull()).withColumn(
        "month_date", F.trunc("ngay_dang_parsed", "month")
    )
