"""Extraction of listing records from crawled listing cards.

The crawler stores each card's raw text fields; this module turns them into
the 13 listing fields as one projection over the card table. Per-field
parsers live in landlens.functions.cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions import cards as C
from landlens.functions.listing import CITY_CODES, city_norm, not_blank
from landlens.schema import CARD_COLUMNS

CARD_ID = ["page_no", "post_index", "crawled_at"]


def card_dates(cards: DataFrame) -> DataFrame:
    """Posting date (yyyy-MM-dd) of each card against the day it was read."""
    return cards.select(
        *CARD_ID,
        F.date_format(C.post_date("date_text", C.crawl_day("crawled_at")), "yyyy-MM-dd").alias(
            "ngay_dang"
        ),
    )


def _address_columns():
    parts = C.address_parts("address_text")
    return [
        C.address_street(parts).alias("duong_pho"),
        C.address_ward(parts).alias("phuong_xa"),
        C.address_district(parts).alias("quan_huyen"),
        C.address_city(parts).alias("thanh_pho"),
    ]


def card_addresses(cards: DataFrame) -> DataFrame:
    """Street, ward, district and city of each card, unit words stripped."""
    return cards.select(*CARD_ID, *_address_columns())


def _measure_frame(cards: DataFrame) -> DataFrame:
    return cards.withColumn("_size", C.size_parts("size_text"))


def card_measures(cards: DataFrame) -> DataFrame:
    """Area, width, length, road width, floors, bedrooms and parking of each card."""
    return _measure_frame(cards).select(
        *CARD_ID,
        C.area_m2("area_text").alias("dien_tich"),
        C.size_number(F.col("_size"), 1).alias("chieu_ngang"),
        C.size_text_part(F.col("_size"), 1).alias("chieu_ngang_text"),
        C.size_number(F.col("_size"), 2).alias("chieu_dai"),
        C.size_text_part(F.col("_size"), 2).alias("chieu_dai_text"),
        C.road_width("road_text").alias("duong_truoc_nha"),
        C.first_int("floors_text").alias("so_tang"),
        C.first_int("bedroom_text").alias("so_phong_ngu"),
        C.parking_text("has_parking").alias("cho_de_xe"),
    )


def card_prices(cards: DataFrame) -> DataFrame:
    """Price in billions and the negotiable mark of each card."""
    return cards.select(
        *CARD_ID,
        C.price_billions("price_text").alias("gia_ban"),
        C.is_negotiable("price_text").alias("is_negotiable"),
    )


def _dimension_text(parts, i):
    num = C.size_number(parts, i)
    return F.coalesce(C.number_text(num), C.size_text_part(parts, i))


def is_rejected(cards: DataFrame):
    """Cards without date or address text cannot become listings."""
    return F.col("date_text").isNull() | F.col("address_text").isNull()


def extract_listing_cards(cards: DataFrame, with_numbers: bool = False) -> DataFrame:
    """Listing records (13 fields) from the usable cards, one per card row.

    with_numbers adds the numeric price (gia_ban_num) for downstream views.
    """
    usable = _measure_frame(cards.filter(~is_rejected(cards)))
    size = F.col("_size")
    cols = [
        *CARD_ID,
        F.date_format(C.post_date("date_text", C.crawl_day("crawled_at")), "yyyy-MM-dd").alias(
            "ngay_dang"
        ),
        *_address_columns(),
        C.area_m2("area_text").alias("dien_tich"),
        _dimension_text(size, 1).alias("chieu_ngang"),
        _dimension_text(size, 2).alias("chieu_dai"),
        C.road_width("road_text").alias("duong_truoc_nha"),
        C.first_int("floors_text").alias("so_tang"),
        C.first_int("bedroom_text").alias("so_phong_ngu"),
        C.parking_text("has_parking").alias("cho_de_xe"),
        C.price_text_out("price_text").alias("gia_ban"),
    ]
    if with_numbers:
        cols.append(C.price_billions("price_text").alias("gia_ban_num"))
    return usable.select(*cols)


def rejected_cards(cards: DataFrame) -> DataFrame:
    """The cards extraction skips, unchanged."""
    return cards.filter(is_rejected(cards))


def card_latest_versions(cards: DataFrame) -> DataFrame:
    """The latest crawl of each card position, with how many crawls it had.

    Two grouped aggregations: exact repeats collapse per (card, crawl time),
    then the latest crawl wins per card. Both combine partially before their
    shuffle, so a card read very many times never gathers in one task.
    """
    row = F.struct(*[F.col(c) for c in CARD_COLUMNS])
    per_crawl = cards.groupBy(*CARD_ID).agg(F.min(row).alias("_row"))
    per_card = per_crawl.groupBy("page_no", "post_index").agg(
        F.max_by("_row", "crawled_at").alias("_row"),
        F.count(F.lit(1)).alias("crawl_count"),
    )
    return per_card.select(*[F.col(f"_row.{c}").alias(c) for c in CARD_COLUMNS], "crawl_count")


def card_parse_quality(cards: DataFrame) -> DataFrame:
    """Per crawl day: cards read and, per field, cards whose present text did not parse."""
    size = C.size_parts("size_text")

    def present(c):
        return F.col(c).isNotNull() & (F.trim(c) != C.MISSING_MARK)

    def failing(c, parsed_is_null, given=None):
        return F.count_if((present(c) if given is None else given) & parsed_is_null)

    ref = C.crawl_day("crawled_at")
    return (
        cards.groupBy(ref.alias("crawl_day"))
        .agg(
            F.count(F.lit(1)).alias("cards"),
            failing("date_text", C.date_text_parse("date_text", ref).isNull()).alias("date_failures"),
            failing("area_text", C.area_m2("area_text").isNull()).alias("area_failures"),
            failing("size_text", C.size_number(size, 1).isNull(), C.size_given("size_text")).alias("size_failures"),
            failing("road_text", C.road_width("road_text").isNull()).alias("road_failures"),
            failing("floors_text", C.first_int("floors_text").isNull()).alias("floors_failures"),
            failing(
                "price_text",
                ~C.is_negotiable("price_text") & C.price_billions("price_text").isNull(),
            ).alias("price_failures"),
        )
        .orderBy("crawl_day")
    )


def card_district_avg_price(latest_cards: DataFrame) -> DataFrame:
    """Mean price per m2 per city and district straight from the latest card crawls."""
    listings = extract_listing_cards(latest_cards, with_numbers=True)
    rows = listings.select(
        city_norm("thanh_pho").alias("city_norm"),
        "quan_huyen",
        F.col("gia_ban_num").alias("price"),
        "dien_tich",
    ).filter(
        F.col("city_norm").isin(*CITY_CODES)
        & (F.col("price") > 0)
        & (F.col("price") < 1000)
        & (F.col("dien_tich") >= 10)
        & not_blank("quan_huyen")
    )
    return rows.groupBy("city_norm", "quan_huyen").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg(F.col("price") * 1000 / F.col("dien_tich")).alias("avg_price_m2"),
    )
