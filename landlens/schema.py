"""Declared schemas shared by the batch and streaming sides.

Reading with a declared schema avoids a schema-inference pass over the
input, which at scale is a full extra scan.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 13 listing fields, in their published order.
LISTING_FIELDS = [
    "ngay_dang",
    "duong_pho",
    "phuong_xa",
    "quan_huyen",
    "thanh_pho",
    "dien_tich",
    "chieu_ngang",
    "chieu_dai",
    "duong_truoc_nha",
    "so_tang",
    "so_phong_ngu",
    "cho_de_xe",
    "gia_ban",
]

# Landed listing records: mixed-type fields (price, width, length) stay text
# and are converted with try_cast where they are used.
LANDED_LISTING_SCHEMA = StructType(
    [
        StructField("ngay_dang", StringType()),
        StructField("duong_pho", StringType()),
        StructField("phuong_xa", StringType()),
        StructField("quan_huyen", StringType()),
        StructField("thanh_pho", StringType()),
        StructField("dien_tich", DoubleType()),
        StructField("chieu_ngang", StringType()),
        StructField("chieu_dai", StringType()),
        StructField("duong_truoc_nha", DoubleType()),
        StructField("so_tang", IntegerType()),
        StructField("so_phong_ngu", IntegerType()),
        StructField("cho_de_xe", StringType()),
        StructField("gia_ban", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

LANDED_COLUMNS = [f.name for f in LANDED_LISTING_SCHEMA.fields]

# Listing as carried in a stream message: numbers must be JSON numbers.
MESSAGE_LISTING_SCHEMA = StructType(
    [
        StructField("ngay_dang", StringType()),
        StructField("duong_pho", StringType()),
        StructField("phuong_xa", StringType()),
        StructField("quan_huyen", StringType()),
        StructField("thanh_pho", StringType()),
        StructField("dien_tich", DoubleType()),
        StructField("chieu_ngang", DoubleType()),
        StructField("chieu_dai", DoubleType()),
        StructField("duong_truoc_nha", DoubleType()),
        StructField("so_tang", IntegerType()),
        StructField("so_phong_ngu", IntegerType()),
        StructField("cho_de_xe", StringType()),
        StructField("gia_ban", DoubleType()),
    ]
)

# Raw stream messages (the columns a message source provides).
MESSAGE_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", StringType()),
    ]
)

# Raw text fields of a crawled listing card.
CARD_SCHEMA = StructType(
    [
        StructField("page_no", LongType()),
        StructField("post_index", IntegerType()),
        StructField("crawled_at", TimestampType()),
        StructField("date_text", StringType()),
        StructField("address_text", StringType()),
        StructField("area_text", StringType()),
        StructField("size_text", StringType()),
        StructField("road_text", StringType()),
        StructField("floors_text", StringType()),
        StructField("bedroom_text", StringType()),
        StructField("price_text", StringType()),
        StructField("has_parking", BooleanType()),
    ]
)

CARD_COLUMNS = [f.name for f in CARD_SCHEMA.fields]

# Monthly economic indicators.
INDICATOR_FACTORS = [
    "interest_rate",
    "inflation_rate",
    "unemployment",
    "gdp_growth",
    "stock_market_index",
]

INDICATOR_SCHEMA = StructType(
    [StructField("year_month", StringType())]
    + [StructField(f, DoubleType()) for f in INDICATOR_FACTORS]
)

# District view as published by the batch layer and read by the alert stream.
DISTRICT_VIEW_SCHEMA = StructType(
    [
        StructField("quan_huyen", StringType()),
        StructField("gia_tb_m2_trieu", DoubleType()),
        StructField("city_norm", StringType()),
    ]
)
