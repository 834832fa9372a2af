"""Properties on offer, told apart by city, street, district and area.

A property is posted again and again, through several feeds and at changing
prices. These reports count it once and follow its price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landlens.functions.listing import not_blank
from landlens.operators.clean import typed_listings, with_dedup_identity

#: The identity columns of the clean table, under the names that reports use.
PROPERTY = {"city_norm": "city_norm", "dedup_street": "street", "dedup_district": "district", "dedup_area": "area_whole"}
SOURCES = {"landed": "landed_rows", "stream": "stream_rows", "crawl": "crawl_rows"}


def _postings(listings: DataFrame, *more: str) -> DataFrame:
    """Typed and filtered postings with the identity of their property."""
    rows = with_dedup_identity(typed_listings(listings, *more))
    return rows.select(*[F.col(c).alias(name) for c, name in PROPERTY.items()], "gia_ban", "ngay_dang_parsed", *more)


def property_register(combined: DataFrame) -> DataFrame:
    """Each property at each price once, with its postings by feed and its first and last posting date.

    `combined` holds the listings of all feeds with their `source`.
    """
    counts = [F.count_if(F.col("source") == source).alias(name) for source, name in SOURCES.items()]
    feeds = sum((F.col(name) > 0).cast("int") for name in SOURCES.values())
    identity = [*PROPERTY.values(), "gia_ban"]
    return (
        _postings(combined, "source")
        .groupBy(*identity)
        .agg(*counts, F.min("ngay_dang_parsed").alias("first_date"), F.max("ngay_dang_parsed").alias("last_date"))
        .select(*identity, *SOURCES.values(), feeds.alias("feeds"), "first_date", "last_date")
    )


def property_price_changes(listings: DataFrame) -> DataFrame:
    """Properties whose asking price changed, with the first and the latest price.

    The lowest price of a posting date counts, so repeated postings change
    nothing. Without a street or district two properties cannot be told apart;
    such rows are left out. Windows run over one row per property and date.
    """
    located = listings.filter(F.col("duong_pho").isNotNull() & not_blank("quan_huyen"))
    dated = _postings(located).filter(F.col("ngay_dang_parsed").isNotNull())
    identity = list(PROPERTY.values())
    by_date = dated.groupBy(*identity, F.col("ngay_dang_parsed").alias("day")).agg(F.min("gia_ban").alias("price"))
    before = F.lag("price").over(Window.partitionBy(*identity).orderBy("day"))
    history = by_date.withColumn("changed", F.coalesce(F.col("price") != before, F.lit(False)))
    found = history.groupBy(*identity).agg(
        F.count(F.lit(1)).alias("posting_dates"),
        F.count_if("changed").alias("price_changes"),
        F.min("day").alias("first_date"),
        F.min_by("price", "day").alias("first_price"),
        F.max("day").alias("last_date"),
        F.max_by("price", "day").alias("last_price"),
    )
    change = (F.col("last_price").cast("double") / F.col("first_price").cast("double") - 1) * 100
    return found.filter("price_changes > 0").withColumn("change_pct", change)
