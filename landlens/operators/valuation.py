"""Price estimates: what new listings should cost per m2, going by earlier ones.

Prices are compared by their logarithm, with the general trend over time taken
out. The mean of all earlier listings is the first guess. It is then drawn to the
mean of the listing's city, of its district and of earlier postings of the same
property, each by as much as it has listings: a district with two of them hardly
moves the guess, one with hundreds decides it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.operators.clean import clean_listings_before_dedup

CITY = ["city_norm"]
DISTRICT = [*CITY, "district"]
PROPERTY = [*DISTRICT, "ward", "street", "area"]
#: Each group with the number of listings that its own mean needs to count half.
GROUPS = ((CITY, 5.0), (DISTRICT, 5.0), (PROPERTY, 0.3))

#: Days before and after the cutoff that the trend covers; earlier and later postings count as posted there.
TREND_BEFORE, TREND_AFTER = 1825, 365
#: Listings a year apart that a trend needs to count half, and the most that it changes the logarithm in a day.
TREND_PRIOR, TREND_MOST = 20 * 365.0**2, 0.002

ESTIMATE_COLUMNS = [
    "city_norm", "quan_huyen_clean", "duong_pho", "ngay_dang_parsed", "dien_tich", "so_tang", "so_phong_ngu",
    "gia_ban", "gia_m2_trieu", "gia_m2_uoc_tinh", "chenh_lech",
]


def _postings(listings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Dated listings as the clean table has them, repeats included, with their day counted from the cutoff."""
    day = F.datediff("ngay_dang_parsed", F.lit(cutoff)).cast("double")
    return clean_listings_before_dedup(listings).filter("ngay_dang_parsed is not null").withColumns(
        {
            "district": F.coalesce("quan_huyen_clean", F.lit("")),
            "ward": F.lower(F.trim("phuong_xa")),
            "street": F.lower(F.trim("duong_pho")),
            "area": F.col("dien_tich"),
            "day": F.greatest(F.lit(-float(TREND_BEFORE)), F.least(F.lit(float(TREND_AFTER)), day)),
        }
    )


def known_prices(listings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Listings posted before the cutoff, summed up for each property.

    All that estimates need are counts and sums, so a property with very many
    postings is combined before the shuffle.
    """
    price, day = F.ln("gia_m2_trieu"), F.col("day")
    known = _postings(listings, cutoff).filter(F.col("ngay_dang_parsed") < F.lit(cutoff))
    return known.groupBy(*PROPERTY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(price).alias("prices"),
        F.sum(day).alias("days"),
        F.sum(day * day).alias("days_squared"),
        F.sum(day * price).alias("days_by_prices"),
    )


def _daily_change(known: DataFrame) -> Column:
    """Change of the logarithm in a day, over all known listings."""
    n, prices, days = (F.sum(c) for c in ("n", "prices", "days"))
    together = F.sum("days_by_prices") - F.try_divide(days * prices, n)
    spread = F.sum("days_squared") - F.try_divide(days * days, n)
    change = together / (F.greatest(spread, F.lit(0.0)) + TREND_PRIOR)
    return known.agg(F.greatest(F.lit(-TREND_MOST), F.least(F.lit(TREND_MOST), change)).alias("change")).scalar()


def price_estimates(listings: DataFrame, known: DataFrame, cutoff: dt.date) -> DataFrame:
    """Listings posted from the cutoff on, each with its estimated price per m2 and how far it is from that.

    `known` comes from known_prices and is read several times, so it should be a
    stored table. A listing's own price plays no part in its estimate. Without
    known listings there are no estimates, and no rows.
    """
    rows = _postings(listings, cutoff).filter(F.col("ngay_dang_parsed") >= F.lit(cutoff))
    levelled = known.withColumn("levelled", F.col("prices") - _daily_change(known) * F.col("days"))
    guess = levelled.agg(F.try_divide(F.sum("levelled"), F.sum("n")).alias("mean")).scalar()
    for i, (keys, weight) in enumerate(GROUPS):
        group = levelled.groupBy(*keys).agg(F.sum("n").alias(f"n{i}"), F.sum("levelled").alias(f"sum{i}"))
        rows = rows.join(group, keys, "left")
        n, total = (F.coalesce(f"{c}{i}", F.lit(0)) for c in ("n", "sum"))
        guess = (total + guess * weight) / (n + weight)
    estimated = rows.withColumn("gia_m2_uoc_tinh", F.exp(guess + _daily_change(known) * F.col("day")))
    off = (F.col("gia_m2_trieu") - F.col("gia_m2_uoc_tinh")) / F.col("gia_m2_uoc_tinh")
    return estimated.filter("gia_m2_uoc_tinh is not null").withColumn("chenh_lech", off).select(*ESTIMATE_COLUMNS)
