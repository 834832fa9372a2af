"""Monthly price views that grow by landing date, without reading earlier records again.

For each landing date, city and posting month the number of prices, their sum
and a quantile sketch are stored. They can be merged, so the view over all dates
is one small aggregation, whatever the history holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.functions.listing import month_label, parse_post_date, price_per_m2, utc_date
from landlens.ledger import Ledger
from landlens.operators.clean import MONTH_MEDIAN, apply_profile, with_city

#: Size of the sketches: medians are exact up to about this many prices, and off by under 0.2 % of the ranks beyond.
SKETCH_K = 4096

PARTS = "landing_date date, city_norm string, month string, n bigint, total double, sketch binary"


def add_landed_dates(listings: DataFrame, base: str, until: dt.date | None = None) -> int:
    """Add the landing dates after those stored, up to and without `until`; returns how many there were.

    Dates arrive oldest first, so all new ones come after the latest that is
    stored, and the reader is told to skip what landed before. Dates are entered
    together once their results are written: none is added twice or lost.
    """
    spark = listings.sparkSession
    ledger = Ledger(spark, base)
    latest = ledger.entries().agg(F.max("name")).first()[0]
    bounds = [F.col("landed_at").isNotNull()]
    if latest:
        bounds.append(F.col("landed_at") >= F.lit(_midnight(dt.date.fromisoformat(latest) + dt.timedelta(days=1))))
    if until:
        bounds.append(F.col("landed_at") < F.lit(_midnight(until)))
    new = listings
    for bound in bounds:
        new = new.filter(bound)
    new = new.withColumn("landing_date", utc_date("landed_at"))
    rows = apply_profile(with_city(new), MONTH_MEDIAN).withColumn("ppm2", price_per_m2("gia_ban", "dien_tich"))
    parts = rows.groupBy("landing_date", "city_norm", month_label(parse_post_date("ngay_dang")).alias("month")).agg(
        F.count("ppm2").alias("n"), F.sum("ppm2").alias("total"), F.kll_sketch_agg_double("ppm2", SKETCH_K).alias("sketch")
    )
    folder = ledger.new_folder()
    parts.write.parquet(folder)
    # Days whose records all fail the filter are done as well.
    days = new.select("landing_date").distinct()
    days = spark.createDataFrame(days.collect(), "landing_date date")
    added = days.count()
    if added:
        ledger.finish(folder, days)
    return added


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def month_view(spark: SparkSession, base: str) -> DataFrame:
    """Count, approximate median and mean price per m2 by city and posting month over all dates added."""
    parts = spark.createDataFrame([], PARTS)
    folders = list(Ledger(spark, base).folders())
    if folders:
        parts = spark.read.schema(PARTS).parquet(*folders)
    merged = parts.groupBy("city_norm", "month").agg(
        F.sum("n").alias("so_luong_tin"),
        F.kll_merge_agg_double("sketch", SKETCH_K).alias("_sketch"),
        (F.sum("total") / F.sum("n")).alias("gia_tb_m2_trieu"),
    )
    median = F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5))
    return merged.select(
        "city_norm", "month", "so_luong_tin", median.alias("gia_trung_vi_m2_trieu"), "gia_tb_m2_trieu"
    ).orderBy("city_norm", "month")
