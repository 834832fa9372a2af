"""Runnable jobs: each function takes a session and a folder of tables.

The folder holds one Parquet table per name (listings, listing_messages,
listing_cards, econ_indicators). Jobs that publish outputs or keep stream
state write below a new run folder inside the session's checkpoint folder
and return their main result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landlens.operators import analysis as A
from landlens.functions.cards import number_text
from landlens.operators import extract as E
from landlens.operators import properties as P
from landlens.operators import quality as Q
from landlens.operators import valuation
from landlens.operators import views as V
from landlens.operators.clean import clean_listings, clean_prices
from landlens.plans import batch as B
from landlens.plans.month_views import add_landed_dates, month_view
from landlens.plans.view_versions import current_view, publish_version
from landlens.schema import LANDED_COLUMNS, LANDED_LISTING_SCHEMA, LISTING_FIELDS, MESSAGE_SCHEMA
from landlens.session import run_dir
from landlens.sources import messages as M
from landlens.sources.tables import (
    indicator_months,
    read_batch_view,
    read_cards,
    read_indicators,
    read_landed,
    read_listings,
    read_messages,
    table_path,
    write_landing_area,
)
from landlens.sources.written import read_written


def _listings(spark, d):
    return read_listings(spark, d)


def _clean(spark, d):
    return clean_listings(read_listings(spark, d))


def _prices(spark, d):
    return clean_prices(read_listings(spark, d))


def _indicators(spark, d):
    return read_indicators(spark, table_path(d, "econ_indicators"))


# ---- batch views ---------------------------------------------------------


def _view_job(spark, d, name):
    out = B.ViewOutputs.below(run_dir(spark, name), name)
    return B.run_view_job(_listings(spark, d), name, out)


def month_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_job(spark, tables_dir, "month_avg_price")


def month_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_job(spark, tables_dir, "month_median_price")


def district_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_job(spark, tables_dir, "district_avg_price")


def district_listing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_job(spark, tables_dir, "district_listing_count")


def district_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.district_price_profile(_listings(spark, tables_dir))


def price_outlier_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.price_outliers(_listings(spark, tables_dir))


def month_listing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.month_listing_volume(_listings(spark, tables_dir))


# ---- market analysis -----------------------------------------------------


def clean_listings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.price_trend(_prices(spark, tables_dir))


def district_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.district_momentum(_prices(spark, tables_dir))


def momentum_calendar_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.momentum_calendar_months(_prices(spark, tables_dir))


def seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seasonality(_prices(spark, tables_dir))


def district_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.district_hotspots(_prices(spark, tables_dir))


def top_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_hotspots(A.district_hotspots(_prices(spark, tables_dir)))


def market_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_cycle(_prices(spark, tables_dir))


def market_cycle_full_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_cycle(_prices(spark, tables_dir), require_full_frame=True)


def indicator_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.indicator_correlation(_prices(spark, tables_dir), _indicators(spark, tables_dir))


def price_with_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.price_with_indicators(_prices(spark, tables_dir), _indicators(spark, tables_dir))


def indicator_months_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_months(_indicators(spark, tables_dir))


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market summary; all its parts follow from one small panel, which is kept."""
    return A.summary_from_panel(B.keep_table(A.summary_panel(_prices(spark, tables_dir))))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.yearly_change(_prices(spark, tables_dir))


def district_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.district_monthly_stats(_prices(spark, tables_dir))


REPORT_SCHEMA = (
    "timestamp timestamp, total_records_analyzed bigint, "
    "HaNoi struct<hotspot_count:bigint,avg_price_growth:double,market_phase:string>, "
    "HoChiMinh struct<hotspot_count:bigint,avg_price_growth:double,market_phase:string>"
)


def comprehensive_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole market-analysis job; returns the summary report."""
    out = run_dir(spark, "comprehensive_analysis")
    report = B.comprehensive_analysis(
        spark, _listings(spark, tables_dir), _indicators(spark, tables_dir), out
    )
    return report if report is not None else spark.createDataFrame([], REPORT_SCHEMA)


def run_all_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled batch run: four views, then the market analysis."""
    out = run_dir(spark, "run_all_batch")
    report = B.run_all_batch(spark, _listings(spark, tables_dir), _indicators(spark, tables_dir), out)
    return report if report is not None else spark.createDataFrame([], REPORT_SCHEMA)


# ---- data quality and profiles ---------------------------------------------


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.city_name_variants(_listings(spark, tables_dir))


def district_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.district_name_variants(_listings(spark, tables_dir))


def listing_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.listing_validation_report(_listings(spark, tables_dir))


def quarantine_invalid_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split listings into accepted and quarantined tables in one pass; returns the quarantine."""
    base = os.path.join(run_dir(spark, "quarantine_invalid_listings"), "split")
    tagged = Q.quarantine_reason(_listings(spark, tables_dir))
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(base)
    schema = StructType([*LANDED_LISTING_SCHEMA.fields, StructField("reason", StringType())])
    return read_written(spark, os.path.join(base, "outcome=quarantine"), schema)


def exact_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.exact_duplicate_listings(_listings(spark, tables_dir))


def relisted_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.relisted_listings(_listings(spark, tables_dir))


def late_landed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_landed_listings(_listings(spark, tables_dir))


def city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.city_coverage(_prices(spark, tables_dir))


def district_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.district_median_price(_prices(spark, tables_dir))


def district_latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.district_latest_price(_prices(spark, tables_dir))


def lot_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.lot_shape_profile(_clean(spark, tables_dir))


def parking_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.parking_price_gap(_clean(spark, tables_dir))


def floors_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.floors_price_profile(_clean(spark, tables_dir))


def indicator_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.indicator_validation(_indicators(spark, tables_dir))


# ---- landing area --------------------------------------------------------


def read_landed_range(
    spark: SparkSession, tables_dir: str, from_date: str = "2024-01-01", to_date: str = "2024-03-31"
) -> DataFrame:
    """Land the listings by UTC landing day, then scan only the days of a range."""
    base = os.path.join(run_dir(spark, "landing_area"), "listings")
    write_landing_area(_listings(spark, tables_dir), base, compression="gzip")
    return read_landed(spark, base, from_date, to_date).select(*LANDED_COLUMNS)


# ---- crawled cards -------------------------------------------------------


def _cards(spark, d):
    return read_cards(spark, d)


def extract_card_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.card_dates(_cards(spark, tables_dir))


def extract_card_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.card_addresses(_cards(spark, tables_dir))


def extract_card_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.card_measures(_cards(spark, tables_dir))


def extract_card_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.card_prices(_cards(spark, tables_dir))


def card_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.card_parse_quality(_cards(spark, tables_dir))


def card_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.card_latest_versions(_cards(spark, tables_dir))


def card_district_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.card_district_avg_price(E.card_latest_versions(_cards(spark, tables_dir)))


# ---- messages ------------------------------------------------------------


def parse_listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_listing_messages(read_messages(spark, tables_dir))


def message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.message_validation(read_messages(spark, tables_dir))


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.message_schema_drift(read_messages(spark, tables_dir))


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.resent_messages(read_messages(spark, tables_dir))


def publish_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every listing as a JSON message (to a file handoff here) and return them."""
    msgs = M.listing_messages_out(_listings(spark, tables_dir))
    target = os.path.join(run_dir(spark, "publish_listings"), "topic")
    M.publish(msgs, "json", {"compression": "gzip"}, target)
    return spark.read.schema("value string").json(target)


def combined_listing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records, parsed stream messages and extracted cards as one tagged set."""
    numbers = ("gia_ban", "chieu_ngang", "chieu_dai")
    landed = _listings(spark, tables_dir).select(*LISTING_FIELDS, F.lit("landed").alias("source"))
    parsed = M.parse_listing_messages(read_messages(spark, tables_dir))
    any_field = F.lit(False)
    for f in LISTING_FIELDS:
        any_field = any_field | F.col(f).isNotNull()
    stream = parsed.filter(any_field).select(
        *[
            (number_text(f) if f in numbers else F.col(f)).alias(f)
            for f in LISTING_FIELDS
        ],
        F.lit("stream").alias("source"),
    )
    crawl = E.extract_listing_cards(E.card_latest_versions(_cards(spark, tables_dir))).select(
        *LISTING_FIELDS, F.lit("crawl").alias("source")
    )
    return landed.unionByName(stream).unionByName(crawl)


def unified_property_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each property on offer once, with its postings in each of the three feeds."""
    combined = combined_listing_sources(spark, tables_dir)
    return P.property_register(combined.withColumn("landed_at", F.lit(None).cast("timestamp")))


def property_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties posted again at another price, with their first and latest price."""
    return P.property_price_changes(_listings(spark, tables_dir))


def price_estimates(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Listings posted from a day on, with the price per m2 that earlier listings suggest, to show cheap and dear ones."""
    listings = _listings(spark, tables_dir)
    known = B.keep_table(valuation.known_prices(listings, cutoff))
    return valuation.price_estimates(listings, known, cutoff)


# ---- views that follow new data ------------------------------------------


def _utc(*when: int) -> dt.datetime:
    return dt.datetime(*when, tzinfo=dt.timezone.utc)


def serving_district_view(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = _utc(2025, 6, 8)) -> DataFrame:
    """District prices from the listings landed before the last batch run and the messages sent since."""
    history = _listings(spark, tables_dir).filter(F.col("landed_at") < F.lit(cutoff))
    recent = read_messages(spark, tables_dir).filter(F.col("timestamp") >= F.lit(cutoff))
    return V.serving_district_view(history, M.parse_listing_messages(recent))


def incremental_month_views(
    spark: SparkSession, tables_dir: str, runs: tuple[dt.date | None, ...] = (dt.date(2024, 1, 1), dt.date(2025, 1, 1), None)
) -> DataFrame:
    """Monthly prices, brought up to date in several runs that each read only what landed since the last one."""
    stored = run_dir(spark, "month_views")
    for until in runs:
        add_landed_dates(_listings(spark, tables_dir), stored, until)
    return month_view(spark, stored)


def publish_view_versions(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = _utc(2025, 6, 1)) -> DataFrame:
    """Publish the district view before and after new listings land; returns what an early and a late reader find."""
    base, listings = run_dir(spark, "district_view_versions"), _listings(spark, tables_dir)
    found = []
    for version, rows in ((1, listings.filter(F.col("landed_at") < F.lit(cutoff))), (2, listings)):
        if publish_version(V.district_avg_price(rows), base, version):
            found.append(current_view(spark, base).withColumn("version", F.lit(version)))
    views = reduce(DataFrame.unionByName, found, current_view(spark, base).limit(0).withColumn("version", F.lit(0)))
    return views.select("version", "city_norm", "quan_huyen", "gia_tb_m2_trieu")


# ---- streams -------------------------------------------------------------


def _district_view(spark, d):
    """The published district view, read back from its JSON files."""
    base = run_dir(spark, "district_view")
    out = B.ViewOutputs.below(base, "district_avg_price")
    B.run_view_job(_listings(spark, d), "district_avg_price", out)
    return read_batch_view(spark, out.view_path)


def _all_batches(spark, path, ddl):
    """The rows of all batch=N folders below a path."""
    schema = StructType.fromDDL(ddl)
    return read_written(spark, path, schema).select(*schema.fieldNames())


ALERTS_DDL = (
    "`@timestamp` timestamp, ngay_dang string, duong_pho string, phuong_xa string, "
    "quan_huyen string, thanh_pho_norm string, dien_tich double, gia_ban double, "
    "gia_tren_m2_moi double, gia_tham_chieu_m2 double, phan_tram_chenh_lech double"
)
