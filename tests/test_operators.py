"""Operators on small made-up tables: deduplication, analyses, quality views."""

import datetime as dt

from pyspark.sql import functions as F

from landlens.operators import analysis as A
from landlens.operators import quality as Q
from landlens.operators import views as V
from landlens.operators.clean import clean_listings
from tests.rows import listing, listings_df


def test_dedup_keeps_earliest_date_and_null_district_groups_apart_by_city(spark):
    rows = [
        listing(ngay_dang="2024-03-10", phuong_xa="late"),
        listing(ngay_dang="2024-02-10", phuong_xa="early"),
        listing(ngay_dang="not a date", phuong_xa="undated"),
        listing(quan_huyen=None, phuong_xa="a"),
        listing(quan_huyen=None, thanh_pho="Hồ Chí Minh", phuong_xa="b"),
        listing(dien_tich=50.9, phuong_xa="same whole area", ngay_dang="2024-01-01"),
    ]
    clean = clean_listings(listings_df(spark, rows))
    got = sorted((r.city_norm, r.quan_huyen or "", r.phuong_xa) for r in clean.collect())
    assert got == [("HaNoi", "", "a"), ("HaNoi", "Ba Đình", "same whole area"), ("HoChiMinh", "", "b")]


def test_clean_filters_and_defaults(spark):
    rows = [
        listing(gia_ban="Thỏa thuận"),
        listing(gia_ban="100", duong_pho="x"),
        listing(gia_ban="99.5", duong_pho=None, chieu_ngang="4,5", dien_tich=9.9),
        listing(gia_ban="99.5", duong_pho=None, chieu_ngang="4,5", so_tang=None),
        listing(thanh_pho="TP.HCM"),
    ]
    clean = clean_listings(listings_df(spark, rows)).collect()
    assert len(clean) == 1
    r = clean[0]
    assert (r.duong_pho, r.chieu_ngang, r.so_tang, r.shape_ratio) == ("Unknown", 0.0, 0, 0.0)
    assert r.year_month == "2024-5"


def test_month_order_is_calendar_not_text(spark):
    rows = [listing(ngay_dang=f"2024-{m:02d}-01", gia_ban=str(m), duong_pho=f"s{m}") for m in (2, 9, 10)]
    trend = A.price_trend(clean_listings(listings_df(spark, rows))).collect()
    assert [r.year_month for r in trend] == ["2024-2", "2024-9", "2024-10"]
    assert trend[2].prev_month_price == trend[1].avg_price_m2
    assert trend[0].price_change_pct == 0.0 and trend[0].price_change is None
    assert trend[0].price_std is None


def test_momentum_counts_recorded_months_and_calendar_variant_does_not(spark):
    months = [1, 2, 4]
    rows = [listing(ngay_dang=f"2024-{m:02d}-01", gia_ban=str(m), duong_pho=f"s{m}") for m in months]
    clean = clean_listings(listings_df(spark, rows))
    rec = A.district_momentum(clean).first()
    cal = A.momentum_calendar_months(clean).first()
    assert rec.year_month == "2024-4" and rec.prev_1m is not None
    assert cal.prev_1m is None and cal.prev_3m is not None
    assert cal.momentum_1m_pct == 0.0


def test_hotspots_single_month_and_growth(spark):
    rows = [
        listing(quan_huyen="A", ngay_dang="2024-01-01", gia_ban="1", duong_pho="1"),
        listing(quan_huyen="A", ngay_dang="2024-06-01", gia_ban="2", duong_pho="2"),
        listing(quan_huyen="B", ngay_dang="2024-06-01", gia_ban="2", duong_pho="3"),
    ]
    hot = {r.quan_huyen_clean: r for r in A.district_hotspots(clean_listings(listings_df(spark, rows))).collect()}
    assert hot["a"].is_hotspot and abs(hot["a"].growth_pct - 100.0) < 1e-9
    assert hot["b"].growth_pct == 0.0 and hot["b"].is_hotspot is False


def test_market_cycle_needs_twelve_months(spark):
    rows = [listing(ngay_dang=f"2024-{m:02d}-01", gia_ban=str(m), duong_pho=f"s{m}") for m in range(1, 12)]
    clean = clean_listings(listings_df(spark, rows))
    assert A.market_cycle(clean).count() == 0
    rows.append(listing(ngay_dang="2024-12-01", gia_ban="12", duong_pho="s12"))
    clean = clean_listings(listings_df(spark, rows))
    cyc = A.market_cycle(clean).collect()
    assert len(cyc) == 12 and cyc[-1].market_phase == "Strong Growth"
    assert A.market_cycle(clean, require_full_frame=True).count() == 1


def test_correlation_constant_side_is_zero(spark):
    rows = [listing(ngay_dang=f"2024-{m:02d}-01", gia_ban=str(m), duong_pho=f"s{m}") for m in (1, 2, 3)]
    ind = spark.createDataFrame(
        [("2024-01", 1.0, 5.0, None, 1.0, 1.0), ("2024-2", 2.0, 5.0, None, 2.0, 1.0), ("2024-03", 3.0, 5.0, None, 4.0, 1.0)],
        "year_month string, interest_rate double, inflation_rate double, unemployment double, gdp_growth double, stock_market_index double",
    )
    corr = {r.factor: r.correlation for r in A.indicator_correlation(clean_listings(listings_df(spark, rows)), ind).collect()}
    assert abs(corr["interest_rate"] - 1.0) < 1e-9
    assert corr["inflation_rate"] == 0.0 and corr["unemployment"] == 0.0 and corr["stock_market_index"] == 0.0


def test_views_keep_raw_district_spelling(spark):
    rows = [listing(quan_huyen="Ba Đình"), listing(quan_huyen=" Ba Đình"), listing(quan_huyen="  "), listing(gia_ban="1500")]
    df = listings_df(spark, rows)
    counts = {r.quan_huyen: r.so_luong_tin for r in V.district_listing_count(df).collect()}
    assert counts == {"Ba Đình": 2, " Ba Đình": 1}
    assert V.price_outliers(df).count() == 1


def test_quarantine_partitions_the_input(spark):
    rows = [listing(), listing(thanh_pho=None), listing(gia_ban="0"), listing(dien_tich=None), listing(ngay_dang="x")]
    df = listings_df(spark, rows)
    q = {r.reason for r in Q.quarantine_invalid_listings(df).collect()}
    assert q == {"unknown_city", "bad_price", "bad_area", "bad_date"}
    assert Q.accepted_listings(df).count() + Q.quarantine_invalid_listings(df).count() == len(rows)


def test_summary_report_has_both_cities(spark):
    rows = [listing()]
    clean = clean_listings(listings_df(spark, rows))
    summary = A.market_summary(clean, A.district_hotspots(clean), A.market_cycle(clean))
    report = A.summary_report(summary).first()
    assert report.total_records_analyzed == 1
    assert report.HoChiMinh.hotspot_count == 0 and report.HoChiMinh.market_phase is None
    assert report.HaNoi.hotspot_count == 0
    assert summary.select(F.col("market_phase")).first()[0] is None
