"""Price estimates, on made-up listings and on the given tables."""

import datetime as dt

from pyspark.sql import functions as F

from landlens.operators.valuation import known_prices, price_estimates
from landlens.plans.queries import price_estimates as price_estimates_job
from landlens.sources.tables import read_listings
from tests.rows import listing, listings_df

CUTOFF = dt.date(2024, 5, 1)


def estimates(spark, rows):
    table = listings_df(spark, rows)
    return price_estimates(table, known_prices(table, CUTOFF), CUTOFF).collect()


def test_estimates_follow_district_and_property(spark):
    dear = [listing(quan_huyen="A", duong_pho=f"Phố {i}", gia_ban="10", ngay_dang="2024-04-01") for i in range(200)]
    cheap = [listing(quan_huyen="Quận B", duong_pho=f"Phố {i}", gia_ban="5", ngay_dang="2024-04-01") for i in range(200)]
    again = [listing(quan_huyen="B", duong_pho="Phố Lớn", gia_ban="20", ngay_dang="2024-04-02")] * 3
    new = [listing(quan_huyen=q, duong_pho=s, gia_ban="7") for q, s in (("A", "x"), ("b", "x"), ("B", " phố lớn"), ("C", None), (None, "x"), ("A", "x"))]
    other_city = [listing(thanh_pho="TP Hồ Chí Minh", quan_huyen="1", gia_ban="7", ngay_dang="9999-12-31")]
    left_out = [listing(ngay_dang=None), listing(gia_ban="Thỏa thuận"), listing(dien_tich=None), listing(thanh_pho=None)]
    found = estimates(spark, dear + cheap + again + new + other_city + left_out)
    assert len(found) == 7
    by_place = {(r.quan_huyen_clean, r.duong_pho): r.gia_m2_uoc_tinh for r in found}
    assert 190 < by_place["a", "x"] < 205 and 95 < by_place["b", "x"] < 110 and by_place["b", " phố lớn"] > 300
    assert all(120 < by_place[place] < 160 for place in (("c", "Unknown"), (None, "x")))
    assert all(0 < r.gia_m2_uoc_tinh < 1e4 and r.chenh_lech == (r.gia_m2_trieu - r.gia_m2_uoc_tinh) / r.gia_m2_uoc_tinh for r in found)


def test_without_earlier_listings_nothing_is_estimated(spark):
    assert estimates(spark, [listing(), listing()]) == []
    assert estimates(spark, []) == []
    one = estimates(spark, [listing(ngay_dang="0001-01-01"), listing(gia_ban="9")])
    assert [round(r.gia_m2_uoc_tinh, 6) for r in one] == [100.0]


def test_estimates_beat_the_median_of_the_city(spark, tables_small):
    found = price_estimates_job(spark, tables_small)
    known = known_prices(read_listings(spark, tables_small), dt.date(2025, 4, 1))
    median = known.groupBy("city_norm").agg(F.exp(F.median(F.col("prices") / F.col("n"))).alias("median"))

    def miss(column):
        return F.median(F.abs(F.col(column) / F.col("gia_m2_trieu") - 1))

    ours, plain = found.join(median, "city_norm").agg(miss("gia_m2_uoc_tinh"), miss("median")).first()
    assert ours < 0.85 * plain


def test_prices_of_new_listings_play_no_part(spark, tables_small):
    cutoff, table = dt.date(2025, 4, 1), read_listings(spark, tables_small)
    new = F.col("ngay_dang") >= "2025-04-01"
    changed = table.withColumn("gia_ban", F.when(new & F.col("gia_ban").try_cast("double").between(0.01, 50), "3").otherwise(F.col("gia_ban")))

    def total(rows):
        return price_estimates(rows, known_prices(rows, cutoff), cutoff).filter("gia_ban < 50").agg(F.sum("gia_m2_uoc_tinh"), F.count("*")).first()

    (before, n), (after, m) = total(table), total(changed)
    assert n == m and abs(before - after) < 1e-6 * before
