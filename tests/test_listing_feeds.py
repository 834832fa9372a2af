"""Imported documents, messages that were sent again, and properties across feeds; all made up for the tests."""

import datetime as dt
import json
import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.operators.properties import property_price_changes, property_register
from tests.rows import listing, listings_df
from tests.test_streaming import  run


def test_register_counts_a_property_once(spark):
    rows = [(listing(), "landed"), (listing(duong_pho=" phố một ", dien_tich=50.9, ngay_dang="2024-01-01"), "crawl"), (listing(ngay_dang="x"), "landed"),
            (listing(gia_ban="6"), "stream"), (listing(gia_ban="Thỏa thuận"), "stream"), (listing(quan_huyen=None, ngay_dang=None), "stream")]
    parts = [listings_df(spark, [row]).withColumn("source", F.lit(source)) for row, source in rows]
    combined = reduce(DataFrame.unionByName, parts)
    found = {(r.district, r.gia_ban): r for r in property_register(combined).collect()}
    assert len(found) == 3
    main = found["ba đình", 5.0]
    assert (main.landed_rows, main.stream_rows, main.crawl_rows, main.feeds) == (2, 0, 1, 2)
    assert (str(main.first_date), str(main.last_date)) == ("2024-01-01", "2024-05-01")
    assert found[None, 5.0].first_date is None


def test_price_changes_follow_the_lowest_price_of_a_day(spark):
    days = [("2024-01-01", "5"), ("2024-01-01", "7"), ("2024-02-01", "5"), ("2024-03-01", "4"), ("2024-04-01", "5")]
    rows = [listing(ngay_dang=d, gia_ban=p) for d, p in days] * 2
    rows += [listing(duong_pho="Phố Hai", gia_ban="5"), listing(duong_pho="Phố Hai", gia_ban="6")]
    rows += [listing(duong_pho=None, ngay_dang=d, gia_ban=p) for d, p in days] + [listing(quan_huyen=" ", ngay_dang=d, gia_ban=p) for d, p in days]
    found = property_price_changes(listings_df(spark, rows)).collect()
    assert [(r.posting_dates, r.price_changes, r.first_price, r.last_price, r.change_pct) for r in found] == [(4, 2, 5.0, 5.0, 0.0)]
