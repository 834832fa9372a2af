"""Results that are kept and brought up to date: landing area, monthly views, published versions.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landlens.ledger import Ledger
from landlens.operators import views as V
from landlens.plans.month_views import add_landed_dates, month_view
from landlens.plans.view_versions import current_view, publish_version
from landlens.sources.tables import write_landing_area
from tests.rows import listing, listings_df


def at(day, second=0):
    return dt.datetime(2024, 6, day, 12, 0, second, 123456, tzinfo=dt.timezone.utc)


class Stopped(Exception):
    """A run that ends before it could enter its rows in the ledger."""


@pytest.fixture
def stopping(monkeypatch):
    def stop(self, folder, names):
        raise Stopped

    def run(action, *args):
        with monkeypatch.context() as m, pytest.raises(Stopped):
            m.setattr(Ledger, "finish", stop)
            action(*args)

    return run


def as_rows(df):
    return sorted(map(tuple, df.select(*[F.col(c).cast("string") for c in df.columns]).collect()), key=str)


@pytest.fixture
def area(spark, tmp_path):
    rows = [listing(landed_at=at(day, k % 60), duong_pho=f"Phố {k % 7}\n ", gia_ban="5.50") for day in (1, 2, 3) for k in range(day * 10)]
    base = str(tmp_path / "area")
    write_landing_area(listings_df(spark, rows), base, max_records_per_file=4)
    return base


def test_monthly_views_add_each_date_once(spark, tmp_path, stopping):
    rows = [listing(landed_at=at(day), ngay_dang=f"2024-0{1 + k % 2}-05", gia_ban=str(k + day), dien_tich=100.0) for day in (1, 2, 3, 4) for k in range(30)]
    rows += [listing(landed_at=at(5), gia_ban="x"), listing(landed_at=at(6), ngay_dang="2024-01-05", gia_ban="90")]
    table = listings_df(spark, rows)
    whole = {(r.city_norm, r.month): r for r in V.month_median_price(table).collect()}

    stored = str(tmp_path / "views")
    assert month_view(spark, stored).count() == 0
    assert add_landed_dates(table, stored, dt.date(2024, 6, 2)) == 1
    stopping(add_landed_dates, table, stored, dt.date(2024, 6, 4))
    assert add_landed_dates(table, stored, dt.date(2024, 6, 4)) == 2
    assert add_landed_dates(table, stored, dt.date(2024, 6, 4)) == 0
    assert add_landed_dates(table, stored) == 3

    found = month_view(spark, stored).collect()
    assert {(r.city_norm, r.month) for r in found} == set(whole)
    for r in found:
        same = whole[r.city_norm, r.month]
        assert r.gia_tb_m2_trieu == pytest.approx(same.gia_tb_m2_trieu)
        assert r.gia_trung_vi_m2_trieu == same.gia_trung_vi_m2_trieu
    assert sum(r.so_luong_tin for r in found) == 121


def test_new_dates_are_read_without_the_old_ones(spark, tmp_path):
    """Rows of dates already added may change or go: the view does not look at them again."""
    stored = str(tmp_path / "views")
    add_landed_dates(listings_df(spark, [listing(landed_at=at(1))]), stored)
    add_landed_dates(listings_df(spark, [listing(landed_at=at(1))] * 5 + [listing(landed_at=at(2))]), stored)
    assert month_view(spark, stored).first().so_luong_tin == 2


def test_readers_find_whole_versions(spark, tmp_path, stopping):
    base = str(tmp_path / "versions")

    def view(*prices):
        return V.district_avg_price(listings_df(spark, [listing(quan_huyen=f"Q{k}", gia_ban=str(p)) for k, p in enumerate(prices)] + [listing(gia_ban="x")]))

    assert current_view(spark, base).count() == 0
    assert not publish_version(view(), base, 1)
    assert publish_version(view(5, 6), base, 2)
    early = current_view(spark, base)
    stopping(publish_version, view(7), base, 3)
    assert current_view(spark, base).count() == 2
    assert publish_version(view(7, 8, 9), base, 10)
    assert (early.count(), current_view(spark, base).count()) == (2, 3)
    assert set(os.listdir(base)) > {"ledger"}
