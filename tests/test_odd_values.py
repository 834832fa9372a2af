"""Values made up for the test that are close to valid: numbers, messages and paths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landlens.functions.listing import as_double, as_float
from landlens.operators import quality as Q
from landlens.operators import views as V
from landlens.operators.clean import clean_listings_before_dedup
from landlens.plans import queries
from landlens.sources.messages import message_validation
from landlens.sources.tables import read_landed, write_landing_area
from tests.rows import listing, listings_df

T0 = dt.datetime(2025, 6, 1, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)


def test_only_decimal_numbers_are_numbers(spark):
    texts = {"5": 5.0, " 5.5 ": 5.5, "1e2": 100.0, "-.5": -0.5, "NaN": None, "Infinity": None, "5d": None, "5F": None, "0x1p3": None, "x": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", as_double("t").alias("d"), as_float("t").alias("f"))
    assert {r.t: r.d for r in rows.collect()} == texts
    assert {r.t: r.f for r in rows.collect()} == texts
    assert spark.range(1).select(as_double(F.lit(float("nan"))).alias("x")).first().x is None


def test_report_agrees_with_clean_table_next_to_the_limits(spark):
    rows = [listing(gia_ban="99.9999999"), listing(dien_tich=999.99999999), listing(gia_ban="NaN"), listing()]
    table = listings_df(spark, rows)
    valid = Q.listing_validation_report(table).agg(F.sum("valid_rows")).first()[0]
    assert valid == clean_listings_before_dedup(table).count() == 1


@pytest.mark.parametrize("rows", [100, 9_999, 10_000])
def test_month_median_is_exact_up_to_ten_thousand_rows(spark, rows):
    prices = spark.range(1, rows + 1).select(F.format_string("%.4f", F.col("id") / 1000).alias("gia_ban"))
    table = listings_df(spark, [listing(dien_tich=100.0)]).drop("gia_ban").join(F.broadcast(prices), F.lit(True))
    found = V.month_median_price(table.repartition(7)).first()
    middle = (rows + 1) // 2
    assert found.gia_trung_vi_m2_trieu == pytest.approx(middle / 100, rel=1e-6)


VALUES = ['{"a":1}', '{"a":1,"a":2}', '{"a":"x\u2028y"}', '{"a":\n 1}', '{"a":1} xyz', "1 2", "[1]", "7", "{", "", None]
REASONS = [None, None, None, None, "not_json", "not_json", "not_object", "not_object", "not_json", "not_json", "null_value"]


def test_landing_time_keeps_its_microseconds(spark, tmp_path):
    write_landing_area(listings_df(spark, [listing(landed_at=T0)]), str(tmp_path / "area"))
    landed = read_landed(spark, str(tmp_path / "area"))
    assert landed.select(F.unix_micros("landed_at") % 1_000_000).first()[0] == 123456


@pytest.mark.parametrize("job", ["quarantine_invalid_listings"])
def test_jobs_find_their_output_behind_a_uri(spark, tables_small, tmp_path, monkeypatch, job):
    here = getattr(queries, job)(spark, tables_small).count()
    monkeypatch.setattr("landlens.session.checkpoint_root", lambda _: f"file://{tmp_path}")
    assert getattr(queries, job)(spark, tables_small).count() == here > 0
