"""Details that readers of the published data rely on; odd values here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from landlens.functions import cards as C
from landlens.operators import extract as E
from landlens.plans import batch as B
from landlens.sources.messages import message_validation, parse_listing_messages
from tests.rows import cards_df, listing, listings_df, messages_df

T0 = dt.datetime(2025, 6, 1, 10, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", sorted(B.VIEW_BUILDERS))
def test_views_are_ordered_by_city_first(spark, tmp_path, name):
    rows = [
        listing(thanh_pho=c, quan_huyen=q, gia_ban=str(p), ngay_dang=f"2024-0{p}-01")
        for c in ("Hà Nội", "Hồ Chí Minh")
        for q, p in (("A", 1), ("B", 5), ("B", 7), ("C", 3))
    ]
    out = B.ViewOutputs.below(str(tmp_path), name)
    found = B.run_view_job(listings_df(spark, rows), name, out)
    column, down = B.VIEW_ORDERS[name][0]
    got = [(r.city_norm, r[column]) for r in found.collect()]
    assert got == sorted(got, key=lambda r: (r[0], -r[1] if down else r[1])) and len(got) > 4
    # A later run without rows publishes nothing, and so returns nothing.
    assert B.run_view_job(listings_df(spark, rows[:1]).limit(0), name, out).count() == 0


def test_text_after_a_document_makes_it_invalid(spark):
    bad = ['{"a":1}]', '{"a":1}] xyz', '{"a":1}}', '{"a":1},"w":{"b":2}', '{"a":1} {"b":2}', '1,"end":"x"', "{'a'"]
    good = ['{"a":1}', ' {"end":"x","v":2} ', '{"a":{"b":[1]}}']
    found = message_validation(messages_df(spark, [(0, k, T0, v) for k, v in enumerate(bad + good)])).collect()
    assert sorted((r.offset, r.reason) for r in found) == [(k, "not_json") for k in range(len(bad))]


def test_fields_of_an_unfit_json_type_are_null(spark):
    values = [
        {"quan_huyen": 7, "thanh_pho": True, "duong_pho": {"a": 1}, "phuong_xa": ["x"], "gia_ban": 5},
        {"quan_huyen": "7", "gia_ban": "5", "dien_tich": "NaN", "chieu_dai": "Infinity", "so_tang": 2.5, "so_phong_ngu": 2},
    ]
    rows = parse_listing_messages(messages_df(spark, [(0, k, T0, json.dumps(v)) for k, v in enumerate(values)])).orderBy("offset").collect()
    given = [{k: v for k, v in r.asDict().items() if v is not None and k not in ("partition", "offset", "kafka_timestamp")} for r in rows]
    assert given == [{"gia_ban": 5.0}, {"quan_huyen": "7", "so_phong_ngu": 2}]


def test_missing_size_marks_are_no_failures(spark):
    texts = ["KT: ---", "KT: ...", "KT:  m", "---", "", None, "KT: wide", "KT: 5 x 13 m"]
    cards = cards_df(spark, [(1, k, T0, "1/6", "A, B, C, D", "60 m²", t, "4m", "3 tầng", "3 PN", "5 tỷ", True) for k, t in enumerate(texts)])
    assert E.card_parse_quality(cards).first().size_failures == 1


def test_numbers_are_written_in_plain_digits(spark):
    numbers = [12_000_000.0, 5e-4, 123456789.125, 5.0, 0.95, 1.5e-7, 1e30, -2.5e7]
    texts = spark.createDataFrame([(k, x) for k, x in enumerate(numbers)], "k int, x double").select("k", C.number_text("x").alias("t"))
    found = [r.t for r in texts.orderBy("k").collect()]
    assert found == ["12000000.0", "0.0005", "123456789.125", "5.0", "0.95", "0.00000015", "1.0E30", "-25000000.0"]
    assert texts.filter(F.col("t").isNull()).count() == 0


def test_changed_message_formats_show(spark):
    from landlens.schema import LISTING_FIELDS
    from landlens.sources.messages import message_schema_drift

    values = ['{"gia_ban":5,"so_tang":null,"new":[1]}', '{"gia_ban":"5","Gia_ban":true,"gia_ban":{}}', "[1]", None]
    found = message_schema_drift(messages_df(spark, [(0, k, T0, v) for k, v in enumerate(values)])).collect()
    counts = {(r.field, r.json_type): r.messages for r in found}
    assert counts["new", "array"] == counts["so_tang", "null"] == counts["Gia_ban", "boolean"] == counts["gia_ban", "number"] == 1
    assert counts["quan_huyen", "missing"] == 2
    assert all(sum(r.messages for r in found if r.field == f) == 2 for f in LISTING_FIELDS)
    assert {r.field for r in found if not r.declared} == {"new", "Gia_ban"}
