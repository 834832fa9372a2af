"""Column expressions on small made-up rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from landlens.functions import cards as C
from landlens.functions import listing as L


def one(spark, expr, **cols):
    """Evaluate one expression over a single row built from keyword columns."""
    df = spark.createDataFrame([tuple(cols.values())], list(cols)) if cols else spark.range(1)
    return df.select(expr.alias("x")).first()["x"]


def test_city_rule(spark):
    rows = [("Hà Nội",), (" TP HỒ CHÍ MINH ",), ("Ha Noi",), ("Đà Nẵng",), (None,), ("Thành phố Hà Nội",)]
    df = spark.createDataFrame(rows, "thanh_pho string")
    got = [r[0] for r in df.select(L.city_norm("thanh_pho")).collect()]
    assert got == ["HaNoi", "HoChiMinh", None, None, None, "HaNoi"]


def test_price_per_m2_single_precision_product(spark):
    # 6.8 billion over 61 m2: the float product 6800 divided in double.
    v = one(spark, L.price_per_m2("p", "a"), p="6.8", a=61.0)
    assert v == 111.47540983606558
    assert one(spark, L.price_per_m2("p", "a"), p="Thỏa thuận", a=61.0) is None
    assert one(spark, L.price_per_m2("p", "a"), p="5", a=0.0) is None


def test_post_date_is_strict(spark):
    df = spark.createDataFrame(
        [("2024-02-29",), ("2024-02-30",), ("05/03/2024",), ("",), ("2025-5-1x",), ("2024-2-05",)], "d string"
    )
    got = [r[0] for r in df.select(L.parse_post_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_month_labels(spark):
    df = spark.createDataFrame([("2024-3",), (" 2024-03 ",), ("2024-13",), ("2024/03",)], "m string")
    got = [r[0] for r in df.select(L.month_from_label("m")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None]
    d = spark.createDataFrame([(dt.date(2025, 5, 7),)], "d date")
    assert d.select(L.unpadded_month_label("d")).first()[0] == "2025-5"
    assert d.select(L.month_label("d")).first()[0] == "2025-05"


def test_district_cleaning(spark):
    df = spark.createDataFrame([("Quận 7",), ("  Huyện Củ Chi ",), ("District 1",), (None,)], "q string")
    got = [r[0] for r in df.select(L.clean_district("q")).collect()]
    assert got == ["7", "củ chi", "1", None]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(L.utc_date("t")).first()[0] == dt.date(2024, 1, 31)


def test_card_dates(spark):
    ref = dt.date(2025, 3, 15)
    texts = ["Hôm nay", " hôm qua ", "5/3/2024", "29/3", "29/2", "31/2/2025", "--", "", "12/12/2024 ", "1/13"]
    df = spark.createDataFrame([(t, ref) for t in texts], "t string, r date")
    got = [r[0] for r in df.select(C.post_date("t", "r")).collect()]
    assert got == [
        ref, dt.date(2025, 3, 14), dt.date(2024, 3, 5), dt.date(2025, 3, 29), ref, ref, ref, ref,
        dt.date(2024, 12, 12), ref,
    ]


def test_card_address(spark):
    rows = [
        ("Phố Hải Châu, Phường Thanh Sơn, Quận Thanh Vân, Hà Nội",),
        ("Ngõ 5 , Đường Láng, Phường Láng Thượng, Quận Đống Đa, Hà Nội",),
        ("Hà Nội",),
        ("Quận 7,Hồ Chí Minh",),
        (" , , Hà Nội",),
    ]
    df = spark.createDataFrame(rows, "a string")
    p = C.address_parts("a")
    got = [tuple(r) for r in df.select(C.address_street(p), C.address_ward(p), C.address_district(p), C.address_city(p)).collect()]
    assert got == [
        ("Hải Châu", "Thanh Sơn", "Thanh Vân", "Hà Nội"),
        ("Ngõ 5, Láng", "Láng Thượng", "Đống Đa", "Hà Nội"),
        (None, None, None, "Hà Nội"),
        (None, None, "7", "Hồ Chí Minh"),
        (None, "", "", "Hà Nội"),
    ]


def test_card_measures(spark):
    df = spark.createDataFrame(
        [
            ("65 m²", "KT: 5 x 13 m", "6m", "4 tầng"),
            ("72,5 m²", "KT: 4,5 x 15 m", "3,5m", "Tầng trệt"),
            ("1.200 m²", "KT: ---", "---", "---"),
            ("1.200,5 m²", "KT: khoảng 4,2 x dài", None, None),
            ("---", "KT: ...", "", "12 tầng 3"),
        ],
        "area string, size string, road string, floors string",
    )
    size = C.size_parts("size")
    got = [
        tuple(r)
        for r in df.select(
            C.area_m2("area"), C.size_number(size, 1), C.size_text_part(size, 1), C.size_number(size, 2),
            C.size_text_part(size, 2), C.road_width("road"), C.first_int("floors"),
        ).collect()
    ]
    assert got == [
        (65.0, 5.0, None, 13.0, None, 6.0, 4),
        (72.5, 4.5, None, 15.0, None, 3.5, None),
        (1.2, None, None, None, None, None, None),
        (None, None, "khoảng 4,2", None, "dài", None, None),
        (None, None, None, None, None, None, 12),
    ]


def test_card_prices(spark):
    texts = ["5,7 tỷ", "950 triệu", "17.800 triệu", "12 tỷ 500 triệu", "Liên hệ", "THỎA THUẬN", "Thỏa thuận", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [tuple(r) for r in df.select(C.price_billions("p"), C.is_negotiable("p"), C.price_text_out("p")).collect()]
    assert got == [
        (5.7, False, "5.7"), (0.95, False, "0.95"), (17.8, False, "17.8"), (12.0, False, "12.0"),
        (None, False, None), (None, True, "Thỏa thuận"), (None, True, "Thỏa thuận"), (None, False, None),
    ]


def test_number_text_keeps_a_decimal_digit(spark):
    df = spark.createDataFrame([(5.0,), (6.3,), (0.95,)], "x double")
    assert [r[0] for r in df.select(C.number_text("x")).collect()] == ["5.0", "6.3", "0.95"]
    assert df.select(F.lit(1)).count() == 3
