"""Builders of small made-up listing, message and card tables for tests."""

import datetime as dt

from landlens.schema import CARD_SCHEMA, LANDED_LISTING_SCHEMA, MESSAGE_SCHEMA

LANDED = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def listing(**kw):
    row = {
        "ngay_dang": "2024-05-01",
        "duong_pho": "Phố Một",
        "phuong_xa": "Phường Hai",
        "quan_huyen": "Ba Đình",
        "thanh_pho": "Hà Nội",
        "dien_tich": 50.0,
        "chieu_ngang": "4",
        "chieu_dai": "12.5",
        "duong_truoc_nha": 5.0,
        "so_tang": 3,
        "so_phong_ngu": 2,
        "cho_de_xe": "Có",
        "gia_ban": "5",
        "landed_at": LANDED,
    }
    row.update(kw)
    return row


def listings_df(spark, rows):
    names = [f.name for f in LANDED_LISTING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LANDED_LISTING_SCHEMA)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def cards_df(spark, rows):
    return spark.createDataFrame(rows, CARD_SCHEMA)
