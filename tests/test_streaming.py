"""Streaming jobs over message files: late data, restarts, exactly-once output."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from landlens.schema import LISTING_FIELDS, MESSAGE_LISTING_SCHEMA
from landlens.sources.messages import listing_messages_out, message_validation
from tests.rows import listing, listings_df, messages_df

T0 = dt.datetime(2025, 6, 1, 10, 0, tzinfo=dt.timezone.utc)


def msg(partition, offset, minutes, city="Hà Nội", **fields):
    body = {"ngay_dang": "2025-06-01", "quan_huyen": "Ba Đình", "thanh_pho": city, "dien_tich": 50.0, "gia_ban": 5.0}
    body.update(fields)
    return (partition, offset, T0 + dt.timedelta(minutes=minutes), json.dumps(body))


def write_batch_file(spark, folder, name, rows, order):
    """Write one message file and give it a modification time that fixes its batch order."""
    path = os.path.join(folder, f"{name}.parquet")
    messages_df(spark, rows).toPandas().to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
    stamp = 1_700_000_000 + order * 100
    os.utime(path, (stamp, stamp))


def run(query):
    query.awaitTermination()


def test_quarantine_reasons(spark):
    rows = [(0, 0, T0, None), (0, 1, T0, ""), (0, 2, T0, '{"a": 1'), (0, 3, T0, "null"), (0, 4, T0, "[1]"),
            (0, 5, T0, '"text"'), (0, 6, T0, "{}"), (0, 7, T0, ' {"x": [1]}')]
    got = {r.offset: r.reason for r in message_validation(messages_df(spark, rows)).collect()}
    assert got == {0: "null_value", 1: "not_json", 2: "not_json", 3: "not_object", 4: "not_object", 5: "not_object"}


def test_published_messages_parse_back_to_the_rows(spark):
    rows = [listing(), listing(gia_ban="Thỏa thuận", quan_huyen=None, chieu_ngang="4,5", so_tang=None)]
    df = listings_df(spark, rows)
    msgs = listing_messages_out(df)
    assert all(set(json.loads(r.value)) == set(LISTING_FIELDS) for r in msgs.collect())
    text_schema = ", ".join(f"{f} {'string' if f in ('gia_ban', 'chieu_ngang', 'chieu_dai') else t}"
                            for f, t in [(x.name, x.dataType.simpleString()) for x in MESSAGE_LISTING_SCHEMA.fields])
    back = msgs.select(F.from_json("value", text_schema).alias("v")).select("v.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.select(*LISTING_FIELDS).collect()), key=str)


def test_dated_folder_landing_area_reads_only_the_range(spark):
    from landlens.sources.tables import read_landed_dated_folders

    base = tempfile.mkdtemp(prefix="dated-")
    for day, street in [("2024/01/31", "a"), ("2024/02/01", "b"), ("2024/02/03", "c")]:
        folder = os.path.join(base, day)
        os.makedirs(folder)
        with open(os.path.join(folder, "data_1.jsonl"), "w", encoding="utf-8") as f:
            f.write(json.dumps({"duong_pho": street, "gia_ban": "5"}) + "\n\n")
    got = sorted(r.duong_pho for r in read_landed_dated_folders(spark, base, "2024-02-01", "2024-02-05").collect())
    assert got == ["b", "c"]
    assert read_landed_dated_folders(spark, base, "2024-03-01", "2024-03-31").count() == 0
    assert read_landed_dated_folders(spark, base, "2024-02-05", "2024-02-01").count() == 0


def test_stream_starters_run_on_message_files(spark, tables_small):
    from landlens.streaming.jobs import Endpoint, start_quarantine

    base = tempfile.mkdtemp(prefix="starters-")
    source = Endpoint("parquet", path=os.path.join(tables_small, "listing_messages.parquet"))
    sink = Endpoint("parquet", path=os.path.join(base, "q"))
    start_quarantine(spark, source, sink, os.path.join(base, "ck"), available_now=True).awaitTermination()
    got = spark.read.parquet(os.path.join(base, "q"))
    expected = message_validation(spark.read.parquet(os.path.join(tables_small, "listing_messages.parquet")))
    assert got.count() == expected.count() > 0
