"""Landing area: range writes and day-range reads of made-up listings."""

import datetime as dt
import glob
import os
import tempfile

from landlens.schema import LANDED_COLUMNS
from landlens.sources.tables import read_landed, write_landing_area
from tests.rows import listing, listings_df

UTC = dt.timezone.utc


def _rows():
    hot = dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)
    rows = [listing(landed_at=hot, phuong_xa=f"hot {i}") for i in range(40)]
    rows += [listing(landed_at=hot, phuong_xa="hot 0")]  # exact repeat of a hot row
    rows += [
        listing(landed_at=dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC), phuong_xa="first day"),
        listing(landed_at=dt.datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC), phuong_xa="day before"),
        listing(landed_at=dt.datetime(2024, 3, 1, 0, 0, 1, tzinfo=UTC), phuong_xa="day after"),
        listing(landed_at=dt.datetime(2024, 2, 10, 8, 0, tzinfo=UTC), gia_ban=None, quan_huyen=None),
    ]
    return rows


def _key(r):
    return tuple("" if r[c] is None else str(r[c]) for c in LANDED_COLUMNS)


def test_landing_round_trip_keeps_every_row_and_reads_only_the_range(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="landing-"), "area")
    src = listings_df(spark, _rows())
    write_landing_area(src.repartition(3), base)

    back = read_landed(spark, base)
    assert sorted(map(_key, back.select(*LANDED_COLUMNS).collect())) == sorted(map(_key, src.collect()))

    ranged = read_landed(spark, base, "2024-01-01", "2024-02-29").collect()
    assert len(ranged) == 43
    assert {r.landing_date for r in ranged} == {dt.date(2024, 1, 1), dt.date(2024, 2, 10), dt.date(2024, 2, 29)}

    days = sorted(os.path.basename(p) for p in glob.glob(os.path.join(base, "landing_date=*")))
    assert days == [
        "landing_date=2023-12-31",
        "landing_date=2024-01-01",
        "landing_date=2024-02-10",
        "landing_date=2024-02-29",
        "landing_date=2024-03-01",
    ]
    # each task covers a run of days, so files stay near tasks + days, not tasks x days
    files = glob.glob(os.path.join(base, "landing_date=*", "*.json"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) <= len(days) + tasks


def test_landing_range_without_days_is_empty_with_the_same_columns(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="landing-"), "area")
    write_landing_area(listings_df(spark, _rows()), base)
    full = read_landed(spark, base)
    for lo, hi in [("2025-01-01", "2025-01-31"), ("2024-03-01", "2024-01-01")]:
        empty = read_landed(spark, base, lo, hi)
        assert empty.count() == 0
        assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in full.schema]
