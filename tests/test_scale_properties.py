"""Properties that keep the jobs correct and balanced on very large inputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from landlens.operators import quality as Q
from landlens.operators.clean import clean_listings
from landlens.plans import queries
from landlens.sources.tables import read_listings
from tests.conftest import data_root
from tests.rows import listing, listings_df


def test_hot_duplicate_key_keeps_one_survivor(spark):
    # A third of the rows share one duplicate identity; the rest are distinct.
    hot = [listing(ngay_dang=f"2024-{1 + i % 12:02d}-{1 + i % 28:02d}", phuong_xa=f"w{i}") for i in range(600)]
    hot.append(listing(ngay_dang="2023-12-31", phuong_xa="first"))
    cold = [listing(duong_pho=f"street {i}") for i in range(1200)]
    clean = clean_listings(listings_df(spark, hot + cold).repartition(8))
    assert clean.count() == 1 + 1200
    survivor = clean.filter(F.col("duong_pho") == "Phố Một").collect()
    assert [r.phuong_xa for r in survivor] == ["first"]


def test_dedup_combines_before_its_shuffle(spark):
    plan = clean_listings(listings_df(spark, [listing()]))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    assert "Window" not in plan


def test_district_median_rank_within_one_percent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    clean = clean_listings(read_listings(spark, tables))
    med = Q.district_median_price(clean).select("city_norm", "quan_huyen_clean", "median_price_m2")
    ranked = clean.join(med, ["city_norm", "quan_huyen_clean"], "left").groupBy(
        "city_norm", "quan_huyen_clean", "median_price_m2"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("gia_m2_trieu") < F.col("median_price_m2")).alias("below"),
        F.count_if(F.col("gia_m2_trieu") <= F.col("median_price_m2")).alias("upto"),
    )
    null_district = clean.filter(F.col("quan_huyen_clean").isNull()).count()
    for r in ranked.collect():
        if r.quan_huyen_clean is None and null_district:
            continue
        target = math.ceil(r.n / 2)
        slack = 0 if r.n <= 100 else math.ceil(0.01 * r.n)
        # Some position of the returned value (below+1 .. upto) lies within the slack.
        assert r.below + 1 <= target + slack and r.upto >= target - slack, r


def test_price_analyses_deduplicate_by_hash_and_shuffle_few_columns(spark, tables_small):
    from landlens.operators.clean import clean_listings, clean_prices

    listings = read_listings(spark, tables_small)
    plan = clean_prices(listings)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan and "phuong_xa" not in plan
    narrow = clean_prices(listings)
    whole = clean_listings(listings).select(*narrow.columns)
    assert narrow.count() == whole.count()
    dates = ["city_norm", "quan_huyen_clean", "ngay_dang_parsed", "month"]
    assert narrow.select(*dates).exceptAll(whole.select(*dates)).count() == 0
    assert narrow.exceptAll(whole).count() <= narrow.count() // 1_000


def test_exact_duplicates_hold_no_rows_before_the_shuffle(spark):
    plan = Q.exact_duplicate_listings(listings_df(spark, [listing()] * 2))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" in plan[: plan.index("Exchange")] and "Aggregate" not in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("job, folder", [("read_landed_range", "landing_area"), ("publish_listings", "publish_listings")])
def test_json_lines_are_written_compressed(spark, tables_small, tmp_path, monkeypatch, job, folder):
    monkeypatch.setattr(queries, "run_dir", lambda spark, name: str(tmp_path / name))
    assert getattr(queries, job)(spark, tables_small).count()
    files = list((tmp_path / folder).rglob("part-*"))
    assert files and all(f.name.endswith(".json.gz") for f in files)
