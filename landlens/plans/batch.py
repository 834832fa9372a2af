"""Batch jobs: publish the serving-layer views and run the market analysis.

A view job computes one small aggregate, keeps it for its several writes
(partitioned view, per-city indices, single-file copy) and skips all writes
when no row passed the filters. The market-analysis job builds the clean
listing table once, writes it as a table in the shared folder, and derives
every analysis from it with city as a grouping column.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.operators import analysis as A
from landlens.operators import views as V
from landlens.operators.clean import clean_listings
from landlens.session import run_dir
from landlens.sinks import index_targets, write_per_key, write_result, write_view
from landlens.sources.written import read_written

# Row order inside each published file of a view (after the city): column, descending.
VIEW_ORDERS = {
    "month_avg_price": [("month", False)],
    "month_median_price": [("month", False)],
    "district_avg_price": [("gia_tb_m2_trieu", True)],
    "district_listing_count": [("so_luong_tin", True)],
}


def _order_columns(name: str) -> list:
    return [F.desc(c) if desc else F.asc(c) for c, desc in VIEW_ORDERS.get(name, [])]

VIEW_BUILDERS = {
    "month_avg_price": V.month_avg_price,
    "month_median_price": V.month_median_price,
    "district_avg_price": V.district_avg_price,
    "district_listing_count": V.district_listing_count,
}


@dataclass
class ViewOutputs:
    """Where a view job publishes: view folder, index base, single-file copy."""

    view_path: str
    index_base: str
    copy_path: str
    index_format: str = "json"
    index_options: dict | None = None

    @classmethod
    def below(cls, base: str, name: str) -> ViewOutputs:
        return cls(
            view_path=os.path.join(base, "views", name),
            index_base=os.path.join(base, "indices"),
            copy_path=os.path.join(base, "copies", name),
        )


WRITE_THREADS = 8


def run_concurrently(actions: list[Callable[[], None]], threads: int = WRITE_THREADS) -> None:
    """Run independent Spark actions from several driver threads.

    Each action is its own Spark job; submitting them together lets the
    scheduler fill the cluster with the tasks of several small jobs instead
    of running them one after another. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()


def publish_view(view: DataFrame, name: str, out: ViewOutputs) -> bool:
    """Write a computed view to all its outputs; False (no writes) when it is empty."""
    view = view.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if view.isEmpty():
            return False
        targets = index_targets(out.index_base, name)
        if out.index_format != "json":
            targets = {c: os.path.basename(t) for c, t in targets.items()}
        order = _order_columns(name)
        run_concurrently(
            [
                lambda: write_view(view, out.view_path, order=order),
                lambda: write_per_key(
                    view, "city_norm", targets, fmt=out.index_format, options=out.index_options,
                    files=1, order=order,
                ),
                lambda: write_view(view, out.copy_path, files=1, order=order),
            ]
        )
        return True
    finally:
        view.unpersist()


def run_view_job(listings: DataFrame, name: str, out: ViewOutputs) -> DataFrame:
    """Compute one named batch view, publish it, and return what was published, in order; no rows if nothing was."""
    view = VIEW_BUILDERS[name](listings)
    if not publish_view(view, name, out):
        return view.sparkSession.createDataFrame([], view.schema)
    published = read_written(view.sparkSession, out.view_path, view.schema, "json").select(*view.columns)
    return published.orderBy("city_norm", *_order_columns(name))


@dataclass
class Analyses:
    """All results of one market-analysis run."""

    clean: DataFrame
    price_trend: DataFrame
    momentum: DataFrame
    seasonality: DataFrame
    hotspots: DataFrame
    top_hotspots: DataFrame
    market_cycle: DataFrame
    correlation: DataFrame
    price_with_indicators: DataFrame
    summary: DataFrame


def analyse(clean: DataFrame, indicators: DataFrame) -> Analyses:
    """Every per-city analysis over one clean table (lazy plans)."""
    hotspots = A.district_hotspots(clean)
    cycle = A.market_cycle(clean)
    return Analyses(
        clean=clean,
        price_trend=A.price_trend(clean),
        momentum=A.district_momentum(clean),
        seasonality=A.seasonality(clean),
        hotspots=hotspots,
        top_hotspots=A.top_hotspots(hotspots),
        market_cycle=cycle,
        correlation=A.indicator_correlation(clean, indicators),
        price_with_indicators=A.price_with_indicators(clean, indicators),
        summary=A.market_summary(clean, hotspots, cycle),
    )


def keep_table(table: DataFrame, path: str | None = None) -> DataFrame:
    """Write a table once as Parquet in the shared folder and read it back.

    The table is computed once (a reliable checkpoint of an unpersisted plan
    would compute it twice), survives executor loss, cuts the lineage, and
    lets every reader take only the columns it needs.
    """
    spark = table.sparkSession
    path = path or os.path.join(run_dir(spark, "table"), "rows")
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _label_month(col: str) -> F.Column:
    return F.try_to_date(F.concat(F.col(col), F.lit("-1")), "yyyy-M-d")


def write_analyses(res: Analyses, out_dir: str) -> None:
    """Write every analysis, partitioned by city, under out_dir (jobs run concurrently).

    The results are small aggregates (cities x districts x months), so each
    city's rows are written as one file, sorted in the analysis's order.
    """

    def part(df: DataFrame, name: str, order: list, fmt: str = "json") -> Callable[[], None]:
        def write() -> None:
            rows = df.repartition("city_norm").sortWithinPartitions(*order)
            w = rows.write.mode("overwrite").partitionBy("city_norm")
            if fmt == "csv":
                w.option("header", True).csv(os.path.join(out_dir, name))
            else:
                w.json(os.path.join(out_dir, name))

        return write

    by_month = [_label_month("year_month")]
    by_growth = [F.desc_nulls_last("growth_pct")]
    run_concurrently(
        [
            part(res.price_trend, "time_series", by_month),
            part(res.price_trend, "time_series_csv", by_month, fmt="csv"),
            part(res.momentum, "momentum", [F.desc("momentum_3m_pct")]),
            part(res.seasonality, "seasonality", ["month"]),
            part(res.hotspots, "hotspots", by_growth),
            part(res.top_hotspots, "top_hotspots", by_growth),
            part(res.market_cycle, "market_cycles", by_month),
            part(res.correlation, "correlations", ["factor"]),
            part(res.price_with_indicators, "price_with_indicators", by_month),
        ]
    )


def comprehensive_analysis(
    spark: SparkSession, listings: DataFrame, indicators: DataFrame, out_dir: str
) -> DataFrame | None:
    """The whole market-analysis job; returns the one-row summary report.

    Returns None, and writes nothing, when the input has no rows.
    """
    if listings.isEmpty():
        return None
    clean = keep_table(clean_listings(listings), os.path.join(out_dir, "clean_listings"))
    res = analyse(clean, indicators)
    write_analyses(res, out_dir)
    report = A.summary_report(res.summary).persist(StorageLevel.MEMORY_AND_DISK)
    write_result(report, os.path.join(out_dir, "analysis_summary"), single_file=True)
    return report


def run_all_batch(
    spark: SparkSession, listings: DataFrame, indicators: DataFrame, out_dir: str
) -> DataFrame | None:
    """Scheduled full run: the four views, then the market analysis.

    The landed listings already sit in durable storage, so each job scans
    them itself, reading only the columns it needs; only the clean table,
    which costs a deduplication shuffle, is materialised and shared.
    """
    for name in VIEW_BUILDERS:
        run_view_job(listings, name, ViewOutputs.below(out_dir, name))
    return comprehensive_analysis(spark, listings, indicators, os.path.join(out_dir, "analysis"))
