"""Market analyses over the clean listing table, all cities in one pass.

City (and district) are grouping columns, never a driver-side loop. Windows
run over monthly aggregates, which are tiny (cities x districts x months),
and are always partitioned by city so no window collapses into one task.
Months are ordered as dates, never as their unpadded text labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landlens.functions.listing import (
    CITY_CODES,
    month_label,
    pct_change,
    unpadded_month_label,
)
from landlens.operators.clean import dated
from landlens.schema import INDICATOR_FACTORS
from landlens.sources.tables import indicator_months

# Medians are exact for groups of up to 10,000 rows.
MEDIAN_ACCURACY = 40_000
MOMENTUM_LAGS = (1, 3, 6)
HOTSPOT_GROWTH_PCT = 20.0
PEAK_INDEX = 105.0
LOW_INDEX = 95.0
CYCLE_MIN_MONTHS = 12


def _month_index(month_date) -> F.Column:
    """Months since year 0, so calendar distances are differences."""
    return F.year(month_date) * 12 + F.month(month_date)


def city_monthly(clean: DataFrame) -> DataFrame:
    """Mean price per m2 per city and posting month (month_date = first day)."""
    return (
        dated(clean)
        .groupBy("city_norm", "month_date")
        .agg(F.avg("gia_m2_trieu").alias("avg_price_m2"))
        .withColumn("year_month", unpadded_month_label("month_date"))
    )


def price_trend(clean: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Monthly series per city with count, spread, median and change to the previous month."""
    monthly = (
        dated(clean)
        .groupBy("city_norm", "month_date")
        .agg(
            F.avg("gia_m2_trieu").alias("avg_price_m2"),
            F.count(F.lit(1)).alias("listing_count"),
            F.stddev_samp("gia_m2_trieu").alias("price_std"),
            F.percentile_approx("gia_m2_trieu", 0.5, accuracy).alias("median_price_m2"),
        )
    )
    w = Window.partitionBy("city_norm").orderBy("month_date")
    prev = F.lag("avg_price_m2", 1).over(w)
    return (
        monthly.withColumn("prev_month_price", prev)
        .withColumn("price_change", F.col("avg_price_m2") - F.col("prev_month_price"))
        .withColumn("price_change_pct", pct_change("price_change", "prev_month_price"))
        .orderBy("city_norm", "month_date")
        .select(
            "city_norm",
            unpadded_month_label("month_date").alias("year_month"),
            "avg_price_m2",
            "listing_count",
            "price_std",
            "median_price_m2",
            "prev_month_price",
            "price_change",
            "price_change_pct",
        )
    )


def district_panel(clean: DataFrame) -> DataFrame:
    """Mean price per m2 and rows per city, cleaned district and posting month."""
    return (
        dated(clean)
        .groupBy("city_norm", "quan_huyen_clean", "month_date")
        .agg(
            F.avg("gia_m2_trieu").alias("avg_price_m2"),
            F.count(F.lit(1)).alias("listing_count"),
        )
    )


def district_monthly_stats(clean: DataFrame) -> DataFrame:
    """The district-month panel, ordered by city, district and calendar month."""
    return (
        district_panel(clean)
        .orderBy("city_norm", "quan_huyen_clean", "month_date")
        .select(
            "city_norm",
            "quan_huyen_clean",
            unpadded_month_label("month_date").alias("year_month"),
            "avg_price_m2",
            "listing_count",
        )
    )


MOMENTUM_COLUMNS = (
    ["city_norm", "quan_huyen_clean", "year_month", "avg_price_m2"]
    + [f"prev_{k}m" for k in MOMENTUM_LAGS]
    + [f"momentum_{k}m" for k in MOMENTUM_LAGS]
    + [f"momentum_{k}m_pct" for k in MOMENTUM_LAGS]
)


def _momentum(panel: DataFrame, prev_of) -> DataFrame:
    """Latest month per district with momentum columns from prev_of(k) expressions."""
    district = Window.partitionBy("city_norm", "quan_huyen_clean")
    withprev = panel.withColumns({f"prev_{k}m": prev_of(k) for k in MOMENTUM_LAGS})
    for k in MOMENTUM_LAGS:
        withprev = withprev.withColumn(
            f"momentum_{k}m", F.col("avg_price_m2") - F.col(f"prev_{k}m")
        ).withColumn(f"momentum_{k}m_pct", pct_change(f"momentum_{k}m", f"prev_{k}m"))
    latest = withprev.withColumn("_latest", F.max("month_date").over(district)).filter(
        F.col("month_date") == F.col("_latest")
    )
    return (
        latest.withColumn("year_month", unpadded_month_label("month_date"))
        .select(*MOMENTUM_COLUMNS)
        .orderBy(F.desc("momentum_3m_pct"))
    )


def district_momentum(clean: DataFrame) -> DataFrame:
    """Latest momentum per district over the last 1, 3 and 6 recorded months."""
    order = Window.partitionBy("city_norm", "quan_huyen_clean").orderBy("month_date")
    return _momentum(district_panel(clean), lambda k: F.lag("avg_price_m2", k).over(order))


def momentum_calendar_months(clean: DataFrame) -> DataFrame:
    """Latest momentum per district looking back exactly 1, 3 and 6 calendar months.

    A RANGE frame of exactly one month index (-k .. -k) picks the district's
    mean of the month k calendar months earlier, or null when it has no rows.
    """
    panel = district_panel(clean).withColumn("_midx", _month_index("month_date"))
    by_index = Window.partitionBy("city_norm", "quan_huyen_clean").orderBy("_midx")

    def prev_of(k):
        return F.first("avg_price_m2").over(by_index.rangeBetween(-k, -k))

    return _momentum(panel, prev_of)


def seasonality(clean: DataFrame) -> DataFrame:
    """Seasonal index per city and calendar month, all years pooled."""
    by_month = (
        dated(clean)
        .groupBy("city_norm", "month")
        .agg(
            F.avg("gia_m2_trieu").alias("avg_price_m2"),
            F.count(F.lit(1)).alias("listing_count"),
            F.stddev_samp("gia_m2_trieu").alias("price_std"),
            F.sum("gia_m2_trieu").alias("_sum"),
        )
    )
    city = Window.partitionBy("city_norm")
    yearly = F.sum("_sum").over(city) / F.sum("listing_count").over(city)
    idx = F.when(
        F.col("yearly_avg").isNotNull() & (F.col("yearly_avg") != 0),
        F.col("avg_price_m2") / F.col("yearly_avg") * 100,
    )
    return (
        by_month.withColumn("yearly_avg", yearly)
        .withColumn("seasonal_idx", idx)
        .withColumn("is_peak_season", F.coalesce(F.col("seasonal_idx") > PEAK_INDEX, F.lit(False)))
        .withColumn("is_low_season", F.coalesce(F.col("seasonal_idx") < LOW_INDEX, F.lit(False)))
        .select(
            "city_norm",
            F.col("month").cast("int").alias("month"),
            "avg_price_m2",
            "listing_count",
            "price_std",
            "yearly_avg",
            "seasonal_idx",
            "is_peak_season",
            "is_low_season",
        )
        .orderBy("city_norm", "month")
    )


HOTSPOT_COLUMNS = [
    "city_norm",
    "quan_huyen_clean",
    "latest_price",
    "latest_month",
    "latest_count",
    "earliest_price",
    "earliest_month",
    "price_growth",
    "growth_pct",
    "is_hotspot",
]


def district_hotspots(clean: DataFrame, threshold_pct: float = HOTSPOT_GROWTH_PCT) -> DataFrame:
    """Growth per district from its earliest to its latest recorded month."""
    return hotspots_from_panel(district_panel(clean), threshold_pct)


def hotspots_from_panel(panel: DataFrame, threshold_pct: float = HOTSPOT_GROWTH_PCT) -> DataFrame:
    """Hotspots from a district-month panel (avg_price_m2, listing_count per month_date).

    One grouped aggregation with min_by / max_by replaces two ranking windows
    and a self-join.
    """
    month_row = F.struct("avg_price_m2", "month_date", "listing_count")
    per_district = panel.groupBy("city_norm", "quan_huyen_clean").agg(
        F.max_by(month_row, "month_date").alias("_latest"),
        F.min_by(month_row, "month_date").alias("_earliest"),
    )
    growth_pct = F.when(
        F.col("earliest_price") != 0,
        (F.col("latest_price") / F.col("earliest_price") - 1) * 100,
    )
    return (
        per_district.select(
            "city_norm",
            "quan_huyen_clean",
            F.col("_latest.avg_price_m2").alias("latest_price"),
            unpadded_month_label("_latest.month_date").alias("latest_month"),
            F.col("_latest.listing_count").alias("latest_count"),
            F.col("_earliest.avg_price_m2").alias("earliest_price"),
            unpadded_month_label("_earliest.month_date").alias("earliest_month"),
        )
        .withColumn("price_growth", F.col("latest_price") - F.col("earliest_price"))
        .withColumn("growth_pct", growth_pct)
        .withColumn("is_hotspot", F.col("growth_pct") > threshold_pct)
        .select(*HOTSPOT_COLUMNS)
        .orderBy(F.desc("growth_pct"))
    )


def top_hotspots(hotspots: DataFrame, k: int = 10) -> DataFrame:
    """The k districts with the highest growth per city (null growth ranks last)."""
    w = Window.partitionBy("city_norm").orderBy(
        F.desc_nulls_last("growth_pct"), F.asc("quan_huyen_clean")
    )
    return (
        hotspots.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= k)
        .drop("_rank")
        .orderBy("city_norm", F.desc_nulls_last("growth_pct"))
    )


def _trend(a: str, b: str) -> F.Column:
    return (
        F.when(F.col(a) > F.col(b), F.lit("up"))
        .when(F.col(a) < F.col(b), F.lit("down"))
        .otherwise(F.lit("flat"))
    )


def market_cycle(clean: DataFrame, require_full_frame: bool = False) -> DataFrame:
    """Market phase per city and month from 3-, 6- and 12-month moving averages.

    Cities with fewer than 12 recorded months give no rows. With
    require_full_frame, only months whose 12-month frame holds 12 months stay.
    """
    return cycle_from_monthly(city_monthly(clean), require_full_frame)


def cycle_from_monthly(monthly: DataFrame, require_full_frame: bool = False) -> DataFrame:
    """Market cycle from a city-month series (avg_price_m2, year_month per month_date)."""
    city = Window.partitionBy("city_norm")
    order = city.orderBy("month_date")

    def ma(n):
        return F.avg("avg_price_m2").over(order.rowsBetween(-(n - 1), 0))

    phase = (
        F.when((F.col("short_trend") == "up") & (F.col("long_trend") == "up"), "Strong Growth")
        .when((F.col("short_trend") == "up") & (F.col("long_trend") == "down"), "Recovery")
        .when((F.col("short_trend") == "down") & (F.col("long_trend") == "up"), "Slowing/Peak")
        .when((F.col("short_trend") == "down") & (F.col("long_trend") == "down"), "Decline")
        .otherwise("Stable")
    )
    cyc = (
        monthly.withColumn("_months", F.count(F.lit(1)).over(city))
        .filter(F.col("_months") >= CYCLE_MIN_MONTHS)
        .withColumns(
            {
                "ma3": ma(3),
                "ma6": ma(6),
                "ma12": ma(12),
                "_frame12": F.count(F.lit(1)).over(order.rowsBetween(-11, 0)),
            }
        )
        .withColumn("short_trend", _trend("ma3", "ma6"))
        .withColumn("long_trend", _trend("ma6", "ma12"))
        .withColumn("market_phase", phase)
    )
    if require_full_frame:
        cyc = cyc.filter(F.col("_frame12") == 12)
    return cyc.orderBy("city_norm", "month_date").select(
        "city_norm",
        "year_month",
        "avg_price_m2",
        "ma3",
        "ma6",
        "ma12",
        "short_trend",
        "long_trend",
        "market_phase",
    )


def _indicator_pairs(clean: DataFrame, indicators: DataFrame) -> DataFrame:
    """City months joined with the indicator rows of the same month (unordered).

    Both sides are monthly aggregates; the planner (and AQE at run time)
    chooses a broadcast when the measured size allows it.
    """
    ind = indicator_months(indicators).drop("year_month").withColumnRenamed("month", "month_date")
    return city_monthly(clean).join(ind, "month_date", "inner")


def price_with_indicators(clean: DataFrame, indicators: DataFrame) -> DataFrame:
    """Monthly mean price per city next to the indicators of the same month."""
    return (
        _indicator_pairs(clean, indicators)
        .orderBy("city_norm", "month_date")
        .select("city_norm", "year_month", "avg_price_m2", *INDICATOR_FACTORS)
    )


def indicator_correlation(clean: DataFrame, indicators: DataFrame) -> DataFrame:
    """Pearson correlation per city of the monthly price with each indicator.

    The five factors are stacked into long form and handled by one grouped
    aggregation. Undefined correlations (fewer than 2 pairs, a constant side)
    are 0.0; a city with fewer than 2 month pairs gives no rows.
    """
    pairs = _indicator_pairs(clean, indicators)
    stack = "stack({n}, {args}) as (factor, value)".format(
        n=len(INDICATOR_FACTORS),
        args=", ".join(f"'{f}', `{f}`" for f in INDICATOR_FACTORS),
    )
    long = pairs.select("city_norm", "avg_price_m2", F.expr(stack))
    x = F.when(F.col("value").isNotNull(), F.col("avg_price_m2"))
    y = F.col("value")
    stats = long.groupBy("city_norm", "factor").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count(y).alias("_n"),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
        (F.max(x) == F.min(x)).alias("_xconst"),
        (F.max(y) == F.min(y)).alias("_yconst"),
    )
    corr = F.when(
        (F.col("_n") >= 2) & ~F.col("_xconst") & ~F.col("_yconst"),
        F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")),
    )
    return (
        stats.filter(F.col("_pairs") >= 2)
        .select("city_norm", "factor", F.coalesce(corr, F.lit(0.0)).alias("correlation"))
        .orderBy("city_norm", "factor")
    )


def summary_panel(clean: DataFrame) -> DataFrame:
    """Sum and number of prices per city, cleaned district and month, undated ones under no month.

    A few thousand rows, from which the whole market summary follows.
    """
    month = F.trunc("ngay_dang_parsed", "month").alias("month_date")
    return clean.groupBy("city_norm", "quan_huyen_clean", month).agg(
        F.sum("gia_m2_trieu").alias("total"), F.count(F.lit(1)).alias("listing_count")
    )


def summary_from_panel(panel: DataFrame) -> DataFrame:
    """The market summary from a kept panel of sums."""
    dated_panel = panel.filter("month_date is not null")
    mean = (F.sum("total") / F.sum("listing_count")).alias("avg_price_m2")
    monthly = dated_panel.groupBy("city_norm", "month_date").agg(mean)
    monthly = monthly.withColumn("year_month", unpadded_month_label("month_date"))
    by_district = dated_panel.withColumn("avg_price_m2", F.col("total") / F.col("listing_count"))
    records = panel.groupBy("city_norm").agg(F.sum("listing_count").alias("_records"))
    return _summary(records, hotspots_from_panel(by_district), cycle_from_monthly(monthly))


def market_summary(clean: DataFrame, hotspots: DataFrame, cycle: DataFrame) -> DataFrame:
    """Per city: hotspot count, mean district growth, latest phase, records analysed."""
    return _summary(clean.groupBy("city_norm").agg(F.count(F.lit(1)).alias("_records")), hotspots, cycle)


def _summary(counts: DataFrame, hotspots: DataFrame, cycle: DataFrame) -> DataFrame:
    total = F.sum("_records").over(Window.partitionBy())
    hot = hotspots.groupBy("city_norm").agg(
        F.count_if(F.coalesce(F.col("is_hotspot"), F.lit(False))).alias("hotspot_count"),
        F.avg("growth_pct").alias("avg_price_growth"),
    )
    phase = (
        cycle.withColumn("_m", F.try_to_date(F.concat("year_month", F.lit("-1")), "yyyy-M-d"))
        .groupBy("city_norm")
        .agg(F.max_by("market_phase", "_m").alias("market_phase"))
    )
    return (
        counts.withColumn("total_records_analyzed", total.cast("bigint"))
        .join(hot, "city_norm", "left")
        .join(phase, "city_norm", "left")
        .select(
            "city_norm",
            "total_records_analyzed",
            F.coalesce(F.col("hotspot_count"), F.lit(0)).cast("bigint").alias("hotspot_count"),
            "avg_price_growth",
            "market_phase",
        )
        .orderBy("city_norm")
    )


def summary_report(summary: DataFrame, run_time=None, cities=CITY_CODES) -> DataFrame:
    """The one-row nested summary document: totals and one struct per city."""
    ts = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    aggs = [F.max("total_records_analyzed").alias("total_records_analyzed")]
    for code in cities:
        is_city = F.col("city_norm") == code
        aggs.append(
            F.struct(
                F.coalesce(F.max(F.when(is_city, F.col("hotspot_count"))), F.lit(0))
                .cast("bigint")
                .alias("hotspot_count"),
                F.max(F.when(is_city, F.col("avg_price_growth"))).alias("avg_price_growth"),
                F.max(F.when(is_city, F.col("market_phase"))).alias("market_phase"),
            ).alias(code)
        )
    return summary.agg(*aggs).select(
        ts.alias("timestamp"),
        F.coalesce(F.col("total_records_analyzed"), F.lit(0)).cast("bigint").alias("total_records_analyzed"),
        *cities,
    )


def yearly_change(clean: DataFrame) -> DataFrame:
    """Monthly mean per city against the same calendar month a year earlier."""
    monthly = city_monthly(clean).withColumn("_midx", _month_index("month_date"))
    w = Window.partitionBy("city_norm").orderBy("_midx").rangeBetween(-12, -12)
    prev = F.first("avg_price_m2").over(w)
    return (
        monthly.withColumn("prev_year_avg", prev)
        .withColumn("yoy_change", F.col("avg_price_m2") - F.col("prev_year_avg"))
        .withColumn(
            "yoy_pct",
            F.when(F.col("prev_year_avg") != 0, F.col("yoy_change") / F.col("prev_year_avg") * 100),
        )
        .orderBy("city_norm", "month_date")
        .select(
            "city_norm",
            month_label("month_date").alias("month"),
            "avg_price_m2",
            "prev_year_avg",
            "yoy_change",
            "yoy_pct",
        )
    )
