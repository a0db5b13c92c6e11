"""Ferry ticket event fact and demand KPIs.

Every delivered row counts, copies included; sums ignore NULL counts and are
NULL when nothing is summed. Yearly trends keep only complete years (written
as a timestamp range so Parquet row groups outside it are skipped); totals,
seasonality and the heatmap use all data. Every aggregate has a partial step
before its shuffle, so a terminal holding a large share of the rows is
combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpimart import config
from kpimart.functions import columns as C
from kpimart.operators.ordering import exact_median

TS = "ts"
SALES = "sales_count"
REDEMPTIONS = "redemption_count"


def event_fact(ferry: DataFrame, *, ts: str = TS) -> DataFrame:
    """Every ticket row unchanged, plus slot, season, daypart, weekday, weekend flag
    and the signed sales-minus-redemptions gap. A narrow projection: no shuffle.
    """
    return ferry.withColumns({
        "ts_15": C.time_slot(ts),
        "season": C.season(ts),
        "daypart": C.daypart(ts),
        "day_of_week": C.day_name(ts),
        "is_weekend": C.is_weekend(ts),
        "sales_redemption_gap": C.signed_gap(SALES, REDEMPTIONS),
    })


def calendar_join(ferry: DataFrame, dates: DataFrame, times: DataFrame, *, ts: str = TS) -> DataFrame:
    """Attach date and slot keys and their calendar attributes from the spines.

    No row is dropped; a NULL time gives NULL keys and attributes.
    """
    keyed = ferry.select(
        "_id", ts, "terminal", SALES, REDEMPTIONS,
        F.to_date(F.col(ts)).alias("date_key"),
        C.slot_of_day(ts).alias("time_key"),
    )
    d = dates.select("date_key", "year", "month", "quarter", "month_name")
    t = times.select(F.col("time_key").alias("_slot_key"), "time_of_day")
    out = keyed.join(d, "date_key", "left")
    out = out.join(t, out["time_key"] == t["_slot_key"], "left")
    return out.select(
        "_id", ts, "terminal", SALES, REDEMPTIONS, "date_key", "time_key",
        "year", "month", "quarter", "month_name", "time_of_day",
    )


def _sums(rows_name: str = "slots_n", *, summed: bool = False) -> list:
    return [
        F.sum(SALES).alias("sales"),
        F.sum(REDEMPTIONS).alias("redemptions"),
        (F.sum("slots_n") if summed else F.count(F.lit(1))).alias(rows_name),
    ]


def calendar_totals(ferry: DataFrame, *, ts: str = TS) -> DataFrame:
    """Tickets summed per year, month, weekday and hour, each with its first time.

    These are at most 2,016 rows a year, however many tickets there are. Growth
    over the years, seasonality, heatmap and gaps depend on no other part of a
    time, so they can share these totals (`summed=True` where rows are counted
    or gaps averaged) instead of each reading the tickets.
    """
    gap = C.signed_gap(SALES, REDEMPTIONS)
    return (
        ferry.groupBy(F.year(ts).alias("_year"), F.month(ts).alias("_month"), F.weekday(ts).alias("_weekday"), F.hour(ts).alias("_hour"))
        .agg(F.min(ts).alias(ts), F.sum(SALES).alias(SALES), F.sum(REDEMPTIONS).alias(REDEMPTIONS),
             F.count(F.lit(1)).alias("slots_n"), F.sum(gap).alias("gap"), F.count(gap).alias("gaps_n"))
        .drop("_year", "_month", "_weekday", "_hour")
    )


def lifetime_totals(ferry: DataFrame) -> DataFrame:
    """One row: sales and redemptions over every row."""
    return ferry.agg(
        F.sum(SALES).alias("ferry_lifetime_sales"),
        F.sum(REDEMPTIONS).alias("ferry_lifetime_redemptions"),
    )


def period_totals(
    ferry: DataFrame, years: Sequence[int] = config.PERIOD_YEARS, *, ts: str = TS
) -> DataFrame:
    """One row per requested year: sales in that calendar year, NULL when absent.

    A single pass with one conditional sum per year, then unpivoted.
    """
    years = list(years)
    row = ferry.where(C.year_range(ts, min(years), max(years))).agg(*[
        F.sum(F.when(F.year(ts) == y, F.col(SALES))).alias(f"y{y}") for y in years
    ])
    stacked = ", ".join(f"{y}, y{y}" for y in years)
    return row.selectExpr(f"stack({len(years)}, {stacked}) as (year, sales)").select(
        F.col("year").cast("int"), F.col("sales").cast("bigint")
    )


def seasonality(ferry: DataFrame, *, ts: str = TS, summed: bool = False) -> DataFrame:
    """Per (month, season), all years pooled: sums and row count."""
    return (
        ferry.groupBy(F.month(ts).alias("month"), C.season(ts).alias("season"))
        .agg(*_sums(summed=summed))
        .orderBy(F.asc_nulls_last("month"), "season")
    )


def demand_heatmap(ferry: DataFrame, *, ts: str = TS, summed: bool = False) -> DataFrame:
    """Per observed (weekday, hour) cell, long form; ordered by hour then day name."""
    return (
        ferry.groupBy(C.day_name(ts).alias("day_of_week"), F.hour(ts).alias("hour_of_day"))
        .agg(*_sums(summed=summed))
        .orderBy(F.asc_nulls_last("hour_of_day"), F.asc_nulls_last("day_of_week"))
    )


def _complete(ferry: DataFrame, years: tuple[int, int], ts: str) -> DataFrame:
    return ferry.where(C.year_range(ts, years[0], years[1]))


def gap_by_period(
    ferry: DataFrame, years: tuple[int, int] = config.COMPLETE_YEARS, *, ts: str = TS, summed: bool = False
) -> DataFrame:
    """Per complete year: sums, total signed gap and mean gap per observed row."""
    gap = F.col("gap") if summed else C.signed_gap(SALES, REDEMPTIONS)
    mean = F.try_divide(F.sum(gap).cast("double"), F.sum("gaps_n").cast("double")) if summed else F.avg(gap)
    return (
        _complete(ferry, years, ts)
        .groupBy(F.year(ts).alias("year"))
        .agg(F.sum(SALES).alias("sales"), F.sum(REDEMPTIONS).alias("redemptions"),
             F.sum(gap).alias("total_gap"), mean.alias("avg_gap_per_slot"))
        .orderBy("year")
    )


def yearly_sales(ferry: DataFrame, years: tuple[int, int], ts: str) -> DataFrame:
    return (
        _complete(ferry, years, ts)
        .groupBy(F.year(ts).alias("year"))
        .agg(F.sum(SALES).alias("sales"), F.sum(REDEMPTIONS).alias("redemptions"))
    )


def year_over_year(
    ferry: DataFrame, years: tuple[int, int] = config.COMPLETE_YEARS, *, ts: str = TS
) -> DataFrame:
    """Per complete year: sums, change and growth against the previous reported year.

    The window runs over the aggregated rows, at most one per configured year.
    """
    order = Window.orderBy("year")
    prev = F.lag("sales").over(order)
    return (
        yearly_sales(ferry, years, ts)
        .withColumn("_prev", prev)
        .select(
            "year", "sales", "redemptions",
            (F.col("sales") - F.col("_prev")).alias("sales_delta"),
            F.try_divide((F.col("sales") - F.col("_prev")).cast("double"),
                         F.col("_prev").cast("double")).alias("sales_yoy_growth"),
        )
        .orderBy("year")
    )


def calendar_yoy(
    ferry: DataFrame, years: tuple[int, int] = config.COMPLETE_YEARS, *, ts: str = TS
) -> DataFrame:
    """Per complete year: growth against the previous calendar year (NULL across a gap)."""
    order = Window.orderBy("year").rangeBetween(-1, -1)
    yearly = yearly_sales(ferry, years, ts).select("year", "sales")
    return (
        yearly.withColumn("prev_sales", F.sum("sales").over(order))
        .select(
            "year", "sales", "prev_sales",
            F.try_divide((F.col("sales") - F.col("prev_sales")).cast("double"),
                         F.col("prev_sales").cast("double")).alias("sales_yoy_growth"),
        )
        .orderBy("year")
    )


def distribution_stats(ferry: DataFrame) -> DataFrame:
    """One row: largest and exact median sales per row."""
    return exact_median(ferry, SALES, alias="ferry_sales_median", max_alias="ferry_sales_max").select(
        "ferry_sales_max", "ferry_sales_median")


def approx_median(ferry: DataFrame, accuracy: int = config.QUANTILE_ACCURACY) -> DataFrame:
    """One row: exact maximum and an approximate median that is an actual value.

    Rank error is at most n / accuracy; the sketch merges partial results, so
    it scales to any number of rows.
    """
    return ferry.agg(
        F.max(SALES).alias("ferry_sales_max"),
        F.percentile_approx(SALES, 0.5, accuracy).alias("approx_median"),
    )


def quantiles_by_terminal(
    ferry: DataFrame, probs: Sequence[float] = (0.1, 0.5, 0.9, 0.99),
    accuracy: int = config.QUANTILE_ACCURACY,
) -> DataFrame:
    """Per terminal with a sales value: n and approximate quantiles (actual values)."""
    probs = list(probs)
    names = [f"p{round(p * 100)}" for p in probs]
    q = F.percentile_approx(SALES, probs, accuracy)
    agg = ferry.where(F.col(SALES).isNotNull()).groupBy("terminal").agg(
        F.count(SALES).alias("n"), q.alias("_q"))
    return agg.select("terminal", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def totals_by_terminal(ferry: DataFrame) -> DataFrame:
    """Per terminal: sums, rows and share of all sales.

    The share's denominator is a one-row total, so terminals are never gathered in one task.
    """
    per = ferry.groupBy("terminal").agg(*_sums())
    total = ferry.agg(F.sum(SALES)).scalar()
    return per.withColumn(
        "sales_share", F.try_divide(F.col("sales").cast("double"), total.cast("double"))
    ).orderBy(F.desc_nulls_last("sales"), "terminal")


def ferry_slice(
    ferry: DataFrame, *, years: Sequence[int] = (), seasons: Sequence[str] = (),
    dayparts: Sequence[str] = (), ts: str = TS,
) -> DataFrame:
    """Rows kept by report filters on year, season and daypart (empty list: no filter)."""
    kept = ferry
    if years:
        ys = sorted(set(years))
        kept = kept.where(C.year_range(ts, ys[0], ys[-1]) & F.year(ts).isin(ys))
    if seasons:
        kept = kept.where(C.season(ts).isin(list(seasons)))
    if dayparts:
        kept = kept.where(C.daypart(ts).isin(list(dayparts)))
    return kept


def sliced_sales(ferry: DataFrame, **filters) -> DataFrame:
    """One row: sums and row count under year, season and daypart filters."""
    return ferry_slice(ferry, **filters).agg(*_sums())


def month_all_years(
    ferry: DataFrame, *, seasons: Sequence[str] = (), dayparts: Sequence[str] = (), ts: str = TS
) -> DataFrame:
    """Monthly sales over every year, honouring season and daypart filters only."""
    kept = ferry_slice(ferry.where(F.col(ts).isNotNull()), seasons=seasons, dayparts=dayparts, ts=ts)
    return (
        kept.groupBy(F.month(ts).alias("month"))
        .agg(F.sum(SALES).alias("sales"))
        .select("month", C.month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
                "sales")
        .orderBy("month")
    )


def heatmap_matrix(ferry: DataFrame, *, ts: str = TS) -> DataFrame:
    """Sales with weekdays as rows and the 24 hours as columns "0" .. "23"."""
    hours = list(range(24))
    return (
        ferry.where(F.col(ts).isNotNull())
        .withColumn("_hour", F.hour(ts))
        .groupBy(C.day_name(ts).alias("day_of_week"))
        .pivot("_hour", hours)
        .agg(F.sum(SALES))
    )


def peak_days(daily: DataFrame, *, days: int = 10) -> DataFrame:
    """The `days` busiest service days of each season, pooled over years, beside its average day.

    daily: sales per terminal and service_date. Tied days share a rank and all stay.
    """
    per_day = daily.groupBy("service_date").agg(F.sum("sales").cast("long").alias("sales")).where("sales is not null")
    # A season has at most some ninety days a year, whatever the number of tickets.
    season = Window.partitionBy("season")
    return per_day.select(C.season("service_date").alias("season"), "service_date", "sales").select(
        "season", "service_date", F.rank().over(season.orderBy(F.desc("sales"))).cast("long").alias("day_rank"), "sales",
        F.avg("sales").over(season).alias("avg_daily_sales"), F.count(F.lit(1)).over(season).alias("service_days_n"),
    ).where(F.col("day_rank") <= days)


def peak_windows(ferry: DataFrame, *, top: int = 10, parts: int = 64) -> DataFrame:
    """The windows of each terminal that fewer than `top` windows outsell; ties share a rank and all stay.

    Copies of a row count once. Each terminal's windows are ranked in `parts`
    parts first: a window that `top` others of its part outsell is out, so few
    are left to rank together, however many a terminal has.
    """
    windows = (
        ferry.dropDuplicates(["_id"]).where(F.col(TS).isNotNull())
        .groupBy("terminal", C.time_slot(TS).alias("window_start"))
        .agg(F.sum("sales_count").alias("sales"), F.sum("redemption_count").alias("redemptions"))
        .where(F.col("sales").isNotNull())
    )
    best = F.desc("sales")
    in_part = Window.partitionBy("terminal", F.pmod(F.xxhash64("window_start"), F.lit(parts))).orderBy(best)
    left = windows.withColumn("_rank", F.rank().over(in_part)).where(F.col("_rank") <= top)
    ranked = left.withColumn("window_rank", F.rank().over(Window.partitionBy("terminal").orderBy(best)).cast("bigint"))
    return ranked.where(F.col("window_rank") <= top).select("terminal", "window_start", "window_rank", "sales", "redemptions")


def service_days(ferry: DataFrame) -> DataFrame:
    """Sales per terminal and date, for dates with any count of sales. Copies of a row count once."""
    return (
        ferry.where(F.col(TS).isNotNull()).dropDuplicates(["_id"])
        .groupBy("terminal", F.to_date(TS).alias("service_date"))
        .agg(F.sum(SALES).alias("sales"))
        .where(F.col("sales").isNotNull())
    )


def outstanding_tickets(ferry: DataFrame) -> DataFrame:
    """Per date, how many tickets were sold but not yet redeemed as the day went on.

    The count after each quarter-hour is the day's sales minus its redemptions
    so far: signed, over all terminals. Copies of a row count once, rows without
    a time are left out, and NULL counts add nothing.
    """
    windows = (
        ferry.where(F.col(TS).isNotNull()).dropDuplicates(["_id"])
        .groupBy(C.time_slot(TS).alias("window_start"))
        .agg(F.coalesce(F.sum(SALES), F.lit(0)).alias("sales"), F.coalesce(F.sum(REDEMPTIONS), F.lit(0)).alias("redemptions"))
        .withColumn("service_date", F.to_date("window_start"))
    )
    # A date has at most 96 quarter-hours, whatever the number of tickets.
    so_far = Window.partitionBy("service_date").orderBy("window_start")
    outstanding = F.sum(F.col("sales") - F.col("redemptions")).over(so_far)
    earliest_peak = F.min(F.struct(-F.col("outstanding"), F.col("window_start")))
    return windows.withColumn("outstanding", outstanding).groupBy("service_date").agg(
        F.sum("sales").alias("sales"), F.sum("redemptions").alias("redemptions"),
        F.max("outstanding").alias("peak_outstanding"), earliest_peak["window_start"].alias("peak_window"),
        F.min("outstanding").alias("lowest_outstanding"), F.max_by("outstanding", "window_start").alias("closing_outstanding"))
