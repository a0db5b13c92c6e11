"""Ferry demand reports over a folder holding the raw `ferry_tickets` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kpimart import config
from kpimart.operators import dimensions, ferry_kpis, forecast
from kpimart.sources import tables
from kpimart.sources.workspace import stored


def _ferry(spark: SparkSession, folder: str) -> DataFrame:
    return tables.ferry(spark, folder)


def ferry_event_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket row with slot, season, daypart, weekday, weekend flag and gap."""
    return ferry_kpis.event_fact(_ferry(spark, folder))


def ferry_calendar_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket row with date and slot keys and calendar attributes."""
    return ferry_kpis.calendar_join(
        _ferry(spark, folder), dimensions.date_spine(spark), dimensions.time_spine(spark)
    )


def ferry_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime sales and redemptions."""
    return ferry_kpis.lifetime_totals(_ferry(spark, folder))


def ferry_period_totals(
    spark: SparkSession, folder: str, years: Sequence[int] = config.PERIOD_YEARS
) -> DataFrame:
    """Sales for chosen calendar years."""
    return ferry_kpis.period_totals(_ferry(spark, folder), years)


def ferry_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and seasonal profile over all years."""
    return ferry_kpis.seasonality(_ferry(spark, folder))


def ferry_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per weekday and hour, long form."""
    return ferry_kpis.demand_heatmap(_ferry(spark, folder))


def sales_redemption_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per complete year: sums and signed gaps."""
    return ferry_kpis.gap_by_period(_ferry(spark, folder))


def ferry_sales_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum and exact median sales per row."""
    return ferry_kpis.distribution_stats(_ferry(spark, folder))


def ferry_sales_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum and approximate median sales per row, for very large histories."""
    return ferry_kpis.approx_median(_ferry(spark, folder))


def ferry_sales_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal: approximate 10th, 50th, 90th and 99th percentiles of sales."""
    return ferry_kpis.quantiles_by_terminal(_ferry(spark, folder))


def ferry_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Per complete year: change and growth against the previous reported year."""
    return ferry_kpis.year_over_year(_ferry(spark, folder))


def calendar_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Per complete year: growth against the previous calendar year."""
    return ferry_kpis.calendar_yoy(_ferry(spark, folder))


def ferry_totals_by_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal: lifetime sums, rows and share of all sales."""
    return ferry_kpis.totals_by_terminal(_ferry(spark, folder))


def sliced_ferry_sales(
    spark: SparkSession, folder: str, *, years: Sequence[int] = (), seasons: Sequence[str] = (),
    dayparts: Sequence[str] = (),
) -> DataFrame:
    """Sales and redemptions under year, season and daypart slicers."""
    return ferry_kpis.sliced_sales(_ferry(spark, folder), years=years, seasons=seasons, dayparts=dayparts)


def month_all_years(
    spark: SparkSession, folder: str, *, seasons: Sequence[str] = (), dayparts: Sequence[str] = ()
) -> DataFrame:
    """Monthly sales over all years, honouring season and daypart slicers."""
    return ferry_kpis.month_all_years(_ferry(spark, folder), seasons=seasons, dayparts=dayparts)


def heatmap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sales matrix: weekdays by hour of day."""
    return ferry_kpis.heatmap_matrix(_ferry(spark, folder))


def ferry_peak_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest quarter-hours of each terminal."""
    return ferry_kpis.peak_windows(_ferry(spark, folder))


def outstanding_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets sold but not yet redeemed through each day: a steady surplus is advance sales, one that closes is a time lag."""
    return ferry_kpis.outstanding_tickets(_ferry(spark, folder))


def ferry_demand_forecast(spark: SparkSession, folder: str, year: int = config.COMPLETE_YEARS[1]) -> DataFrame:
    """Daily sales forecasts of each terminal for one year, made from the years before and shown beside the actual sales."""
    return forecast.forecast_days(stored(ferry_kpis.service_days(_ferry(spark, folder)), "service-days"), year)
