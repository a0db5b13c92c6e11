"""KPIs that share totals give the figures of the single rows, and read those rows once between them.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from kpimart import config
from kpimart.operators import  ferry_kpis, scorecard
from tests.fixtures import FERRY

TICKETS = [
    (1, dt.datetime(2016, 1, 4, 9, 20), 5, 9, "A"),
    (1, dt.datetime(2016, 1, 4, 9, 20), 5, 9, "A"),        # delivered twice
    (2, dt.datetime(2016, 1, 11, 9, 59, 59), None, 4, "A"),  # same weekday and hour, no redemptions
    (3, dt.datetime(2016, 12, 31, 23, 59), 3, None, "B"),
    (4, dt.datetime(2018, 7, 1, 0, 0), None, None, "B"),   # a year without any count
    (5, dt.datetime(2019, 7, 1, 0, 0), 7, 2, "B"),
    (6, dt.datetime(2026, 7, 1, 12, 0), 1, 50, "A"),       # an incomplete year
    (7, None, 2, 8, "A"),
    (8, None, None, None, "C"),
]


@pytest.mark.parametrize("rows", [TICKETS, []])
def test_calendar_totals_give_the_figures_of_the_tickets(spark, rows):
    tickets = spark.createDataFrame(rows, FERRY)
    totals = ferry_kpis.calendar_totals(tickets)
    for kpi in (ferry_kpis.seasonality, ferry_kpis.demand_heatmap, ferry_kpis.gap_by_period):
        alone, shared = kpi(tickets), kpi(totals, summed=True)
        assert shared.dtypes == alone.dtypes and shared.collect() == alone.collect()
    assert ferry_kpis.year_over_year(totals).collect() == ferry_kpis.year_over_year(tickets).collect()


def test_ferry_figures_of_the_scorecard_come_from_one_histogram(spark, scratch):
    spark.createDataFrame(TICKETS, FERRY).write.parquet(f"{scratch}/tickets")
    figures = scorecard.ferry_scalars(spark.read.parquet(f"{scratch}/tickets"))
    assert not any(f"{scratch}/tickets" in f for f in figures.inputFiles())
    assert figures.first().asDict() == {
        "ferry_lifetime_sales": 9 + 9 + 4 + 2 + 50 + 8, "ferry_lifetime_redemptions": 5 + 5 + 3 + 7 + 1 + 2, "ferry_sales_2019": 2, "ferry_sales_2020": None,
        "ferry_sales_median": 8.5, "ferry_sales_max": 50, "ferry_complete_years": [2016, 2025]}


def test_ferry_figures_without_tickets_are_null(spark):
    figures = scorecard.ferry_scalars(spark.createDataFrame([], FERRY)).first().asDict()
    assert figures.pop("ferry_complete_years") == [2016, 2025] and set(figures.values()) == {None}
