"""Forecasts, outstanding tickets and source conflicts. All rows are made up for the tests."""

import datetime as dt
import math
import os

import pytest

from kpimart.operators import checks, ferry_kpis, forecast
from kpimart.plans import ferry
from kpimart.sources import tables
from tests.fixtures import ferry_rows

DAYS = "terminal string, service_date date, sales bigint"


def plain_average_error(days, year):
    """Absolute error of predicting a terminal's mean sales of the same month, or the nearest mean there is."""
    earlier = [d for d in days if d[1].year < year]

    def mean(keep):
        kept = [s for t, d, s in earlier if keep(t, d)]
        return sum(kept) / len(kept) if kept else None

    means = {}
    for t, d, _ in days:
        if d.year == year and (t, d.month) not in means:
            options = (mean(lambda x, y: (x, y.month) == (t, d.month)), mean(lambda x, y: x == t), mean(lambda x, y: True))
            means[t, d.month] = next(m for m in options if m is not None)
    return sum(abs(s - means[t, d.month]) for t, d, s in days if d.year == year)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_a_plain_average(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    days = [tuple(r) for r in ferry_kpis.service_days(tables.ferry(spark, folder)).collect()]
    rows = ferry.ferry_demand_forecast(spark, folder).collect()
    assert sorted(tuple(r)[:3] for r in rows) == sorted(d for d in days if d[1].year == 2025)
    assert all(math.isfinite(r.predicted_sales) and r.predicted_sales >= 0 for r in rows)
    assert sum(abs(r.actual_sales - r.predicted_sales) for r in rows) < 0.97 * plain_average_error(days, 2025)


def test_forecast_sees_no_sales_of_its_own_year_or_later(spark):
    known = [("A", dt.date(2024, 7, d), 10 * d) for d in range(1, 20)] + [("idle", dt.date(2024, 7, 1), 0)]
    asked = [("A", dt.date(2025, 7, 4)), ("new", dt.date(2025, 1, 4)), ("idle", dt.date(2025, 7, 4))]

    def predicted(sales, earlier=known):
        later = [(t, d, sales) for t, d in asked] + [("A", dt.date(2026, 7, 4), sales)]
        rows = forecast.forecast_days(spark.createDataFrame(earlier + later, DAYS), 2025).collect()
        return {r.terminal: r.predicted_sales for r in rows}

    few, many = predicted(1), predicted(10**6)
    assert few == many and set(few) == {"A", "new", "idle"}
    assert few["A"] > few["idle"] >= 0 and few["new"] > 0
    assert predicted(5, earlier=[]) == {"A": 0, "new": 0, "idle": 0}


def test_forecast_repeats_a_steady_terminal(spark):
    days = [("A", dt.date(y, 7, d), 40) for y in (2023, 2024, 2025) for d in range(1, 29)]
    rows = forecast.forecast_days(spark.createDataFrame(days, DAYS), 2025).collect()
    assert len(rows) == 28 and all(r.predicted_sales == pytest.approx(40) for r in rows)


def test_outstanding_tickets_through_a_day(spark):
    at = lambda h, m, s=0: dt.datetime(2024, 7, 6, h, m, s)
    rows = ferry_rows(spark, (at(9, 0), 10, 2, "A"), (at(9, 14, 59), 5, None, "B"), (at(10, 0), None, 20, "A"), (at(11, 0), 20, 2, "B"),
                      (at(12, 0), 2, 0, "A"), (None, 99, 0, "A"), (dt.datetime(2024, 7, 7, 0, 0), None, None, "A"))
    found = {r.service_date.day: tuple(r)[1:] for r in ferry_kpis.outstanding_tickets(rows.union(rows)).collect()}
    # 13 after 9:00, -7 after 10:00, 11 after 11:00, 13 again after 12:00.
    assert found == {6: (37, 24, 13, at(9, 0), -7, 13), 7: (0, 0, 0, dt.datetime(2024, 7, 7), 0, 0)}


def test_conflicts_ignore_case_spacing_and_nulls(spark):
    schema = "_id bigint, UNIT_NO string, YEAR int, MAKE string, MODEL string"
    left = spark.createDataFrame([(1, "0012", 2015, " Ford\x0b", "F  150"), (2, "13", None, "Volvo", None), (3, "X1", 2000, "A", "B")], schema)
    right = spark.createDataFrame([(7, "12", 2016, "FORD", "f\t150"), (8, "012", 2015, "Fiat", "F150"), (9, "13", 2015, "volvo", "V"), (10, "X1", 2001, "C", "D")], schema)
    assert sorted(tuple(r) for r in checks.attribute_conflicts(left, right).collect()) == [
        (12, 1, 7, "YEAR", "2015", "2016"), (12, 1, 8, "MAKE", " Ford\x0b", "Fiat"), (12, 1, 8, "MODEL", "F  150", "F150")]
