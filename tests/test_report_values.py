"""Fleet and ferry reports against values worked out by hand. All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from kpimart.operators import checks, dimensions, ferry_kpis, fleet_kpis, joins
from kpimart.plans import fleet, quality
from kpimart.sources import tables
from tests.fixtures import ferry_rows, frames


def values(df):
    return [tuple(r) for r in df.collect()]


def near(rows):
    """Rows for comparison up to rounding."""
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in rows]


def test_one_dimension_serves_both_division_roles(model):
    a, u, _, _ = model
    divisions = dimensions.division_dimension([a.select("OWNER_DIVISION"), u.select("REF_USING_DIV")])
    fact = joins.vehicle_fact(a, u, divisions)
    keys = {r._id: (r.owner_division_key, r.using_division_key) for r in fact.collect()}
    assert keys == {1: (4, 4), 2: (4, 4), 3: (3, 3), 4: (1, 4), 5: (4, None), 6: (None, None)}
    named = joins.join_by_role(fact, divisions, "using_division_key", alias="using_division")
    assert {r._id: r.using_division for r in named.collect()} == {1: "ROADS", 2: "ROADS", 3: "PARKS, EAST", 4: "ROADS"}


def test_underutilized_share_by_using_division(model):
    assert values(fleet_kpis.underutilization_by_division(model[2])) == near([("ROADS", 3, 2 / 3, 2, 1 / 3), ("PARKS, EAST", 1, 0.0, 0, 0.0)])


def test_blended_target_is_the_mean_over_types_present(model):
    rows = values(fleet_kpis.blended_target_gap(model[2], model[3]).orderBy("owner_division"))
    assert rows == near([("DEPOT", None, 95.0, None), ("PARKS, EAST", 0.0, 95.0, -0.95), ("ROADS", 2.2 / 3, 90.0, 2.2 / 3 - 0.9)])


@pytest.mark.parametrize("filters, expected", [
    ({}, (0.64, 5, 6)),
    ({"divisions": ["ROADS"]}, (2.2 / 3, 3, 3)),
    ({"divisions": ["ROADS"], "role": "using"}, (0.725, 2, 3)),
    ({"classes": ["Light"]}, (1.45 / 3, 3, 4)),
    ({"divisions": ["ROADS"], "classes": ["Heavy"]}, (0.75, 1, 1)),
    ({"divisions": ["NOWHERE"]}, (None, 0, 0)),
])
def test_availability_slices(model, filters, expected):
    assert values(fleet_kpis.sliced_availability(model[2], model[3], **filters)) == near([expected])


def test_status_follows_the_sign_of_the_gap(spark):
    gaps = spark.createDataFrame([("a", -0.01), ("b", 0.0), ("c", None)], "asset_class string, gap_to_target double")
    assert [r.status for r in fleet_kpis.target_status(gaps).collect()] == ["Below target", "At or above target", None]


def test_tickets_get_calendar_attributes(spark):
    rows = ferry_rows(spark, (dt.datetime(2020, 7, 6, 9, 29, 59), 1, 1, "A"), (None, 1, 1, "A"), (dt.datetime(2040, 1, 1), 1, 1, "A"))
    joined = ferry_kpis.calendar_join(rows, dimensions.date_spine(spark), dimensions.time_spine(spark)).orderBy("_id")
    assert [r[5:] for r in values(joined)] == [
        (dt.date(2020, 7, 6), 38, 2020, 7, 3, "July", "09:15:00"), (None,) * 7, (dt.date(2040, 1, 1), 1, None, None, None, None, "00:00:00")]


def test_ferry_totals_by_calendar(few_years):
    assert values(ferry_kpis.period_totals(few_years)) == [(2019, 300), (2020, 60)]
    assert values(ferry_kpis.period_totals(few_years, [2018, 2016])) == [(2018, None), (2016, 100)]
    assert values(ferry_kpis.seasonality(few_years)) == [(1, "Winter", 190, 162, 2), (7, "Summer", 510, 171, 4), (None, "Fall", 7, 8, 1)]
    assert values(ferry_kpis.month_all_years(few_years)) == [(1, "January", 190), (7, "July", 510)]
    assert values(ferry_kpis.month_all_years(few_years, seasons=["Summer"])) == [(7, "July", 510)]
    assert values(ferry_kpis.calendar_yoy(few_years)) == near([(2016, 100, None, None), (2017, 150, 100, 0.5), (2019, 300, None, None), (2020, 60, 300, -0.8)])


def test_heatmap_in_both_forms(few_years):
    cells = [("Friday", 9, 150), ("Monday", 9, 110), ("Saturday", 9, 300), ("Tuesday", 9, 40), ("Wednesday", 9, 100), (None, None, 7)]
    assert [r[:3] for r in values(ferry_kpis.demand_heatmap(few_years))] == cells
    matrix = {r.day_of_week: r.asDict() for r in ferry_kpis.heatmap_matrix(few_years).collect()}
    assert {day: row["9"] for day, row in matrix.items()} == {day: sales for day, _, sales in cells[:-1]}
    assert all(row[str(h)] is None for row in matrix.values() for h in range(24) if h != 9)


@pytest.mark.parametrize("filters, expected", [
    ({}, (707, 341, 7)),
    ({"years": [2019, 2016]}, (400, 100, 2)),
    ({"dayparts": ["Morning"]}, (700, 333, 6)),
    ({"years": [2017, 2020], "seasons": ["Summer"]}, (60, 70, 1)),
])
def test_ferry_slices(few_years, filters, expected):
    assert values(ferry_kpis.sliced_sales(few_years, **filters)) == [expected]


def test_fan_out_and_lost_rows_fail_their_checks(model):
    a, u, fact, _ = model
    assert values(checks.unique_key_check(fact, a)) == [(6, 6, 0, 6, True)]
    assert values(checks.unique_key_check(fact.union(fact.where("_id = 1")), a)) == [(7, 6, 0, 6, False)]
    unmatched = joins.unmatched_rows(joins.stage_utilization(u), joins.stage_availability(a), joins.UNIT_KEY)
    assert values(checks.join_reconciliation(fact, unmatched, u)) == [(4, 1, 5, True)]
    assert values(checks.join_reconciliation(fact.where("_id != 1"), unmatched, u)) == [(3, 1, 5, False)]


def test_trend_years_must_match_the_complete_years(spark, few_years):
    trend = lambda *years: spark.createDataFrame([(y,) for y in years], "year int")
    found = checks.period_coverage(few_years, trend(2016, 2017, 2019, 2020), (2016, 2025)).first()
    assert (found.out_of_range_n, found.missing_n, found.extra_n, found.passed) == (0, 0, 0, True)
    found = checks.period_coverage(few_years, trend(2015, 2016, 2017, 2018), (2016, 2025)).first()
    assert (found.out_of_range_n, found.missing_n, found.extra_n, found.passed) == (1, 2, 1, False)


@pytest.fixture
def folder(spark, few_years, scratch):
    a, u = frames(spark)
    for name, df in (("vehicle_availability", a), ("vehicle_utilization", u), ("ferry_tickets", few_years)):
        df.write.parquet(tables.table_path(scratch, name))
    return scratch


def test_profile_report_figures(spark, folder):
    assert values(fleet.raw_underutilization_rate(spark, folder)) == near([(3, 5, 0.6)])
    report = quality.profile_report(spark, folder).first().asDict()
    summaries = report.pop("summaries")
    assert {name: len(rows) for name, rows in summaries.items()} == {"vehicle_availability": 8, "vehicle_utilization": 5, "ferry_tickets": 5}
    assert report == {
        "row_counts": {"vehicle_availability": 6, "vehicle_utilization": 5, "ferry_tickets": 7},
        "availability_null_count": 1, "availability_non_null": 5, "availability_null_pct": 0.1667, "availability_min": 0.0, "availability_max": 1.0,
        "ferry_sales_median": 60.0, "ferry_sales_max": 300, "ferry_redemption_median": 10.0, "ferry_redemption_max": 160,
        "underutilized_count": 3, "underutilized_total": 5, "underutilized_rate": 0.6,
        "distinct_owner_division": 4, "distinct_category_class": 3, "distinct_status_desc": 1, "year_min": 2015, "year_max": 2026,
        "ferry_timestamp_min": dt.datetime(2015, 7, 6, 9, 20), "ferry_timestamp_max": dt.datetime(2026, 1, 6, 9, 20)}
