"""Reports over hand-worked rows. Names, counts and rates are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kpimart.operators import checks, dimensions, ferry_kpis, fleet_kpis, joins, profiling, scorecard
from kpimart.plans import quality, streams
from tests.fixtures import ferry_rows, frames

def test_yearly_growth_with_a_missing_year(few_years):
    reported = {r.year: r for r in ferry_kpis.year_over_year(few_years).collect()}
    assert {y: (r.sales, r.sales_delta) for y, r in reported.items()} == {2016: (100, None), 2017: (150, 50), 2019: (300, 150), 2020: (60, -240)}
    assert reported[2019].sales_yoy_growth == 1.0
    gaps = {r.year: r.total_gap for r in ferry_kpis.gap_by_period(few_years).collect()}
    assert gaps == {2016: 10, 2017: -10, 2019: 290, 2020: -10}


def test_terminal_shares_add_up(spark, few_years):
    rows = {r.terminal: r for r in ferry_kpis.totals_by_terminal(few_years).collect()}
    assert (rows["A"].sales, rows["B"].sales) == (700, 7)
    assert rows["A"].sales_share + rows["B"].sales_share == pytest.approx(1)
    assert "SinglePartition" not in ferry_kpis.totals_by_terminal(few_years)._jdf.queryExecution().executedPlan().toString().split("Subquery")[0]


def test_approximate_quantiles_are_near_the_exact_ones(spark):
    rows = ferry_rows(spark, *[(dt.datetime(2020, 1, 1), s, 0, "A") for s in range(1001)])
    per_terminal = ferry_kpis.quantiles_by_terminal(rows).first()
    assert per_terminal.n == 1001
    assert all(abs(got - want) <= 10 for got, want in zip(per_terminal[2:], (100, 500, 900, 990)))
    assert abs(ferry_kpis.approx_median(rows).first().approx_median - 500) <= 10


def test_peak_days_rank_ties_and_average_all_days(spark):
    days = [(dt.date(2020, 7, d), s) for d, s in ((1, 5), (2, 9), (3, 9), (4, 1), (5, None), (6, 0))]
    daily = spark.createDataFrame([("A", d, s) for d, s in days] + [("B", dt.date(2021, 7, 4), 6)], "terminal string, service_date date, sales bigint")
    rows = {(r.service_date.year, r.service_date.day): r for r in ferry_kpis.peak_days(daily, days=3).collect()}
    assert {k: r.day_rank for k, r in rows.items()} == {(2020, 2): 1, (2020, 3): 1, (2021, 4): 3}
    assert all((r.season, r.avg_daily_sales, r.service_days_n) == ("Summer", 5.0, 6) for r in rows.values())


def test_age_bands_and_specialized_shares(spark):
    fact = joins.vehicle_rows(*frames(spark))
    bands = {r.age_from: (r.age_to, r.availability_rate, r.rated_n, r.fleet_n) for r in fleet_kpis.availability_by_age_band(fact).collect()}
    assert bands == {5: (9, pytest.approx((0.95 + 0.5 + 0.0) / 3), 3, 4), 0: (4, 0.75, 1, 1), -5: (-1, 1.0, 1, 1)}
    gap = fleet_kpis.availability_by_age_band(fact).where("age_from = 0").first().gap_to_fleet
    assert gap == pytest.approx(0.75 - (0.95 + 0.5 + 0.0 + 0.75 + 1.0) / 5)
    shares = {(r.using_division, r.specialized_units): (r.vehicles_n, r.underutilized_n) for r in fleet_kpis.underutilization_by_specialized(fact).collect()}
    assert shares == {("ROADS", "No"): (2, 1), ("ROADS", "Yes"): (1, 1), ("PARKS, EAST", "No"): (1, 0)}


def test_rows_without_a_key_spread_over_partitions(spark):
    left = spark.range(400).select(F.col("id").alias("_id"), F.when(F.col("id") < 40, F.col("id")).alias("k"))
    right = spark.range(60).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for out in (joins.anchored_join(left, right, "k", {"v": "v"}), joins.unmatched_rows(left, right, "k")):
            places = out.where("k is null").groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in places) == 360 and len(places) == 8
        assert joins.anchored_join(left, right, "k", {"v": "v"}).where("v = 2 * k").count() == 40
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_column_summary_of_small_and_empty_tables(spark):
    times = [dt.datetime(2020, 1, 1, 10, 0, 0, n) for n in (1, 2)]
    df = spark.createDataFrame([(0.0005, times[0], 3), (12345678.5, times[1], None)], "d double, t timestamp_ntz, n int")
    rows = {(r.table_name, r.column_name): r for r in profiling.column_summary({"some": df, "none": df.limit(0)}).collect()}
    assert (rows["some", "d"].min, rows["some", "d"].max) == ("0.0005", "12345678.5")
    assert rows["some", "t"].approx_unique == 2 and rows["some", "t"].min == "2020-01-01 10:00:00"
    assert (rows["some", "n"].avg, rows["some", "n"].null_percentage) == (3.0, 50.0)
    assert all((rows["none", c]["count"], rows["none", c]["approx_unique"], rows["none", c]["min"]) == (0, 0, None) for c in "dtn")
    nulls = {r.column_name: (r.null_n, r.null_fraction) for r in profiling.null_profile({"some": df}).collect()}
    assert nulls == {"d": (0, 0.0), "t": (0, 0.0), "n": (1, 0.5)}


def test_calendar_gaps(spark, few_years):
    dates = dimensions.date_spine(spark)
    assert checks.calendar_gaps(dates, few_years).first().passed
    short = dates.where("date_key != date'2016-07-06'")
    assert tuple(checks.calendar_gaps(short, few_years).first()) == (4382, 4383, 1, 1, False)
    assert not checks.calendar_gaps(dates.union(dates.limit(1)), few_years).first().passed


def test_drift_names_changed_and_missing_metrics(spark, few_years):
    targets = dimensions.class_targets(spark)
    card = scorecard.kpi_scorecard(joins.vehicle_rows(*frames(spark)), targets, few_years)
    row = card.first()
    assert (row.ferry_lifetime_sales, row.ferry_sales_max, row.ferry_sales_2019, row.disposal_candidate_n) == (707, 300, 300, 1)
    assert row.overall_availability_rate == pytest.approx(0.64)
    assert scorecard.drift(card, card).where("not passed").count() == 0
    changed = card.withColumn("ferry_sales_max", F.lit(1).cast("bigint"))
    assert [r.metric for r in scorecard.drift(changed, card).where("not passed").collect()] == ["ferry_sales_max"]


def write_sources(spark, folder, few_years):
    availability, utilization = frames(spark)
    availability.write.parquet(f"{folder}/vehicle_availability.parquet")
    utilization.write.parquet(f"{folder}/vehicle_utilization.parquet")
    few_years.write.parquet(f"{folder}/ferry_tickets.parquet")


def test_contract_checks_can_fail_a_run(spark, scratch, few_years):
    write_sources(spark, scratch, few_years)
    assert quality.range_contract_check(spark, scratch, enforce=True).first().passed
    with pytest.raises(checks.ContractError, match="ferry_tickets:ts"):
        quality.schema_contract_check(spark, scratch, enforce=True)
    with pytest.raises(checks.ContractError, match="vehicle_utilization"):
        quality.row_count_gate(spark, scratch, {"vehicle_availability": 6, "vehicle_utilization": 4, "ferry_tickets": 7})


def test_stream_totals_go_on_after_a_stop(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    first = streams.ferry_daily_stream_totals(spark, folder, scratch).collect()
    again = streams.ferry_daily_stream_totals(spark, folder, scratch).collect()
    total = spark.read.parquet(f"{folder}/ferry_tickets.parquet").where("ts is not null").agg(F.sum("sales_count")).first()[0]
    assert sorted(map(str, first)) == sorted(map(str, again)) and sum(r.sales or 0 for r in first) == total
