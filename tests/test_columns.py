"""Boundary cases of the shared column rules, evaluated by the production expressions."""

import datetime as dt

import pytest

from kpimart.functions import columns as C


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_fleet_age_is_the_signed_distance_from_the_reference_year(spark):
    years = [*range(1990, 2031, 10), None]
    out = spark.createDataFrame([(y,) for y in years], "y int").select(C.fleet_age("y", 2010).alias("a")).collect()
    assert [r.a for r in out] == [20, 10, 0, -10, -20, None]


def test_every_month_has_its_season(spark):
    months = [(dt.datetime(2021, m, 28),) for m in range(1, 13)]
    out = spark.createDataFrame(months, "ts timestamp_ntz").select(C.season("ts").alias("s")).collect()
    # Quarters of the year, each begun a month early.
    assert [r.s for r in out] == [("Winter", "Spring", "Summer", "Fall")[m % 12 // 3] for m in range(1, 13)]


def test_every_hour_has_its_daypart(spark):
    hours = [(dt.datetime(2021, 3, 1, h),) for h in range(24)]
    out = spark.createDataFrame(hours, "ts timestamp_ntz").select(C.daypart("ts").alias("d")).collect()
    lengths = (("Night", 6), ("Morning", 5), ("Midday", 4), ("Afternoon/Evening", 5), ("Night", 4))
    assert [r.d for r in out] == [name for name, n in lengths for _ in range(n)]


def test_null_time_falls_to_defaults(spark):
    row = spark.createDataFrame([(None,)], "ts timestamp_ntz").select(
        C.season("ts").alias("s"), C.daypart("ts").alias("d"), C.time_slot("ts").alias("t"),
        C.day_name("ts").alias("n"), C.is_weekend("ts").alias("w")).first()
    assert (row.s, row.d, row.t, row.n, row.w) == ("Fall", "Night", None, None, None)


def test_slot_floors_without_merging(spark):
    rows = [(dt.datetime(2024, 1, 1, 10, 14, 59),), (dt.datetime(2024, 1, 1, 10, 15, 0),)]
    out = spark.createDataFrame(rows, "ts timestamp_ntz").select(C.time_slot("ts").alias("s")).collect()
    assert [r.s for r in out] == [dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 15)]


def test_slot_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        # 02:37 on this date does not exist in Toronto local time; naive times must not move.
        ts = dt.datetime(2024, 3, 10, 2, 37)
        assert _one(spark, C.time_slot("ts"), ts, "ts timestamp_ntz") == dt.datetime(2024, 3, 10, 2, 30)
        assert _one(spark, C.day_name("ts"), ts, "ts timestamp_ntz") == "Sunday"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text, key", [("0012345", 12345), ("12345", 12345), ("0012345A", None),
                                       ("FD12345", None), ("", None), (" 12", None), ("12\n", None),
                                       ("99999999999999999999", None), (None, None)])
def test_unit_key(spark, text, key):
    assert _one(spark, C.unit_key("u"), text, "u string") == key


@pytest.mark.parametrize("raw, name", [(" roads ", "ROADS"), ("Parks,  East", "PARKS, EAST"),
                                       ("fire\trescue", "FIRE RESCUE"), ("Water Works", "WATER WORKS"),
                                       (None, None)])
def test_normalize_name(spark, raw, name):
    assert _one(spark, C.normalize_name("n"), raw, "n string") == name


def test_year_range_reaches_the_scan(spark, scratch):
    spark.createDataFrame([(dt.datetime(2016, 1, 1),)], "ts timestamp_ntz").write.parquet(f"{scratch}/t")
    plan = spark.read.parquet(f"{scratch}/t").where(C.year_range("ts", 2016, 2025))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan


def test_weekday_and_month_names(spark):
    d = dt.date(2024, 1, 7)
    row = spark.createDataFrame([(d,)], "d date").select(C.day_name("d").alias("n"), C.month_name("d").alias("m"),
                                                           C.is_weekend("d").alias("w")).first()
    assert (row.n, row.m, row.w) == ("Sunday", "January", True)
