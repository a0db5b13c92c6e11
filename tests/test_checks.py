"""Every contract passes on good rows and fails on bad rows."""

import datetime as dt

import pytest

from kpimart.operators import checks, ferry_kpis


def test_range_contract(spark):
    good = spark.createDataFrame([(0.0,), (1.0,), (None,)], "r double")
    bad = spark.createDataFrame([(1.2,), (float("nan"),), (0.5,)], "r double")
    assert checks.range_contract(good, "r").first().passed
    r = checks.range_contract(bad, "r").first()
    assert (r.checked_n, r.out_of_range_n, r.passed) == (3, 2, False)


def test_value_set_contract_is_exact(spark):
    df = spark.createDataFrame([("Underutilized", "Yes"), ("N/A", " No"), ("UNDERUTILIZED", None)], "u string, s string")
    rows = {r.column_name: r for r in checks.value_set_contract(
        df, {"u": ["Underutilized", "Not Underutilized"], "s": ["Yes", "No"]}).collect()}
    assert (rows["u"].off_set_n, rows["u"].null_n, rows["u"].passed) == (2, 0, False)
    assert (rows["s"].off_set_n, rows["s"].null_n) == (1, 1)


def test_schema_contract(spark):
    df = spark.createDataFrame([(None, 1)], "UNIT_NO string, R int")
    rows = {r.column_name: r for r in checks.schema_contract(
        {"t": df}, {"t": [("UNIT_NO", "string", False), ("R", "floating", True), ("X", "string", False)]}).collect()}
    assert rows["UNIT_NO"].null_n == 1 and not rows["UNIT_NO"].passed
    assert rows["R"].present and not rows["R"].type_ok
    assert not rows["X"].present and rows["X"].null_n == 0


def test_enforce_names_every_failure(spark):
    report = spark.createDataFrame([("a", True), ("b", False), ("c", False)], "table_name string, passed boolean")
    with pytest.raises(checks.ContractError, match="b, c"):
        checks.enforce(report, ["table_name"], "gate")


def test_row_count_gate(spark):
    df = spark.range(3)
    rows = checks.row_count_gate({"t": df, "u": df}, {"t": 3, "u": 4}).collect()
    assert [(r.table_name, r.passed) for r in rows] == [("t", True), ("u", False)]


def test_derived_column_check_detects_tampering(spark):
    rows = [(1, dt.datetime(2020, 1, 1, 10, 14), 3, 5, "T"), (2, dt.datetime(2020, 1, 1, 11, 0), 9, 1, "T")]
    ferry = spark.createDataFrame(rows, "_id bigint, ts timestamp_ntz, redemption_count bigint, sales_count bigint, "
                                        "terminal string")
    fact = ferry_kpis.event_fact(ferry)
    assert checks.derived_column_check(fact).first().passed
    broken = fact.withColumn("sales_redemption_gap", fact.sales_count + fact.redemption_count)
    r = checks.derived_column_check(broken).first()
    assert r.gap_mismatch_n == 2 and not r.passed


def test_spine_gap_check(spark):
    from kpimart.operators import dimensions
    spine = dimensions.date_spine(spark)
    r = checks.spine_gap_check(spine).first()
    assert r.passed and r.rows == 4383
    assert checks.spine_gap_check(spine.where("day != 15")).first().passed is False


def test_kpi_invariants_fail_on_null(spark):
    card = spark.createDataFrame(
        [(0.9, 0.8, 100, 10, None)],
        "overall_availability_rate double, mean_of_class_means double, ferry_sales_2019 bigint, "
        "ferry_sales_2020 bigint, ferry_sales_max bigint")
    rows = {r.invariant: r.passed for r in checks.kpi_invariants(card, 7229).collect()}
    assert rows == {"pooled_rate_in_unit_interval": True, "pooled_differs_from_mean_of_means": True,
                    "sales_2020_below_2019": True, "sales_max_equals_expected": False}
