"""Fleet operators on hand-made rows with values worked out by hand."""

import pytest

from kpimart.operators import dimensions, fleet_kpis, joins

from .fixtures import frames


def test_division_dimension_keys_in_name_order(spark, model):
    a, u, _, _ = model
    dim = dimensions.division_dimension([a.select("OWNER_DIVISION"), u.select("REF_USING_DIV")])
    assert [tuple(r) for r in dim.orderBy("division_key").collect()] == [
        (1, "DEPOT"), (2, "HARBOUR"), (3, "PARKS, EAST"), (4, "ROADS")]


def test_anchor_keeps_every_row_and_quarantine_holds_orphans(model):
    a, u, fact, _ = model
    assert fact.count() == 6
    assert fact.where("UTILIZATION IS NOT NULL").count() == 4
    orphans = joins.unmatched_rows(joins.stage_utilization(u), joins.stage_availability(a), joins.UNIT_KEY)
    assert [r.UNIT_NO for r in orphans.collect()] == ["99"]


def test_pooled_rate_and_mean_of_means(model):
    _, _, fact, _ = model
    r = fleet_kpis.pooled_rate(fact).first()
    assert r.availability_rate == pytest.approx(0.64)
    assert (r.availability_nonnull_n, r.availability_null_n) == (5, 1)
    assert fleet_kpis.mean_of_group_means(fact).first()[0] == pytest.approx(0.7444444444)


def test_rate_vs_target_worst_first(model):
    _, _, fact, targets = model
    rows = fleet_kpis.rate_vs_target(fact, targets).collect()
    assert [(r.asset_class, r.rated_n, r.below_target_n) for r in rows] == [("Light", 3, 2), ("Heavy", 1, 1)]
    assert rows[0].availability_rate == pytest.approx(0.483333333)
    assert rows[0].gap_to_target == pytest.approx(0.483333333 - 0.95)


def test_division_rates_keep_all_null_division_last(model):
    _, _, fact, _ = model
    rows = fleet_kpis.availability_by_division(fact).collect()
    assert [r.owner_division for r in rows] == ["PARKS, EAST", "ROADS", "DEPOT"]
    assert rows[1].availability_rate == pytest.approx(0.7333333333)
    assert rows[2].availability_rate is None and rows[2].fleet_n == 1


def test_exception_list_flags_null_not_false(model):
    _, _, fact, targets = model
    rows = fleet_kpis.exception_list(fact, targets).collect()
    assert [(r.unit_no, r.disposal_candidate) for r in rows] == [("003", False), ("002", True), ("05X", None)]
    assert [r.unit_no for r in fleet_kpis.disposal_screen(fact, targets).collect()] == ["002"]
    counts = fleet_kpis.exception_counts(fact, targets).first()
    assert (counts.below_target_n, counts.disposal_candidate_n) == (3, 1)


def test_matched_rate_counts_matched_rows_only(model):
    _, _, fact, _ = model
    r = fleet_kpis.matched_flag_rate(fact).first()
    assert (r.overall_underutilization_rate, r.light_duty_matched_n) == (0.5, 4)


def test_fan_out_is_visible(spark):
    a, _ = frames(spark)
    # Two spellings of one unit number in the utilization rows.
    u = spark.createDataFrame([(1, "2", "No", "Roads", "Not Underutilized"), (2, "02", "No", "Roads", "Underutilized")],
                              "_id bigint, UNIT_NO string, SPECIALIZED_UNITS string, REF_USING_DIV string, "
                              "UTILIZATION string")
    fact = joins.vehicle_rows(a, u)
    assert fact.count() == 7


def test_many_null_keys_do_not_change_results(spark):
    rows = [(i, f"X{i}", 2020, "OTHER", "C", "ACTIVE", "Roads", 0.5) for i in range(2000)]
    from .fixtures import AVAILABILITY_SCHEMA
    a = spark.createDataFrame(rows, AVAILABILITY_SCHEMA)
    _, u = frames(spark)
    fact = joins.vehicle_rows(a, u)
    assert fact.count() == 2000 and fact.where("UTILIZATION IS NOT NULL").count() == 0
