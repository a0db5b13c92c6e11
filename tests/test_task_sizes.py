"""Tasks and files stay small however large the tables are."""

import datetime as dt
import re
from pathlib import Path

from kpimart import config
from kpimart.operators import dimensions, joins, ordering
from kpimart.plans import streams

from tests.fixtures import ferry_rows, frames


def tickets_of(spark, *times):
    return ferry_rows(spark, *[(t, i, i % 5, "A") for i, t in enumerate(times)]).coalesce(1)


def test_sorting_takes_a_bounded_number_of_rows_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(config, "ROWS_PER_TASK", 50)
    times = [dt.datetime(2020, 1, 1) + dt.timedelta(hours=i * 37 % 500) for i in range(500)]
    parts = ordering.in_stretches(tickets_of(spark, *times), ["ts", "_id"]).select("ts").rdd.glom().collect()
    parts = [[r.ts for r in part] for part in parts if part]
    assert len(parts) > 5 and max(map(len, parts)) <= 150
    assert sum(parts, []) == sorted(times)


def test_the_targets_go_to_the_vehicles_and_not_the_other_way(spark, scratch):
    joins.vehicle_rows(*frames(spark)).write.parquet(f"{scratch}/fact")
    joined = joins.attach_targets(spark.read.parquet(f"{scratch}/fact"), dimensions.class_targets(spark))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "BuildLeft" not in plan


def test_slot_totals_are_summed_in_shares(spark, scratch, monkeypatch):
    monkeypatch.setattr(config, "ROWS_PER_TASK", 50)
    tickets_of(spark, *[dt.datetime(2020, 1, 1) + dt.timedelta(minutes=7 * i) for i in range(300)]).write.parquet(f"{scratch}/{config.FERRY}.parquet")
    totals = streams.ferry_slot_stream_totals(spark, scratch, f"{scratch}/out").collect()
    assert len(list(Path(f"{scratch}/out/partials").glob("batch=*/part-*"))) > 3
    assert len({r.slot_start for r in totals}) == len(totals) == 140
    assert sum(r.rows_n for r in totals) == 300 and sum(r.sales for r in totals) == sum(range(300))


def test_unit_keys_are_not_sent_to_every_task(spark, scratch):
    a, u = frames(spark)
    joins.stage_availability(a).write.parquet(f"{scratch}/a")
    joins.stage_utilization(u).write.parquet(f"{scratch}/u")
    left = joins.unmatched_rows(spark.read.parquet(f"{scratch}/u"), spark.read.parquet(f"{scratch}/a"), joins.UNIT_KEY)
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
