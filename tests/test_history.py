"""Stored history: repeated deliveries add nothing, and dated scorecards keep what they said."""

import datetime as dt

from pyspark.sql import functions as F

from kpimart import config
from kpimart.operators import checks, dimensions, ferry_kpis, fleet_kpis, joins, scorecard
from kpimart.plans import history, streams
from kpimart.streaming import tickets

from tests.fixtures import frames


def at(hour, minute=0, day=1):
    return dt.datetime(2020, 6, day, hour, minute)


FIRST = [(1, at(10), 3, 5, "A"), (2, None, 1, 1, "A"), (1, at(10), 3, 5, "A"), (3, at(10), 3, 5, "A")]
SECOND = [(4, at(11), 0, 0, "B"), (3, at(10), 3, 5, "A"), (5, at(12), None, 7, "B"), (2, None, 1, 1, "A")]


def test_a_delivery_loaded_again_changes_nothing(spark, scratch):
    deliveries = [spark.createDataFrame(rows, tickets.TICKET_SCHEMA) for rows in (FIRST, SECOND)]
    for name, order in (("forth", [0, 1, 0, 1]), ("back", [1, 0, 0])):
        for i in order:
            history.load_deliveries(deliveries[i], f"{scratch}/{name}")
        read = lambda table: sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}/{table}").collect()))
        assert read("clean") == [FIRST[0], FIRST[3], SECOND[0]]
        assert [row[0] for row in read("quarantine")] == [2, 5]


def test_a_load_stopped_between_its_tables_can_be_repeated(spark, scratch):
    delivery = spark.createDataFrame(FIRST, tickets.TICKET_SCHEMA)
    delivery.where("_id = 1").limit(1).write.parquet(f"{scratch}/clean")
    history.load_deliveries(delivery, scratch)
    assert sorted(r._id for r in spark.read.parquet(f"{scratch}/clean").collect()) == [1, 3]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_peak_windows_equal_a_plain_ranking(spark):
    """One terminal has most windows, and many of them tie."""
    rows = [(i, dt.datetime(2020, 1, 1) + dt.timedelta(minutes=7 * i), i % 3 or None, (i * 37) % 23 if i % 11 else None, "A" if i % 9 else "B")
            for i in range(3000)]
    windows = {}
    for _, ts, redeemed, sold, terminal in rows:
        windows.setdefault((terminal, ts.replace(minute=ts.minute // 15 * 15)), []).append((sold, redeemed))
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    sums = {k: (total([s for s, _ in v]), total([r for _, r in v])) for k, v in windows.items()}
    expected = set()
    for (terminal, start), (sales, redemptions) in sums.items():
        rank = 1 + sum(s is not None and sales is not None and s > sales for (t, _), (s, _) in sums.items() if t == terminal)
        if sales is not None and rank <= 10:
            expected.add((terminal, start, rank, sales, redemptions))
    ferry = spark.createDataFrame(rows + rows[:500] + [(-1, None, 9, 999, "A")], tickets.TICKET_SCHEMA)
    got = ferry_kpis.peak_windows(ferry, parts=7).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 20


def test_only_repeated_unit_numbers_are_conflicts(spark):
    units = lambda *numbers: spark.createDataFrame([(n,) for n in numbers], "UNIT_NO string")
    found = checks.shared_keys({"a": units("007", "7", "7", "8", "X1", "X1", "9"), "u": units("8", "0", "00", None)})
    assert sorted(map(tuple, found.collect())) == [("a", 7, 3, ["007", "7"]), ("u", 0, 2, ["0", "00"])]


def test_rightsizing_and_availability_by_label(spark):
    targets = dimensions.class_targets(spark)
    fact = joins.vehicle_rows(*frames(spark))
    labels = {r.utilization: tuple(r)[1:] for r in fleet_kpis.availability_by_utilization(fact, targets).collect()}
    assert labels == {"Underutilized": (2, 1, 0.5, 1), "Not Underutilized": (2, 2, 0.475, 1)}
    review = {r.using_division: tuple(r)[1:] for r in fleet_kpis.rightsizing_review(fact, targets).collect()}
    assert review == {"ROADS": (3, 2, 2 / 3, True, 1), "PARKS, EAST": (1, 0, 0.0, False, 0)}
    assert [tuple(r) for r in fleet_kpis.rightsizing_candidates(fact, targets).collect()] == [("ROADS", "002", "LIGHT DUTY", 0.5, 95)]


def test_snapshots_show_changed_new_and_missing_metrics(spark, scratch):
    ferry = spark.createDataFrame(FIRST, tickets.TICKET_SCHEMA)
    card = scorecard.kpi_scorecard(joins.vehicle_rows(*frames(spark)), dimensions.class_targets(spark), ferry)
    fewer = card.withColumn("availability_by_class", F.map_filter("availability_by_class", lambda k, v: k != "Heavy"))
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    for day, row in zip(days, (card, fewer.withColumn("ferry_sales_max", F.lit(9).cast("long")), card)):
        history.take_snapshot(row, scratch, day)
    history.take_snapshot(card, scratch, days[0])
    changes = history.snapshot_changes(spark, [f"{scratch}/{d}" for d in days], card).collect()
    assert {r.changed for r in changes if r.snapshot_date == days[0]} == {None}
    for day in days[1:]:
        changed = {r.metric: (r.value, r.previous_value) for r in changes if r.snapshot_date == day and r.changed}
        assert set(changed) == {"ferry_sales_max", *(f"availability_by_class.Heavy.{f}" for f in ("availability_rate", "target", "gap_to_target"))}
        assert changed["ferry_sales_max"] == ((9, 5) if day == days[1] else (5, 9))


def test_streams_read_a_table_of_many_files(spark, scratch):
    rows = FIRST + SECOND
    for name, files in (("one", 1), ("many", 4)):
        spark.createDataFrame(rows, tickets.TICKET_SCHEMA).repartition(files).write.parquet(f"{scratch}/{name}/{config.FERRY}.parquet")
    totals = [sorted(map(str, streams.ferry_slot_stream_totals(spark, f"{scratch}/{name}").collect())) for name in ("one", "many")]
    assert totals[0] == totals[1] and len(totals[0]) == 3
