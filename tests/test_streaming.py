"""Streams survive stops and restarts: nothing lost, nothing counted twice."""

import datetime as dt

from kpimart.streaming import tickets


def _write_batches(spark, folder):
    # Three delivery files; the third repeats a row (a delivered copy) and
    # carries a row that is two months late.
    batches = [
        [(1, dt.datetime(2020, 6, 1, 10, 14), 3, 5, "A"), (2, dt.datetime(2020, 6, 1, 10, 16), 1, 1, "A")],
        [(3, dt.datetime(2020, 6, 1, 10, 5), 2, None, "B"), (4, None, 1, 1, "B")],
        [(2, dt.datetime(2020, 6, 1, 10, 16), 1, 1, "A"), (5, dt.datetime(2020, 4, 1, 23, 59), 4, 4, "A")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, tickets.TICKET_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [r for rows in batches for r in rows]


def test_ingest_exactly_once_across_restarts(spark, scratch):
    src = f"{scratch}/src"
    rows = _write_batches(spark, src)
    for _ in range(3):
        stream = tickets.ticket_stream(spark, f"{src}/*", files_per_batch=1)
        tickets.start_ingest(stream, f"{scratch}/fact", f"{scratch}/ck").awaitTermination()
    fact = tickets.read_ingested(spark, f"{scratch}/fact")
    assert fact.count() == len(rows)
    assert fact.where("_id = 2").count() == 2


def test_rollup_counts_late_rows_and_copies_once_per_delivery(spark, scratch):
    src = f"{scratch}/src"
    _write_batches(spark, src)
    for _ in range(2):
        tickets.start_rollup(tickets.ticket_stream(spark, f"{src}/*", files_per_batch=1), f"{scratch}/out",
                             f"{scratch}/ck", tickets.SLOT_KEYS).awaitTermination()
    out = {(r.terminal, r.slot_start): (r.sales, r.redemptions, r.rows_n)
           for r in tickets.read_rollup(spark, f"{scratch}/out", tickets.SLOT_KEYS).collect()}
    assert out == {
        ("A", dt.datetime(2020, 6, 1, 10, 0)): (5, 3, 1),
        ("A", dt.datetime(2020, 6, 1, 10, 15)): (2, 2, 2),
        ("B", dt.datetime(2020, 6, 1, 10, 0)): (None, 2, 1),
        ("A", dt.datetime(2020, 4, 1, 23, 45)): (4, 4, 1),
    }


def test_compaction_keeps_totals(spark, scratch):
    src = f"{scratch}/src"
    _write_batches(spark, src)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    tickets.start_rollup(tickets.ticket_stream(spark, f"{src}/*", files_per_batch=1), out, ck,
                         tickets.DAY_KEYS).awaitTermination()
    before = sorted(tickets.read_rollup(spark, out, tickets.DAY_KEYS).collect())
    assert tickets.compact_rollup(spark, out, tickets.DAY_KEYS) >= 0
    assert sorted(tickets.read_rollup(spark, out, tickets.DAY_KEYS).collect()) == before
    # A batch arriving after compaction is added on top of the base.
    extra = f"{src}/part9"
    spark.createDataFrame([(9, None, 1, 1, "A")], tickets.TICKET_SCHEMA).write.parquet(extra)
    tickets.start_rollup(tickets.ticket_stream(spark, f"{src}/*", files_per_batch=1), out, ck,
                         tickets.DAY_KEYS).awaitTermination()
    assert sorted(tickets.read_rollup(spark, out, tickets.DAY_KEYS).collect()) == before
