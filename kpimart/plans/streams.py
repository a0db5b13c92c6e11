"""Streaming jobs over the ferry ticket files of a folder.

Each job runs the stream to the end of the available files and returns what it
wrote. Called again with the same `out`, it goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpimart import config
from kpimart.operators import ferry_kpis
from kpimart.sources.workspace import fresh_folder
from kpimart.streaming import tickets


def _source(spark: SparkSession, folder: str) -> DataFrame:
    # A pattern matches the table both as one file and as a folder of files.
    return tickets.ticket_stream(spark, f"{folder.rstrip('/')}/{config.FERRY}.parque[t]", files_per_batch=1000)


def ferry_ticket_stream_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream ticket rows into the event fact table, exactly once across restarts."""
    out = out or fresh_folder(spark, "ticket-ingest")
    tickets.start_ingest(_source(spark, folder), f"{out}/fact", f"{out}/checkpoint").awaitTermination()
    return tickets.read_ingested(spark, f"{out}/fact")


def ferry_slot_stream_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per terminal and quarter-hour slot: sums and rows, every late row counted."""
    out = out or fresh_folder(spark, "slot-totals")
    tickets.start_rollup(_source(spark, folder), out, f"{out}/checkpoint",
                         tickets.SLOT_KEYS, rows_name="rows_n", fine=True).awaitTermination()
    return tickets.read_rollup(spark, out, tickets.SLOT_KEYS, rows_name="rows_n")


def ferry_daily_stream_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per terminal and service date: sums and rows, every late row counted."""
    out = out or fresh_folder(spark, "daily-totals")
    tickets.start_rollup(_source(spark, folder), out, f"{out}/checkpoint",
                         tickets.DAY_KEYS, rows_name="slots_n").awaitTermination()
    return tickets.read_rollup(spark, out, tickets.DAY_KEYS, rows_name="slots_n")


def ferry_peak_days(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest service days per season beside the season's average, from the daily stream totals."""
    return ferry_kpis.peak_days(ferry_daily_stream_totals(spark, folder))
