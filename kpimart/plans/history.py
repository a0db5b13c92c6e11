"""Jobs that add to what earlier runs have stored: ticket history and dated scorecards."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpimart import config
from kpimart.operators import dimensions, joins, scorecard
from kpimart.sources import files, tables
from kpimart.sources.workspace import fresh_folder, stored

REQUIRED = ("ts", "sales_count", "redemption_count")


def load_deliveries(deliveries: DataFrame, store: str, *, key: str = "_id", required: Sequence[str] = REQUIRED) -> None:
    """Add delivered rows to the tables `clean` and `quarantine` under `store`, each `key` once.

    Rows that lack a required value go to the quarantine. Rows with equal keys are
    copies, and keys that either table holds are passed over, so loading the same
    delivery again, in any order, or after a stop halfway, changes nothing. Only
    the keys of the stored tables are read. One load runs at a time.
    """
    spark = deliveries.sparkSession
    rest = [c for c in deliveries.columns if c != key]
    fresh = deliveries.groupBy(key).agg(F.max(F.struct(*rest)).alias("row")).select(*[
        F.col(key) if c == key else F.col("row")[c].alias(c) for c in deliveries.columns])
    for name in ("clean", "quarantine"):
        known = tables.if_exists(lambda: spark.read.parquet(f"{store}/{name}"))
        if known is not None:
            fresh = fresh.join(known.select(key), key, "left_anti")
    fresh = stored(fresh.select(*deliveries.columns), "new-deliveries")
    complete = F.lit(True)
    for column in required:
        complete = complete & F.col(column).isNotNull()
    fresh.where(complete).write.mode("append").parquet(f"{store}/clean")
    fresh.where(~complete).write.mode("append").parquet(f"{store}/quarantine")


def ferry_clean_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the folder's ticket deliveries into the history under `store` and return its clean table."""
    store = store or fresh_folder(spark, "ticket-history")
    load_deliveries(tables.ferry(spark, folder), store)
    return spark.read.parquet(f"{store}/clean")


def take_snapshot(card: DataFrame, store: str, day: date) -> None:
    """Keep a scorecard as the JSON document of its day; repeating a day replaces only its own document."""
    files.write_json_document(card.withColumn("snapshot_date", F.lit(day)), f"{store}/{day.isoformat()}")


def snapshot_changes(spark: SparkSession, paths: Iterable[str], card: DataFrame) -> DataFrame:
    """Per snapshot and metric: its value, that of the latest earlier snapshot, and whether it changed.

    card: any scorecard, for the documents' types. A metric that only one of the
    two snapshots has is changed. The first snapshot has nothing to compare with.
    """
    schema = card.withColumn("snapshot_date", F.lit(None).cast("date")).schema
    documents = [files.read_json_document(spark, path, schema) for path in paths]
    cards = documents[0]
    for document in documents[1:]:
        cards = cards.unionByName(document)
    metrics = scorecard.flatten(cards, keep=["snapshot_date"]).where("metric != 'ferry_complete_years'").select(
        "snapshot_date", "metric", F.coalesce("number", F.col("text").cast("double")).alias("value"))
    # One row per snapshot.
    in_order = Window.orderBy("snapshot_date")
    dates = cards.select("snapshot_date").distinct().select(
        "snapshot_date", F.lead("snapshot_date").over(in_order).alias("next_date"), (F.row_number().over(in_order) == 1).alias("first"))
    before = metrics.join(dates, "snapshot_date").where("next_date is not null").select(
        F.col("next_date").alias("snapshot_date"), "metric", F.col("value").alias("previous_value"), F.lit(True).alias("before"))
    both = metrics.withColumn("now", F.lit(True)).join(before, ["snapshot_date", "metric"], "full")
    same = F.col("now").isNotNull() & F.col("before").isNotNull() & F.round("value", 10).eqNullSafe(F.round("previous_value", 10))
    return both.join(dates.select("snapshot_date", "first"), "snapshot_date").select(
        "snapshot_date", "metric", "value", "previous_value", F.when(~F.col("first"), ~same).alias("changed"))


def kpi_snapshot_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Take a scorecard at the end of every complete year, from what was known then, and show what changed.

    Known are the tickets up to that day, the vehicles in service by then, and all utilization labels.
    """
    store = store or fresh_folder(spark, "scorecards")
    targets, utilization = dimensions.class_targets(spark), tables.utilization(spark, folder)
    first, last = config.COMPLETE_YEARS
    days = [date(year, 12, 31) for year in range(first, last + 1)]
    # A vehicle's matches are the same on every date, so the two sources are joined once.
    fact = stored(joins.vehicle_rows(tables.availability(spark, folder), utilization).where(F.col("IN_SERV_DT") <= F.lit(days[-1])).select(
        "IN_SERV_DT", "UNIT_NO", "UNIT_TYPE", "AVAILABILITY_YTD", "UTILIZATION"), "scorecard-fact")
    for day in days:
        tickets = tables.ferry(spark, folder).where(F.col("ts") < F.lit(day + timedelta(1)).cast("timestamp_ntz"))
        card = scorecard.kpi_scorecard(fact.where(F.col("IN_SERV_DT") <= F.lit(day)), targets, tickets)
        take_snapshot(card, store, day)
    return snapshot_changes(spark, [f"{store}/{day.isoformat()}" for day in days], card)
