"""Ferry tickets as a stream: exactly-once ingest and late-tolerant rollups.

Sources are Parquet files arriving in a folder, read with Structured
Streaming. Progress lives in a checkpoint folder on shared storage, so a
stopped job resumes where it left off.

* The ingest writes the event fact through the Parquet file sink, whose
  commit log makes every micro-batch land exactly once.
* Rollups (per terminal and slot, or per terminal and day) must count every
  row however late it arrives, so no watermark may drop state. Instead of an
  ever-growing state store, each micro-batch is pre-aggregated and written as
  a partial table under its own batch id; a replayed batch overwrites its own
  partial, so nothing is counted twice. The current totals are the sum of the
  partials, folded on read (and can be compacted into a base table).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kpimart.functions import columns as C
from kpimart.operators import ferry_kpis
from kpimart.operators.ordering import tasks_for
from kpimart.sources.tables import if_exists

TICKET_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("redemption_count", T.LongType()),
    T.StructField("sales_count", T.LongType()),
    T.StructField("terminal", T.StringType()),
])


def ticket_stream(
    spark: SparkSession, path: str, *, schema: T.StructType = TICKET_SCHEMA,
    files_per_batch: int | None = None, glob: str | None = None,
) -> DataFrame:
    """Streaming DataFrame over the Parquet files under `path`, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(
    stream: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append the event fact of every streamed row to a Parquet table, exactly once."""
    writer = (
        ferry_kpis.event_fact(stream).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _run(writer, available_now)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested table, through the sink's commit log (committed batches only)."""
    return spark.read.parquet(sink)


# Rollup grains: output key name -> key expression over a ticket row.
SLOT_KEYS: Mapping[str, Callable[[], Column]] = {
    "terminal": lambda: F.col("terminal"),
    "slot_start": lambda: C.time_slot("ts"),
}
DAY_KEYS: Mapping[str, Callable[[], Column]] = {
    "terminal": lambda: F.col("terminal"),
    "service_date": lambda: F.to_date(F.col("ts")),
}


def _partial(batch: DataFrame, keys: Mapping[str, Callable[[], Column]], rows_name: str, fine: bool) -> DataFrame:
    keyed = batch.where(F.col("ts").isNotNull()).select(
        *[make().alias(name) for name, make in keys.items()], "sales_count", "redemption_count")
    if fine:
        keyed = keyed.repartition(tasks_for(batch), *keys)
    return (
        keyed.groupBy(*keys)
        .agg(F.sum("sales_count").alias("sales"), F.sum("redemption_count").alias("redemptions"),
             F.count(F.lit(1)).alias(rows_name))
    )


def start_rollup(
    stream: DataFrame, out: str, checkpoint: str, keys: Mapping[str, Callable[[], Column]],
    *, rows_name: str = "rows_n", available_now: bool = True, fine: bool = False,
) -> StreamingQuery:
    """Maintain per-key sums of the ticket stream as idempotent per-batch partials.

    fine: few rows share a key. Each task then sums a share of the keys; summing
    before the shuffle would save little and hold all keys of a task's input at once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = _partial(batch, keys, rows_name, fine)
        partial.write.mode("overwrite").parquet(f"{out}/partials/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _partials(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/partials")


def _latest_base(spark: SparkSession, out: str) -> tuple[DataFrame | None, int]:
    """The newest compacted base and the last batch it folds in (-1 without one)."""
    bases = if_exists(lambda: spark.read.parquet(f"{out}/base"))
    if bases is None:
        return None, -1
    upto = bases.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return bases.where(F.col("upto") == upto).drop("upto"), int(upto)


def _fold(frames: list[DataFrame], names: list[str], rows_name: str) -> DataFrame:
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    # Partials hold a key once per batch, so they are divided by key before they are summed.
    return stacked.repartition(tasks_for(stacked), *names).groupBy(*names).agg(
        F.sum("sales").alias("sales"), F.sum("redemptions").alias("redemptions"),
        F.sum(rows_name).cast("bigint").alias(rows_name),
    )


def read_rollup(
    spark: SparkSession, out: str, keys: Mapping[str, Callable[[], Column]], *, rows_name: str = "rows_n",
) -> DataFrame:
    """Current totals: the newest compacted base plus the partials of later batches."""
    names = list(keys)
    base, upto = _latest_base(spark, out)
    later = _partials(spark, out).where(F.col("batch") > upto).select(*names, "sales", "redemptions", rows_name)
    frames = [later] if base is None else [base.select(*names, "sales", "redemptions", rows_name), later]
    return _fold(frames, names, rows_name)


def compact_rollup(
    spark: SparkSession, out: str, keys: Mapping[str, Callable[[], Column]], *, rows_name: str = "rows_n",
) -> int:
    """Fold every partial written so far into a new base snapshot; returns its last batch.

    Nothing is deleted: the base is tagged with the last batch it includes,
    and readers add only partials of later batches. A new base becomes visible
    when its write job commits; until then readers keep using the previous one.
    """
    names = list(keys)
    partials = _partials(spark, out)
    last = partials.agg(F.max("batch")).first()[0]
    if last is None:
        return -1
    base, upto = _latest_base(spark, out)
    if int(last) <= upto:
        return upto
    new = partials.where((F.col("batch") > upto) & (F.col("batch") <= last)).select(
        *names, "sales", "redemptions", rows_name)
    frames = [new] if base is None else [base.select(*names, "sales", "redemptions", rows_name), new]
    _fold(frames, names, rows_name).write.mode("overwrite").parquet(f"{out}/base/upto={int(last)}")
    return int(last)
