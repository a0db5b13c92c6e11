"""Order statistics computed across many tasks.

A window with `orderBy` and no `partitionBy` runs in a single task. The
helpers here instead range-partition the rows, number them inside each
partition, and add an offset per partition taken from a table with one row
per partition (per group), so no step ever holds all rows in one place. The
inputs are already reduced (distinct names, value histograms), so storing the
range-partitioned rows once is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpimart import config
from kpimart.sources.workspace import shared_dir

_PID = "_range_pid"
_W = "_weight"
_PART = "_part_total"
_OFF = "_offset"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def tasks_for(df: DataFrame) -> int:
    """How many tasks share the rows of `df` if each takes about `config.ROWS_PER_TASK`; counts them."""
    return df.count() // config.ROWS_PER_TASK + 1


def in_stretches(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """The rows in `order_by` order, each partition one stretch of about `config.ROWS_PER_TASK` rows.

    Sorting inside the partitions of a read would hold as many rows at once as
    the input's files happen to give a task. End `order_by` with an id, so that
    rows without the leading value are divided as well.
    """
    return df.repartitionByRange(tasks_for(df), *order_by).sortWithinPartitions(*order_by)


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column | str | None = None,
    by: Sequence[str] = (),
    *,
    through: str = "cum_through",
    before: str = "cum_before",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the running sum of `weight` in `order_by` order within each `by` group.

    `through` includes the row itself, `before` excludes it; `total` (optional)
    is the group's whole sum. Ties in `order_by` are numbered in an arbitrary
    but consistent order, so callers pass unique orderings or use ranks that do
    not depend on the tie order.
    """
    by = list(by)
    order_by = list(order_by)
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    # The range bounds are sampled at run time and may depend on the order in
    # which shuffle blocks arrive, so the numbered partitions are stored once
    # (on the shared checkpoint folder) and both branches below read that copy.
    shared_dir(df.sparkSession)
    ranged = (
        df.withColumn(_W, w.cast("long"))
        .repartitionByRange(_partitions(df, partitions), *by, *order_by)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy(_PID, *by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.sum(_W).over(within))
    parts = ranged.groupBy(_PID, *by).agg(F.sum(_W).alias(_PART))
    earlier = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn(_OFF, F.coalesce(F.sum(_PART).over(earlier), F.lit(0)))
    keep = [_PID, *by, _OFF]
    if total:
        offsets = offsets.withColumn(total, F.sum(_PART).over(Window.partitionBy(*by)))
        keep.append(total)
    offsets = offsets.select(*keep)
    if not by:
        # One row per partition: its size is bounded by the partition count.
        offsets = F.broadcast(offsets)
    out = local.join(offsets, [_PID, *by], "inner")
    out = out.withColumn(through, F.col(_OFF) + F.col("_local")).withColumn(
        before, F.col(through) - F.col(_W)
    )
    return out.drop(_PID, _W, _OFF, "_local")


def dense_key(
    df: DataFrame, order_by: Sequence[str], key: str, *, partitions: int | None = None
) -> DataFrame:
    """Number distinct rows 1, 2, 3, ... in ascending `order_by` order, without gaps."""
    numbered = running_total(df, order_by, None, through=key, before="_key_before",
                             partitions=partitions)
    return numbered.drop("_key_before").withColumn(key, F.col(key).cast("long"))


def exact_median(
    df: DataFrame, value: str, by: Sequence[str] = (), *, alias: str = "median",
    max_alias: str | None = None, partitions: int | None = None,
) -> DataFrame:
    """Exact, interpolated median of the non-NULL `value` per `by` group.

    The values are first reduced to a histogram (value, frequency) with a
    partial aggregation, then the middle rank(s) are located with
    `running_total`. An even count averages the two middle values, and the
    result is a double that is never truncated. Groups with no value are
    absent; with no `by`, the single result row holds NULL. With `max_alias`,
    the largest value comes out of the same pass (the last rank).
    """
    by = list(by)
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_freq"))
    return weighted_median(hist, value, "_freq", by, alias=alias, max_alias=max_alias,
                           partitions=partitions)


def weighted_median(
    hist: DataFrame, value: str, weight: str, by: Sequence[str] = (), *, alias: str = "median",
    max_alias: str | None = None, partitions: int | None = None,
) -> DataFrame:
    """Exact median from a histogram of distinct non-NULL values and their frequencies."""
    by = list(by)
    hist = hist.where(F.col(value).isNotNull() & (F.col(weight) > 0)).select(*by, value, weight)
    ranked = running_total(hist, [value], weight, by, total="_n", partitions=partitions)
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1

    def holds(k: Column) -> Column:
        return (F.col("cum_before") < k) & (k <= F.col("cum_through"))

    last = F.col("cum_through") == F.col("_n")
    picked = ranked.where(holds(lo_rank) | holds(hi_rank) | last).select(
        *by,
        F.when(holds(lo_rank), F.col(value)).alias("_lo"),
        F.when(holds(hi_rank), F.col(value)).alias("_hi"),
        F.when(last, F.col(value)).alias("_last"),
    )
    aggs = [((F.max("_lo").cast("double") + F.max("_hi").cast("double")) / 2).alias(alias)]
    if max_alias:
        aggs.append(F.max("_last").alias(max_alias))
    return picked.groupBy(*by).agg(*aggs)
