"""Dimension builders: class targets, conformed division names, date and time spines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpimart import config
from kpimart.functions import columns as C
from kpimart.operators.ordering import dense_key

TARGET_SCHEMA = T.StructType([
    T.StructField("unit_type", T.StringType(), False),
    T.StructField("class_label", T.StringType(), False),
    T.StructField("target", T.IntegerType(), False),
])


def class_targets(
    spark: SparkSession, targets: Sequence[tuple[str, str, int]] = config.CLASS_TARGETS
) -> DataFrame:
    """The unit type -> class label -> target percent lookup.

    A label without a target is rejected, since every class must be measurable.
    """
    for unit_type, label, target in targets:
        if unit_type is None or label is None or target is None:
            raise ValueError(f"incomplete class target entry: {(unit_type, label, target)}")
    # Spark does not know the size of local rows; without the hint it may send a fact to the driver to join them.
    return F.broadcast(spark.createDataFrame([tuple(t) for t in targets], TARGET_SCHEMA))


def division_dimension(
    names: Iterable[Column | DataFrame],
    *,
    key: str = "division_key",
    name: str = "division_name",
    partitions: int | None = None,
) -> DataFrame:
    """Conformed dimension over one or more name columns.

    Each input is a one-column DataFrame of raw names. Names are normalised,
    NULLs dropped, the union deduplicated (with a partial aggregation before
    the shuffle) and keyed densely from 1 in code-point order of the name.
    """
    parts = [df.select(C.normalize_name(df.columns[0]).alias(name)) for df in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    distinct = union.where(F.col(name).isNotNull()).distinct()
    return dense_key(distinct, [name], key, partitions=partitions).select(key, name)


def date_spine(
    spark: SparkSession, start: str = config.DATE_SPINE[0], end: str = config.DATE_SPINE[1]
) -> DataFrame:
    """Every day from start to end inclusive, with calendar attributes."""
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    days = (last - first).days + 1
    d = F.col("date_key")
    return (
        spark.range(0, days)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_key"))
        .select(
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            C.month_name(d).alias("month_name"),
            F.dayofmonth(d).alias("day"),
            C.day_name(d).alias("day_of_week"),
            C.is_weekend(d).alias("is_weekend"),
            F.quarter(d).alias("quarter"),
        )
    )


def time_spine(spark: SparkSession, minutes: int = config.SLOT_MINUTES) -> DataFrame:
    """One row per slot of the day, keyed from 1 at 00:00."""
    if 1440 % minutes:
        raise ValueError("slot width must divide a day")
    offset = F.col("id") * minutes
    hour = (offset / 60).cast("int")
    minute = (offset % 60).cast("int")
    return spark.range(0, 1440 // minutes).select(
        (F.col("id") + 1).cast("long").alias("time_key"),
        F.format_string("%02d:%02d:00", hour, minute).alias("time_of_day"),
        hour.alias("hour"),
        minute.alias("minute"),
    )
