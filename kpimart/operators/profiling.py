"""Source profiling: counts, NULLs, ranges, skew, domains and column summaries.

Each table is profiled with one wide aggregation (a single scan with a partial
step per task), then unpivoted with `stack`; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpimart import config
from kpimart.functions import columns as C
from kpimart.operators.combine import one_row
from kpimart.operators.ordering import exact_median

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

SUMMARY_FIELDS = (
    "column_name", "column_type", "min", "max", "approx_unique", "avg", "std",
    "q25", "q50", "q75", "count", "null_percentage",
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: all its rows, repeated and NULL-bearing ones included."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def null_profile(tables: Mapping[str, DataFrame], decimals: int = 4) -> DataFrame:
    """One row per (table, column): NULL and non-NULL counts and NULL fraction.

    The fraction is rounded half to even; an empty table gives NULL.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"{_sql_text(c)}, _nn{i}" for i, c in enumerate(cols))
        long = agg.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column_name, nonnull_n)")
        frames.append(long.select(
            F.lit(name).alias("table_name"),
            "column_name",
            (F.col("_rows") - F.col("nonnull_n")).alias("null_n"),
            F.col("nonnull_n"),
            F.bround(F.try_divide((F.col("_rows") - F.col("nonnull_n")).cast("double"),
                                  F.col("_rows").cast("double")), decimals).alias("null_fraction"),
        ))
    return _union(frames)


def with_null_counts(df: DataFrame) -> tuple[DataFrame, Observation]:
    """`df`, and the NULLs per column that the next write of it will have counted."""
    nulls = Observation()
    return df.observe(nulls, *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]), nulls


def value_ranges(availability: DataFrame, ferry: DataFrame) -> DataFrame:
    """One row: min and max of the availability rate, model year and ferry time."""
    a = availability.agg(
        F.min("AVAILABILITY_YTD").alias("availability_min"),
        F.max("AVAILABILITY_YTD").alias("availability_max"),
        F.min("YEAR").alias("year_min"),
        F.max("YEAR").alias("year_max"),
    )
    f = ferry.agg(F.min("ts").alias("ferry_timestamp_min"), F.max("ts").alias("ferry_timestamp_max"))
    return one_row([a, f])


def skew_profile(ferry: DataFrame, columns: Sequence[str] = ("sales_count", "redemption_count")) -> DataFrame:
    """One row per count column: exact median against maximum.

    The columns are unpivoted in one scan and reduced to per-column value
    histograms; the median is located across tasks (see `exact_median`).
    """
    cols = list(columns)
    stack = ", ".join(f"{_sql_text(c)}, `{c}`" for c in cols)
    long = ferry.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, value)")
    stats = exact_median(long, "value", ["column_name"], alias="median", max_alias="max")
    # A column without any value keeps its row, with NULL statistics.
    names = ferry.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", "median", F.col("max").cast("bigint").alias("max"))


def domain_cardinality(
    availability: DataFrame,
    columns: Mapping[str, str] = {
        "distinct_owner_division": "OWNER_DIVISION",
        "distinct_category_class": "CATEGORY_CLASS",
        "distinct_status_desc": "STATUS_DESC",
    },
) -> DataFrame:
    """One row: exact distinct counts of raw values, compared exactly as stored."""
    return availability.agg(*[F.count_distinct(src).alias(alias) for alias, src in columns.items()])


_FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Numbers in plain decimal notation, times to the second, everything else as Spark prints it."""
    if isinstance(dtype, T.TimestampNTZType | T.TimestampType):
        return C.ts_text(c)
    if isinstance(dtype, _FLOATING):
        return F.when(c.isNotNull(), F.regexp_replace(
            F.format_string("%.18f", c.cast("double")), r"(\.\d+?)0+$", "$1"))
    return c.cast("string")


def column_summary(
    tables: Mapping[str, DataFrame], *, accuracy: int = config.QUANTILE_ACCURACY, sketch_bits: int = 14
) -> DataFrame:
    """One row per (table, column): type, range as text, approximate distinct count,
    mean, sample deviation, approximate quartiles, rows and NULL percentage.

    Each table is read once by one wide aggregation whose sketches merge across
    tasks; its single row is then turned into one row per column. Means,
    deviations and quartiles exist for numeric columns only. An empty table has
    counts of 0 and no other figures.
    """
    frames = []
    for name, df in tables.items():
        figures, rows = [F.count(F.lit(1)).alias("rows")], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            number = c.cast("double") if isinstance(f.dataType, _NUMERIC) else F.lit(None).cast("double")
            figures += [
                F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
                F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(sketch_bits))).alias(f"u{i}"),
                F.avg(number).alias(f"avg{i}"), F.stddev_samp(number).alias(f"std{i}"),
                F.percentile_approx(number, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
            ]
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                _as_text(F.col(f"lo{i}"), f.dataType).alias("min"), _as_text(F.col(f"hi{i}"), f.dataType).alias("max"),
                F.coalesce(f"u{i}", F.lit(0)).cast("long").alias("approx_unique"),
                F.col(f"avg{i}").alias("avg"), F.col(f"std{i}").alias("std"),
                *[F.col(f"q{i}")[k].alias(q) for k, q in enumerate(("q25", "q50", "q75"))],
                F.col("rows").alias("count"),
                F.try_divide(100.0 * (F.col("rows") - F.col(f"n{i}")), F.col("rows").cast("double")).alias("null_percentage"),
            ))
        frames.append(df.agg(*figures).select(F.explode(F.array(*rows)).alias("c")).select(F.lit(name).alias("table_name"), "c.*"))
    return _union(frames)


def name_reconciliation(
    sides: Mapping[str, DataFrame], *, name: str = "division_name"
) -> DataFrame:
    """Per normalised name in the union of two sources: rows on each side and presence.

    `sides` maps an output prefix (`owner`, `using`) to a one-column frame of
    raw names. NULL names are left out.
    """
    tagged = _union([
        df.select(C.normalize_name(df.columns[0]).alias(name), F.lit(side).alias("_side"))
        for side, df in sides.items()
    ]).where(F.col(name).isNotNull())
    counts = [F.count_if(F.col("_side") == side).alias(f"{side}_n") for side in sides]
    agg = tagged.groupBy(name).agg(*counts)
    return agg.select(
        name, *[f"{side}_n" for side in sides],
        *[(F.col(f"{side}_n") > 0).alias(f"in_{side}") for side in sides],
    ).orderBy(name)
