"""The one-row KPI scorecard and its flattened metric form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpimart import config
from kpimart.operators import fleet_kpis
from kpimart.operators.combine import one_row
from kpimart.operators.ordering import weighted_median
from kpimart.sources.workspace import stored

SCORECARD_COLUMNS = (
    "overall_availability_rate", "mean_of_class_means", "availability_nonnull_n",
    "availability_null_n", "availability_by_class", "overall_underutilization_rate",
    "light_duty_matched_n", "disposal_candidate_n", "ferry_lifetime_sales",
    "ferry_lifetime_redemptions", "ferry_sales_max", "ferry_sales_median",
    "ferry_complete_years", "ferry_sales_2019", "ferry_sales_2020",
)


def ferry_scalars(
    ferry: DataFrame, years: Sequence[int] = config.PERIOD_YEARS,
    complete: tuple[int, int] = config.COMPLETE_YEARS,
) -> DataFrame:
    """One row of ferry figures from a single scan.

    The scan is reduced to a histogram keyed by the sales value that also
    carries redemption and per-year sales sums; lifetime totals, period sums,
    the maximum and the exact median all come from that histogram. It is stored,
    since each of them would otherwise scan the tickets again.
    """
    sales, red, ts = F.col("sales_count"), F.col("redemption_count"), F.col("ts")
    hist = stored(ferry.groupBy("sales_count").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(red).alias("_red"),
        *[F.sum(F.when(F.year(ts) == y, sales)).alias(f"_y{y}") for y in years],
    ), "sales-histogram")
    totals = hist.agg(
        F.sum(F.col("sales_count") * F.col("_rows")).alias("ferry_lifetime_sales"),
        F.sum("_red").alias("ferry_lifetime_redemptions"),
        *[F.sum(f"_y{y}").alias(f"ferry_sales_{y}") for y in years],
    )
    med = weighted_median(hist, "sales_count", "_rows", alias="ferry_sales_median",
                          max_alias="ferry_sales_max")
    bounds = totals.select(F.array(F.lit(complete[0]), F.lit(complete[1])).alias("ferry_complete_years"))
    return one_row([totals, med, bounds])


def class_map(by_class: DataFrame) -> DataFrame:
    """One row: asset class -> (rate, target, gap), entries sorted by class."""
    entry = F.struct(
        F.col("asset_class"),
        F.struct(
            F.col("availability_rate"), F.col("target"), F.col("gap_to_target"),
        ).alias("v"),
    )
    return by_class.agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("availability_by_class")
    )


def kpi_scorecard(fact: DataFrame, targets: DataFrame, ferry: DataFrame) -> DataFrame:
    """The fifteen headline figures in one row; NULL values stay NULL."""
    pooled = fleet_kpis.pooled_rate(fact).withColumnRenamed("availability_rate", "overall_availability_rate")
    frames = [
        pooled,
        fleet_kpis.mean_of_group_means(fact),
        class_map(fleet_kpis.rate_vs_target(fact, targets)),
        fleet_kpis.matched_flag_rate(fact),
        fleet_kpis.exception_counts(fact, targets).select("disposal_candidate_n"),
        ferry_scalars(ferry),
    ]
    row = one_row(frames, SCORECARD_COLUMNS)
    return row.select(
        F.col("overall_availability_rate").cast("double"),
        F.col("mean_of_class_means").cast("double"),
        F.col("availability_nonnull_n").cast("bigint"),
        F.col("availability_null_n").cast("bigint"),
        "availability_by_class",
        F.col("overall_underutilization_rate").cast("double"),
        F.col("light_duty_matched_n").cast("bigint"),
        F.col("disposal_candidate_n").cast("bigint"),
        F.col("ferry_lifetime_sales").cast("bigint"),
        F.col("ferry_lifetime_redemptions").cast("bigint"),
        F.col("ferry_sales_max").cast("bigint"),
        F.col("ferry_sales_median").cast("double"),
        F.col("ferry_complete_years").cast("array<int>"),
        F.col("ferry_sales_2019").cast("bigint"),
        F.col("ferry_sales_2020").cast("bigint"),
    )


def flatten(scorecard: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Scorecard as (metric, number, text) rows, each with the columns named in `keep`.

    Class entries become `availability_by_class.<class>.<field>`; the year list
    is one text value. Floating metrics carry a double, counts and text carry
    text, so comparisons can round only what is floating.
    """
    scalar_cols = [c for c in scorecard.columns if c not in ("availability_by_class", "ferry_complete_years", *keep)]
    floating = {f.name for f in scorecard.schema.fields if f.dataType.typeName() == "double"}
    entries = [
        F.struct(F.lit(c).alias("metric"),
                 (F.col(c) if c in floating else F.lit(None)).cast("double").alias("number"),
                 (F.lit(None) if c in floating else F.col(c)).cast("string").alias("text"))
        for c in scalar_cols
    ]
    entries.append(F.struct(
        F.lit("ferry_complete_years").alias("metric"), F.lit(None).cast("double").alias("number"),
        F.to_json(F.col("ferry_complete_years")).alias("text")))
    fixed = scorecard.select(*keep, F.explode(F.array(*entries)).alias("e")).select(*keep, "e.*")
    per_class = scorecard.select(*keep, F.explode("availability_by_class").alias("k", "v")).select(
        *keep,
        F.explode(F.array(
            F.struct(F.concat(F.lit("availability_by_class."), "k", F.lit(".availability_rate")).alias("metric"),
                     F.col("v.availability_rate").cast("double").alias("number"),
                     F.lit(None).cast("string").alias("text")),
            F.struct(F.concat(F.lit("availability_by_class."), "k", F.lit(".gap_to_target")).alias("metric"),
                     F.col("v.gap_to_target").cast("double").alias("number"),
                     F.lit(None).cast("string").alias("text")),
            F.struct(F.concat(F.lit("availability_by_class."), "k", F.lit(".target")).alias("metric"),
                     F.lit(None).cast("double").alias("number"),
                     F.col("v.target").cast("string").alias("text")),
        )).alias("e")
    ).select(*keep, "e.*")
    return fixed.unionByName(per_class)


def drift(stored: DataFrame, live: DataFrame, decimals: int = 10) -> DataFrame:
    """Per metric in either scorecard: equal after rounding floats, exact otherwise.

    A metric missing on one side fails; NULL equals NULL.
    """
    s = flatten(stored).select("metric", F.col("number").alias("s_num"), F.col("text").alias("s_txt"),
                               F.lit(True).alias("_s"))
    v = flatten(live).select("metric", F.col("number").alias("l_num"), F.col("text").alias("l_txt"),
                             F.lit(True).alias("_l"))
    j = s.join(v, "metric", "full")
    same = (
        F.round(F.col("s_num"), decimals).eqNullSafe(F.round(F.col("l_num"), decimals))
        & F.col("s_txt").eqNullSafe(F.col("l_txt"))
    )
    return j.select("metric", (F.col("_s").isNotNull() & F.col("_l").isNotNull() & same).alias("passed")) \
        .orderBy("metric")
