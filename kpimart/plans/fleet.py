"""Fleet reports over a folder holding the raw source tables.

Each function reads `vehicle_availability` and `vehicle_utilization` from
`folder`, builds the vehicle fact lazily and returns a lazy DataFrame; the
caller decides when to run it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpimart import config
from kpimart.operators import dimensions, fleet_kpis, joins
from kpimart.sources import tables
from kpimart.sources.workspace import fresh_folder, stored


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return joins.vehicle_rows(tables.availability(spark, folder), tables.utilization(spark, folder))


def _targets(spark: SparkSession) -> DataFrame:
    return dimensions.class_targets(spark)


def staged_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Availability rows with the integer unit key and signed fleet age."""
    return joins.stage_availability(tables.availability(spark, folder))


def staged_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization rows with the integer unit key."""
    return joins.stage_utilization(tables.utilization(spark, folder))


def division_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed division names from owner and using roles, densely keyed."""
    return dimensions.division_dimension([
        tables.availability(spark, folder).select("OWNER_DIVISION"),
        tables.utilization(spark, folder).select("REF_USING_DIV"),
    ])


def vehicle_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact as Parquet and return it: every availability row anchored to utilization, with division keys."""
    return stored(joins.vehicle_fact(
        tables.availability(spark, folder), tables.utilization(spark, folder),
        # Stored first, so that Spark knows how small it is and broadcasts it.
        stored(division_dimension(spark, folder), "divisions"),
    ), "vehicle-fact")


def unmatched_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Write the utilization rows that match no availability row to a quarantine table and return it."""
    return stored(joins.unmatched_rows(
        staged_utilization(spark, folder), staged_availability(spark, folder), joins.UNIT_KEY
    ), "unmatched-utilization")


def availability_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset class: pooled availability against its target."""
    return fleet_kpis.rate_vs_target(_fact(spark, folder), _targets(spark))


def availability_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner division: pooled availability, worst first."""
    return fleet_kpis.availability_by_division(_fact(spark, folder))


def exception_list(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles strictly below their class target, worst first."""
    return fleet_kpis.exception_list(_fact(spark, folder), _targets(spark))


def disposal_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Below-target vehicles that are also underutilized."""
    return fleet_kpis.disposal_screen(_fact(spark, folder), _targets(spark))


def exception_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of below-target vehicles and disposal candidates."""
    return fleet_kpis.exception_counts(_fact(spark, folder), _targets(spark))


def underutilization_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Per using division over matched vehicles: underutilized and specialized shares."""
    return fleet_kpis.underutilization_by_division(_fact(spark, folder))


def overall_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled fleet availability with rated and unrated counts."""
    return fleet_kpis.pooled_rate(_fact(spark, folder))


def mean_of_class_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of per-unit-type mean availability."""
    return fleet_kpis.mean_of_group_means(_fact(spark, folder))


def matched_underutilization_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Underutilized share over matched vehicles."""
    return fleet_kpis.matched_flag_rate(_fact(spark, folder))


def blended_target_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner division: pooled availability against the blended class target."""
    return fleet_kpis.blended_target_gap(_fact(spark, folder), _targets(spark))


def target_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset class labelled below, or at or above, its target."""
    return fleet_kpis.target_status(availability_by_class(spark, folder))


def sliced_availability(
    spark: SparkSession, folder: str, *, divisions: Sequence[str] = (), role: str = "owner",
    classes: Sequence[str] = (),
) -> DataFrame:
    """Pooled availability under division and class slicers (empty: everything)."""
    return fleet_kpis.sliced_availability(
        _fact(spark, folder), _targets(spark), divisions=divisions, role=role, classes=classes
    )


def raw_underutilization_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Underutilized share over all raw utilization rows, before any join."""
    label = F.col("UTILIZATION")
    return tables.utilization(spark, folder).agg(
        F.count_if(label == config.UNDERUTILIZED).alias("underutilized_count"),
        F.count(F.lit(1)).alias("underutilized_total"),
        F.try_divide(F.count_if(label == config.UNDERUTILIZED).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("underutilized_rate"),
    )


def availability_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled availability per five-year age band against the fleet average, to find ageing segments."""
    return fleet_kpis.availability_by_age_band(_fact(spark, folder))


def underutilization_by_specialized(spark: SparkSession, folder: str) -> DataFrame:
    """Underutilized share of specialized and of other vehicles, per using division."""
    return fleet_kpis.underutilization_by_specialized(_fact(spark, folder))


def availability_by_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Availability of underutilized vehicles beside that of well-used ones."""
    return fleet_kpis.availability_by_utilization(_fact(spark, folder), _targets(spark))


def rightsizing_review(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the vehicles to discuss as a list at `out`, and return the figures per using division."""
    candidates = fleet_kpis.rightsizing_candidates(_fact(spark, folder), _targets(spark))
    candidates.write.mode("overwrite").parquet(out or fresh_folder(spark, "rightsizing-candidates"))
    return fleet_kpis.rightsizing_review(_fact(spark, folder), _targets(spark))
