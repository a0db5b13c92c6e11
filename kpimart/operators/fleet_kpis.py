"""Availability and utilization KPIs over the vehicle fact.

Rates are pooled over rows: a NULL rate is excluded from both numerator and
denominator, a real 0.0 counts. "Below target" is strictly `rate < target/100`
with the row's own class. Every operator is one aggregation with a partial
(map-side) step, so a division or class holding a large share of the fleet is
pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpimart import config
from kpimart.functions import columns as C
from kpimart.operators.joins import attach_targets

RATE = "AVAILABILITY_YTD"


def _below(rate: Column, target: Column) -> Column:
    return rate < target / F.lit(100.0)


def _gap(rate: Column, target: Column) -> Column:
    return rate - target / F.lit(100.0)


def rate_vs_target(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Per asset class: pooled rate, target, signed gap, rated and below-target counts.

    Ordered worst gap first, then class label.
    """
    r = F.col(rate)
    joined = attach_targets(fact, targets)
    agg = joined.groupBy(F.col("class_label").alias("asset_class"), "target").agg(
        F.avg(r).alias("availability_rate"),
        F.count(r).alias("rated_n"),
        F.count_if(_below(r, F.col("target"))).alias("below_target_n"),
    )
    return agg.select(
        "asset_class", "target", "availability_rate",
        _gap(F.col("availability_rate"), F.col("target")).alias("gap_to_target"),
        "rated_n", "below_target_n",
    ).orderBy(F.asc_nulls_last("gap_to_target"), "asset_class")


def rate_by_name(
    fact: DataFrame, name: Column, alias: str, *, rate: str = RATE
) -> DataFrame:
    """Per (normalised) name: pooled rate, rated and total rows; NULL names left out.

    A group without any rated row stays, with a NULL rate. Ordered by rate
    ascending with NULL last, then name.
    """
    r = F.col(rate)
    return (
        fact.where(name.isNotNull())
        .groupBy(name.alias(alias))
        .agg(F.avg(r).alias("availability_rate"), F.count(r).alias("rated_n"),
             F.count(F.lit(1)).alias("fleet_n"))
        .orderBy(F.asc_nulls_last("availability_rate"), alias)
    )


def availability_by_division(fact: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Pooled availability per normalised owner division, worst first."""
    return rate_by_name(fact, C.normalize_name("OWNER_DIVISION"), "owner_division", rate=rate)


def exception_rows(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Vehicles strictly below their class target, with gap and disposal flag (unsorted).

    The flag is a plain equality, so it is NULL (not false) for a vehicle with
    no utilization label.
    """
    r = F.col(rate)
    joined = attach_targets(fact, targets).where(_below(r, F.col("target")))
    return joined.select(
        F.col("UNIT_NO").alias("unit_no"),
        F.col("UNIT_TYPE").alias("unit_type"),
        F.col("class_label").alias("asset_class"),
        r.alias("availability_ytd"),
        F.col("target"),
        _gap(r, F.col("target")).alias("gap_to_target"),
        F.col("UTILIZATION").alias("utilization"),
        (F.col("UTILIZATION") == F.lit(config.UNDERUTILIZED)).alias("disposal_candidate"),
    )


def exception_list(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Below-target vehicles, worst gap first, then unit number."""
    return exception_rows(fact, targets, rate=rate).orderBy(
        F.asc_nulls_last("gap_to_target"), "unit_no"
    )


def disposal_screen(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Below-target vehicles that are also labelled underutilized."""
    return exception_rows(fact, targets, rate=rate).where(F.col("disposal_candidate"))


def exception_counts(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """One row: number below target and number of disposal candidates among them."""
    return exception_rows(fact, targets, rate=rate).agg(
        F.count(F.lit(1)).alias("below_target_n"),
        F.count_if(F.col("disposal_candidate")).alias("disposal_candidate_n"),
    )


def underutilization_by_division(fact: DataFrame) -> DataFrame:
    """Per normalised using division over matched rows: count, underutilized share and
    count, specialized share. Off-set labels count in the denominators only.
    """
    label = F.col("UTILIZATION")
    spec = F.col("specialized_units")
    matched = fact.where(label.isNotNull() & F.col("REF_USING_DIV").isNotNull())
    return (
        matched.groupBy(C.normalize_name("REF_USING_DIV").alias("using_division"))
        .agg(
            F.count(F.lit(1)).alias("light_duty_n"),
            F.avg(F.when(label == config.UNDERUTILIZED, 1.0).otherwise(0.0)).alias("underutilization_rate"),
            F.count_if(label == config.UNDERUTILIZED).alias("underutilized_n"),
            F.avg(F.when(spec == config.SPECIALIZED_YES, 1.0).otherwise(0.0)).alias("specialized_share"),
        )
        .orderBy(F.desc_nulls_last("underutilization_rate"), "using_division")
    )


def pooled_rate(fact: DataFrame, *, rate: str = RATE) -> DataFrame:
    """One row: mean of non-NULL rates, with rated and unrated counts."""
    r = F.col(rate)
    return fact.agg(
        F.avg(r).alias("availability_rate"),
        F.count(r).alias("availability_nonnull_n"),
        (F.count(F.lit(1)) - F.count(r)).alias("availability_null_n"),
    )


def mean_of_group_means(
    fact: DataFrame, *, rate: str = RATE, group: str = "UNIT_TYPE",
    decimals: int = config.MEAN_OF_MEANS_DECIMALS,
) -> DataFrame:
    """One row: unweighted mean of per-group means, rounded; groups without a mean skipped."""
    means = fact.groupBy(group).agg(F.avg(rate).alias("_group_mean"))
    return means.agg(F.round(F.avg("_group_mean"), decimals).alias("mean_of_class_means"))


def matched_flag_rate(fact: DataFrame) -> DataFrame:
    """One row: underutilized share over matched rows, and that denominator."""
    label = F.col("UTILIZATION")
    return fact.agg(
        F.try_divide(F.count_if(label == config.UNDERUTILIZED).cast("double"),
                     F.count(label).cast("double")).alias("overall_underutilization_rate"),
        F.count(label).alias("light_duty_matched_n"),
    )


def blended_target_gap(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Per normalised owner division: pooled rate, mean target of the unit types
    present, and the signed gap.

    Pre-aggregated per (division, unit type) first, so the second step sees one
    row per type in each division.
    """
    owner = C.normalize_name("OWNER_DIVISION")
    by_type = (
        fact.where(owner.isNotNull())
        .groupBy(owner.alias("owner_division"), "UNIT_TYPE")
        .agg(F.sum(rate).alias("_sum"), F.count(rate).alias("_n"))
    )
    lookup = targets.select(F.col("unit_type").alias("_target_type"), F.col("target").alias("_target"))
    typed = by_type.join(lookup, by_type["UNIT_TYPE"] == lookup["_target_type"], "left")
    agg = typed.groupBy("owner_division").agg(
        F.try_divide(F.sum("_sum"), F.sum("_n").cast("double")).alias("availability_rate"),
        F.avg(F.col("_target").cast("double")).alias("blended_target"),
    )
    return agg.select(
        "owner_division", "availability_rate", "blended_target",
        (F.col("availability_rate") - F.col("blended_target") / 100.0).alias("gap_to_target"),
    )


def sliced_availability(
    fact: DataFrame,
    targets: DataFrame,
    *,
    divisions: Sequence[str] = (),
    role: str = "owner",
    classes: Sequence[str] = (),
    rate: str = RATE,
) -> DataFrame:
    """Pooled availability under division (owner or using role) and class filters.

    Only filters that reach the vehicle fact are parameters here; year, season
    and daypart slicers do not apply to vehicles.
    """
    if role not in ("owner", "using"):
        raise ValueError("role must be 'owner' or 'using'")
    kept = fact
    if divisions:
        col = "OWNER_DIVISION" if role == "owner" else "REF_USING_DIV"
        kept = kept.where(C.normalize_name(col).isin(list(divisions)))
    if classes:
        labels = targets.where(F.col("class_label").isin(list(classes))).select(
            F.col("unit_type").alias("_target_type"))
        kept = kept.join(labels, kept["UNIT_TYPE"] == labels["_target_type"], "left_semi")
    r = F.col(rate)
    return kept.agg(
        F.avg(r).alias("availability_rate"),
        F.count(r).alias("rated_n"),
        F.count(F.lit(1)).alias("fleet_n"),
    )


def target_status(by_class: DataFrame) -> DataFrame:
    """Label each class from its signed gap; a NULL gap stays NULL."""
    gap = F.col("gap_to_target")
    return by_class.select(
        "asset_class", "gap_to_target",
        F.when(gap < 0, "Below target").when(gap >= 0, "At or above target").alias("status"),
    )


def availability_by_age_band(fact: DataFrame, *, years: int = 5, rate: str = RATE) -> DataFrame:
    """Per band of `years` fleet ages: pooled availability and its signed gap to the whole fleet.

    Vehicles without a model year form a band with NULL bounds.
    """
    bands = fact.groupBy((F.floor(F.col("fleet_age") / years) * years).cast("int").alias("age_from")).agg(
        F.sum(rate).alias("_sum"), F.count(rate).alias("rated_n"), F.count(F.lit(1)).alias("fleet_n"))
    # There are only as many bands as ages, so this window stays small.
    fleet = Window.partitionBy()
    pooled = F.try_divide(F.sum("_sum").over(fleet), F.sum("rated_n").over(fleet).cast("double"))
    own = F.try_divide(F.col("_sum"), F.col("rated_n").cast("double"))
    return bands.select(
        "age_from", (F.col("age_from") + years - 1).alias("age_to"), own.alias("availability_rate"),
        (own - pooled).alias("gap_to_fleet"), "rated_n", "fleet_n")


def underutilization_by_specialized(fact: DataFrame) -> DataFrame:
    """Per using division and specialized flag, over matched vehicles: count and underutilized share."""
    matched = fact.where(F.col("UTILIZATION").isNotNull() & F.col("REF_USING_DIV").isNotNull())
    per = matched.groupBy(C.normalize_name("REF_USING_DIV").alias("using_division"), "specialized_units").agg(
        F.count(F.lit(1)).alias("vehicles_n"), F.count_if(F.col("UTILIZATION") == "Underutilized").alias("underutilized_n"))
    return per.withColumn("underutilization_rate", F.col("underutilized_n") / F.col("vehicles_n"))


def _labelled(fact: DataFrame, targets: DataFrame, rate: str) -> DataFrame:
    """Rows with a utilization label, each with `_below`: strictly below its class target, false without one."""
    lookup = targets.select(F.col("unit_type").alias("_type"), F.col("target").alias("_target"))
    labelled = fact.where(F.col("UTILIZATION").isNotNull())
    return labelled.join(lookup, F.col("UNIT_TYPE") == F.col("_type"), "left").withColumn(
        "_below", F.coalesce(_below(F.col(rate), F.col("_target")), F.lit(False)))


def availability_by_utilization(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Per utilization label as stored: vehicles, rated ones, pooled availability, and how many miss their target."""
    return _labelled(fact, targets, rate).groupBy(F.col("UTILIZATION").alias("utilization")).agg(
        F.count(F.lit(1)).alias("vehicles_n"), F.count(rate).alias("rated_n"), F.avg(rate).alias("availability_rate"),
        F.count_if("_below").alias("below_target_n"))


def rightsizing_candidates(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Underutilized vehicles below their class target, each with its using division."""
    return _labelled(fact, targets, rate).where(F.col("_below") & (F.col("UTILIZATION") == config.UNDERUTILIZED)).select(
        C.normalize_name("REF_USING_DIV").alias("using_division"), F.col("UNIT_NO").alias("unit_no"),
        F.col("UNIT_TYPE").alias("unit_type"), F.col(rate).alias("availability_ytd"), F.col("_target").alias("target"))


def rightsizing_review(fact: DataFrame, targets: DataFrame, *, rate: str = RATE) -> DataFrame:
    """Per using division: underutilized share, whether it exceeds the whole fleet's, and disposal candidates.

    Vehicles without a using division form a row of their own.
    """
    under = F.col("UTILIZATION") == config.UNDERUTILIZED
    per = _labelled(fact, targets, rate).groupBy(C.normalize_name("REF_USING_DIV").alias("using_division")).agg(
        F.count(F.lit(1)).alias("vehicles_n"), F.count_if(under).alias("underutilized_n"),
        F.count_if(under & F.col("_below")).alias("disposal_candidate_n"))
    # One row per division, so this window stays small.
    fleet = Window.partitionBy()
    own = F.col("underutilized_n") / F.col("vehicles_n")
    return per.select(
        "using_division", "vehicles_n", "underutilized_n", own.alias("underutilization_rate"),
        (own > F.sum("underutilized_n").over(fleet) / F.sum("vehicles_n").over(fleet)).alias("above_fleet_average"), "disposal_candidate_n")
