"""Staging and the joins of the vehicle model.

The vehicle fact is anchored on availability: every availability row appears
once per matching utilization row, or once with NULL utilization columns.
Unit numbers that do not parse give a NULL key, which never matches; such
rows are spread over many shuffle partitions by a deterministic salt so that
a large share of NULL keys cannot pile up in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpimart import config
from kpimart.functions import columns as C

UNIT_KEY = "unit_key_int"

# Utilization columns carried onto the vehicle fact, with their fact names.
UTILIZATION_CARRY = {
    "UTILIZATION": "UTILIZATION",
    "SPECIALIZED_UNITS": "specialized_units",
    "REF_USING_DIV": "REF_USING_DIV",
}


def stage_availability(df: DataFrame, reference_year: int = config.REFERENCE_YEAR) -> DataFrame:
    """All availability rows and columns, plus the integer unit key and signed age."""
    return df.withColumns({
        UNIT_KEY: C.unit_key("UNIT_NO"),
        "fleet_age": C.fleet_age("YEAR", reference_year),
    })


def stage_utilization(df: DataFrame) -> DataFrame:
    """All utilization rows and columns, plus the integer unit key; labels untouched."""
    return df.withColumn(UNIT_KEY, C.unit_key("UNIT_NO"))


def _join_key(df: DataFrame, key: str, spread_by: Sequence[str] | None) -> Column:
    """The key, or for a NULL key a negative number that hashes the row.

    Parsed unit numbers are never negative, so the stand-in matches nothing and
    rows without a key are dealt over all shuffle partitions. The hash covers
    `spread_by` (by default the row id `_id` when present, else every column),
    so a retried task puts each row in the same place.
    """
    cols = list(spread_by) if spread_by else (["_id"] if "_id" in df.columns else df.columns)
    return F.coalesce(F.col(key), -1 - F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(2**31)))


def anchored_join(
    anchor: DataFrame, other: DataFrame, key: str, carry: Mapping[str, str],
    *, spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left join on a non-negative key, keeping every anchor row and adding `carry` columns.

    One output row per matching `other` row, or one row with NULLs; NULL keys
    never match. The output has the anchor's columns in order, then the carried
    columns under their new names.
    """
    right = other.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_right_key"), *[F.col(src).alias(dst) for src, dst in carry.items()])
    left = anchor.withColumn("_left_key", _join_key(anchor, key, spread_by))
    joined = left.join(right, left["_left_key"] == right["_right_key"], "left")
    return joined.select(*[left[c] for c in anchor.columns], *[right[d] for d in carry.values()])


def unmatched_rows(
    other: DataFrame, anchor: DataFrame, key: str, *, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Rows of `other` whose key is NULL or equals no anchor key (columns unchanged)."""
    # Keys take little space in files but much in memory, so Spark would still send millions of them to every task.
    right = anchor.where(F.col(key).isNotNull()).select(F.col(key).alias("_anchor_key")).hint("merge")
    left = other.withColumn("_left_key", _join_key(other, key, spread_by))
    return left.join(right, left["_left_key"] == right["_anchor_key"], "left_anti").select(*other.columns)


def role_keys(
    fact: DataFrame,
    dim: DataFrame,
    roles: Mapping[str, str],
    *,
    key: str = "division_key",
    name: str = "division_name",
) -> DataFrame:
    """Resolve one dimension in several roles by normalised name.

    `roles` maps a raw name column of the fact to the key column to add. A NULL or
    unknown name gives a NULL key; fact rows are never dropped or repeated
    (dimension names are unique).
    """
    out = fact
    for name_col, key_col in roles.items():
        probe = f"_{key_col}_name"
        lookup = dim.select(F.col(name).alias(probe), F.col(key).alias(key_col))
        out = out.join(lookup, C.normalize_name(out[name_col]) == lookup[probe], "left").drop(probe)
    return out


def attach_targets(
    df: DataFrame,
    targets: DataFrame,
    *,
    type_col: str = "UNIT_TYPE",
    label: str = "class_label",
    target: str = "target",
) -> DataFrame:
    """Inner join to the class target lookup on the exact unit type.

    Unknown and NULL types drop out.
    """
    lookup = targets.select(
        F.col("unit_type").alias("_target_type"),
        F.col("class_label").alias(label),
        F.col("target").alias(target),
    )
    return df.join(lookup, df[type_col] == lookup["_target_type"], "inner").drop("_target_type")


def join_by_role(
    fact: DataFrame, dim: DataFrame, role_key: str, *, key: str = "division_key",
    name: str = "division_name", alias: str,
) -> DataFrame:
    """Inner join from a fact to a stored dimension through one role key."""
    lookup = dim.select(F.col(key).alias("_role_key"), F.col(name).alias(alias))
    return fact.join(lookup, fact[role_key] == lookup["_role_key"], "inner").drop("_role_key")


def vehicle_rows(availability: DataFrame, utilization: DataFrame,
                 reference_year: int = config.REFERENCE_YEAR) -> DataFrame:
    """The vehicle fact without division keys: staged availability anchored to utilization."""
    return anchored_join(
        stage_availability(availability, reference_year),
        stage_utilization(utilization),
        UNIT_KEY,
        UTILIZATION_CARRY,
    )


def vehicle_fact(availability: DataFrame, utilization: DataFrame, divisions: DataFrame,
                 reference_year: int = config.REFERENCE_YEAR) -> DataFrame:
    """The full vehicle fact with owner and using division keys."""
    return role_keys(
        vehicle_rows(availability, utilization, reference_year),
        divisions,
        {"OWNER_DIVISION": "owner_division_key", "REF_USING_DIV": "using_division_key"},
    )
