"""Data-quality reports: contracts, gates, integrity checks and profiles.

Each function reads the raw sources from `folder` and returns a small report
DataFrame. With `enforce`, a check runs its report and raises `ContractError`
naming every failure, for use as a gate inside a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpimart import config
from kpimart.operators import checks, dimensions, ferry_kpis, joins, profiling, scorecard
from kpimart.operators.combine import one_row
from kpimart.plans import fleet
from kpimart.sources import files, tables
from kpimart.sources.workspace import fresh_folder, stored

# Declared columns of the raw sources: (column, kind, nullable).
DECLARED_COLUMNS: dict[str, tuple[tuple[str, str, bool], ...]] = {
    config.AVAILABILITY: (
        ("UNIT_NO", "string", False),
        ("AVAILABILITY_YTD", "floating", True),
        ("CATEGORY_CLASS", "string", False),
    ),
    config.UTILIZATION: (
        ("UNIT_NO", "string", False),
        ("UTILIZATION", "string", False),
        ("SPECIALIZED_UNITS", "string", False),
    ),
    config.FERRY: (
        ("ts", "timestamp", False),
        ("sales_count", "integer", False),
        ("redemption_count", "integer", False),
    ),
}

VALUE_SETS = {
    "UTILIZATION": config.UTILIZATION_LABELS,
    "SPECIALIZED_UNITS": config.SPECIALIZED_LABELS,
}


def _gate(report: DataFrame, enforce: bool, subject: list[str], what: str) -> DataFrame:
    return checks.enforce(report, subject, what) if enforce else report


def schema_contract_check(spark: SparkSession, folder: str, *, enforce: bool = False) -> DataFrame:
    """Declared columns of each source: present, of the declared kind, non-NULL if required."""
    report = checks.schema_contract(tables.read_sources(spark, folder), DECLARED_COLUMNS)
    return _gate(report, enforce, ["table_name", "column_name"], "schema contract")


def range_contract_check(spark: SparkSession, folder: str, *, enforce: bool = False) -> DataFrame:
    """Non-NULL availability rates lie in [0, 1]."""
    report = checks.range_contract(tables.availability(spark, folder), "AVAILABILITY_YTD", 0.0, 1.0)
    return _gate(report, enforce, ["out_of_range_n"], "availability range: rows outside")


def value_set_contract_check(spark: SparkSession, folder: str, *, enforce: bool = False) -> DataFrame:
    """Utilization labels and specialized flags lie in their closed sets."""
    report = checks.value_set_contract(tables.utilization(spark, folder), VALUE_SETS)
    return _gate(report, enforce, ["column_name"], "value-set contract")


def row_count_gate(spark: SparkSession, folder: str, expected: Mapping[str, int]) -> DataFrame:
    """Each source table's row count; raises and names every table whose count is not the expected one."""
    report = checks.row_count_gate(tables.read_sources(spark, folder), expected)
    return checks.enforce(report, ["table_name"], "row-count gate")


def calendar_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension has every day once and covers every dated ferry row."""
    return checks.calendar_gaps(dimensions.date_spine(spark), tables.ferry(spark, folder))


def unit_number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Unit numbers that several rows of one fleet source share; these multiply vehicles in the join."""
    return checks.shared_keys({
        config.AVAILABILITY: tables.availability(spark, folder),
        config.UTILIZATION: tables.utilization(spark, folder),
    })


def vehicle_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched vehicles whose model year, make or model differ between the sources: perhaps false matches."""
    return checks.attribute_conflicts(tables.availability(spark, folder), tables.utilization(spark, folder))


def fact_unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """One vehicle-fact row per availability row, with unique non-NULL unit numbers."""
    a = tables.availability(spark, folder)
    fact = joins.vehicle_rows(a, tables.utilization(spark, folder))
    return checks.unique_key_check(fact, a)


def join_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Matched plus unmatched utilization rows against the utilization source."""
    u = tables.utilization(spark, folder)
    fact = joins.vehicle_rows(tables.availability(spark, folder), u)
    return checks.join_reconciliation(fact, fleet.unmatched_utilization(spark, folder), u)


def unit_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Unit numbers that do not parse and that keep a leading zero, per source."""
    return checks.key_audit({
        config.AVAILABILITY: tables.availability(spark, folder),
        config.UTILIZATION: tables.utilization(spark, folder),
    })


def derived_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ferry slot and gap against their formulas, read back from the written fact."""
    fact = ferry_kpis.event_fact(tables.ferry(spark, folder))
    written = stored(fact.select("ts", "ts_15", "sales_count", "redemption_count", "sales_redemption_gap"), "event-fact")
    return checks.derived_column_check(written)


def period_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly trend rows cover exactly the complete years that have data."""
    f = tables.ferry(spark, folder)
    return checks.period_coverage(f, ferry_kpis.year_over_year(f), config.COMPLETE_YEARS)


def kpi_scorecard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the scorecard of headline fleet and ferry figures as one JSON document and return its row.

    The joined vehicle columns are written once and every figure reads that copy.
    """
    fact = joins.vehicle_rows(tables.availability(spark, folder), tables.utilization(spark, folder))
    needed = stored(fact.select("UNIT_NO", "UNIT_TYPE", "AVAILABILITY_YTD", "UTILIZATION"), "scorecard-fact")
    card = stored(scorecard.kpi_scorecard(needed, dimensions.class_targets(spark), tables.ferry(spark, folder)), "scorecard")
    files.write_json_document(card, out or fresh_folder(spark, "scorecard-document"))
    return card


def kpi_invariant_check(spark: SparkSession, folder: str, expected_max_sales: int) -> DataFrame:
    """Headline invariants over the scorecard."""
    return checks.kpi_invariants(kpi_scorecard(spark, folder), expected_max_sales)


def snapshot_drift_check(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Compare a stored scorecard document with the live scorecard, per metric.

    Without `snapshot`, a first run stores its document, and the live scorecard
    is computed anew.
    """
    if snapshot is None:
        snapshot = fresh_folder(spark, "scorecard-snapshot")
        kpi_scorecard(spark, folder, snapshot)
    live = kpi_scorecard(spark, folder)
    return scorecard.drift(files.read_json_document(spark, snapshot, live.schema), live)


def source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return tables.read_sources(spark, folder)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source table."""
    return profiling.table_row_counts(source_tables(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and non-NULL counts and NULL fraction per source column."""
    return profiling.null_profile(source_tables(spark, folder))


def value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of the availability rate, model year and ferry time."""
    return profiling.value_ranges(tables.availability(spark, folder), tables.ferry(spark, folder))


def skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median against maximum of each ferry count column."""
    return profiling.skew_profile(tables.ferry(spark, folder))


def domain_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct counts of raw division, class and status values."""
    return profiling.domain_cardinality(tables.availability(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column summary of every source table."""
    return profiling.column_summary(source_tables(spark, folder))


def division_name_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised owner and using division names present on each side."""
    return profiling.name_reconciliation({
        "owner": tables.availability(spark, folder).select("OWNER_DIVISION"),
        "using": tables.utilization(spark, folder).select("REF_USING_DIV"),
    })


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """One profile document over the three raw sources."""
    src = source_tables(spark, folder)
    a, u, f = src[config.AVAILABILITY], src[config.UTILIZATION], src[config.FERRY]
    rows, rate = F.count(F.lit(1)), F.col("AVAILABILITY_YTD")

    def share(part: Column) -> Column:
        return F.try_divide(part.cast("double"), rows.cast("double"))

    # All exact figures of a table come from one aggregate.
    avail = a.agg(
        rows.alias("availability_rows"),
        F.count_if(rate.isNull()).alias("availability_null_count"), F.count(rate).alias("availability_non_null"),
        F.bround(share(F.count_if(rate.isNull())), 4).alias("availability_null_pct"),
        F.min(rate).alias("availability_min"), F.max(rate).alias("availability_max"),
        F.min("YEAR").alias("year_min"), F.max("YEAR").alias("year_max"),
        F.count_distinct("OWNER_DIVISION").alias("distinct_owner_division"),
        F.count_distinct("CATEGORY_CLASS").alias("distinct_category_class"),
        F.count_distinct("STATUS_DESC").alias("distinct_status_desc"),
    )
    underutilized = F.count_if(F.col("UTILIZATION") == config.UNDERUTILIZED)
    use = u.agg(rows.alias("underutilized_total"), underutilized.alias("underutilized_count"), share(underutilized).alias("underutilized_rate"))
    tickets = f.agg(rows.alias("ferry_rows"), F.min("ts").alias("ferry_timestamp_min"), F.max("ts").alias("ferry_timestamp_max"))
    skew = profiling.skew_profile(f).agg(*[
        F.max(F.when(F.col("column_name") == column, F.col(figure))).alias(f"ferry_{short}_{figure}")
        for column, short in (("sales_count", "sales"), ("redemption_count", "redemption")) for figure in ("median", "max")])
    entry = F.struct(*[F.col(c) for c in profiling.SUMMARY_FIELDS])
    per_table = profiling.column_summary(src).groupBy("table_name").agg(F.sort_array(F.collect_list(entry)).alias("rows"))
    summaries = per_table.agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("table_name", "rows")))).alias("summaries"))
    counts = {config.AVAILABILITY: "availability_rows", config.UTILIZATION: "underutilized_total", config.FERRY: "ferry_rows"}
    return one_row([avail, use, tickets, skew, summaries]).select(
        F.create_map(*[c for name in sorted(counts) for c in (F.lit(name), F.col(counts[name]))]).alias("row_counts"),
        "availability_null_count", "availability_non_null", "availability_null_pct",
        "availability_min", "availability_max", "ferry_sales_median", "ferry_sales_max",
        "ferry_redemption_median", "ferry_redemption_max", "underutilized_count", "underutilized_total",
        "underutilized_rate", "distinct_owner_division", "distinct_category_class", "distinct_status_desc",
        "year_min", "year_max", "ferry_timestamp_min", "ferry_timestamp_max", "summaries",
    )


# Rules of the source validation: table, column, rule kind and its argument.
VALIDATION_RULES: tuple[tuple[str, str, str, object], ...] = (
    (config.AVAILABILITY, "UNIT_NO", "not_null", None),
    (config.AVAILABILITY, "CATEGORY_CLASS", "not_null", None),
    (config.AVAILABILITY, "AVAILABILITY_YTD", "in_range", (0.0, 1.0)),
    (config.UTILIZATION, "UNIT_NO", "not_null", None),
    (config.UTILIZATION, "UTILIZATION", "not_null", None),
    (config.UTILIZATION, "UTILIZATION", "in_set", config.UTILIZATION_LABELS),
    (config.UTILIZATION, "SPECIALIZED_UNITS", "not_null", None),
    (config.UTILIZATION, "SPECIALIZED_UNITS", "in_set", config.SPECIALIZED_LABELS),
    (config.FERRY, "ts", "not_null", None),
    (config.FERRY, "sales_count", "not_null", None),
    (config.FERRY, "redemption_count", "not_null", None),
)


def validation_rules(src: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule: rows breaking it; one aggregation per table."""
    frames = []
    for table in dict.fromkeys(r[0] for r in VALIDATION_RULES):
        rules = [r for r in VALIDATION_RULES if r[0] == table]
        aggs, rows = [], []
        for i, (_, col, kind, arg) in enumerate(rules):
            c = F.col(col)
            if kind == "not_null":
                bad = c.isNull()
            elif kind == "in_range":
                lo, hi = arg
                bad = c.isNotNull() & ~((c >= lo) & (c <= hi))
            else:
                bad = c.isNotNull() & ~c.isin(list(arg))
            aggs.append(F.count_if(bad).alias(f"_r{i}"))
            rows.append(f"'{col}:{kind}', _r{i}")
        long = src[table].agg(*aggs).selectExpr(f"stack({len(rows)}, {', '.join(rows)}) as (rule, failed_n)")
        frames.append(long.select(F.lit(table).alias("table_name"), "rule", "failed_n",
                                  (F.col("failed_n") == 0).alias("passed")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_profile_validate(spark: SparkSession, folder: str, *, enforce: bool = False) -> DataFrame:
    """Validate the raw sources against their rules, reporting every failed rule.

    The profile document is computed and stored beside the report in a fresh
    folder; with `enforce`, a failed rule raises after both are stored, naming
    all failed rules. Nothing is coerced or dropped.
    """
    src = source_tables(spark, folder)
    report = validation_rules(src)
    out = fresh_folder(spark, "source-profile")
    files.write_json_document(profile_report(spark, folder), f"{out}/profile")
    files.write_parquet(report, f"{out}/validation")
    return _gate(spark.read.parquet(f"{out}/validation"), enforce, ["table_name", "rule"], "source validation")
