"""Data contracts and integrity checks.

Every check returns a small report DataFrame with a `passed` column; the data
itself never leaves the cluster. `enforce` runs a report (a handful of rows)
and raises, naming every failed subject, when any row did not pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpimart.functions import columns as C
from kpimart.operators.combine import one_row


class ContractError(RuntimeError):
    """A data contract or gate failed; the message names what failed."""


def enforce(report: DataFrame, subject: Sequence[str], what: str) -> DataFrame:
    """Raise ContractError listing every subject whose row did not pass.

    Returns the report unchanged when everything passed. Only the failing
    report rows are fetched.
    """
    failed = report.where(~F.coalesce(F.col("passed"), F.lit(False))).select(*subject).collect()
    if failed:
        names = ", ".join(":".join(str(v) for v in row) for row in failed)
        raise ContractError(f"{what} failed for {names}")
    return report


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _lit_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Declared column kinds and the Spark types that satisfy them.
_KINDS: dict[str, tuple[type, ...]] = {
    "string": (T.StringType, T.CharType, T.VarcharType),
    "floating": (T.FloatType, T.DoubleType),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "timestamp": (T.TimestampType, T.TimestampNTZType),
    "date": (T.DateType,),
    "boolean": (T.BooleanType,),
}


def schema_contract(
    tables: Mapping[str, DataFrame],
    declared: Mapping[str, Sequence[tuple[str, str, bool]]],
) -> DataFrame:
    """One row per declared column: present, of the declared kind, NULLs where forbidden.

    `declared` maps a table name to (column, kind, nullable) entries. Columns
    that are not declared are ignored; nothing is coerced.
    """
    frames = []
    for table, entries in declared.items():
        df = tables[table]
        fields = {f.name: f.dataType for f in df.schema.fields}
        aggs = [F.lit(0).alias("_none")]
        rows = []
        for i, (col, kind, nullable) in enumerate(entries):
            present = col in fields
            type_ok = present and isinstance(fields[col], _KINDS[kind])
            if present and not nullable:
                aggs.append(F.count_if(F.col(f"`{col}`").isNull()).alias(f"_n{i}"))
                null_expr = f"_n{i}"
            else:
                null_expr = "CAST(0 AS BIGINT)"
            rows.append(f"{_lit_text(col)}, {str(present).lower()}, {str(type_ok).lower()}, {null_expr}")
        agg = df.agg(*aggs)
        long = agg.selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) as (column_name, present, type_ok, null_n)"
        )
        frames.append(long.select(
            F.lit(table).alias("table_name"), "column_name", "present", "type_ok",
            F.col("null_n").cast("bigint").alias("null_n"),
            (F.col("present") & F.col("type_ok") & (F.col("null_n") == 0)).alias("passed"),
        ))
    return _union(frames)


def range_contract(df: DataFrame, column: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """One row: non-NULL values checked and those outside [lo, hi] (NaN is outside)."""
    c = F.col(column)
    out = c.isNotNull() & ~((c >= lo) & (c <= hi))
    return df.agg(F.count(c).alias("checked_n"), F.count_if(out).alias("out_of_range_n")).withColumn(
        "passed", F.col("out_of_range_n") == 0)


def value_set_contract(df: DataFrame, sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per column: non-NULL values outside its closed set, and NULLs.

    Comparison is exact: case and surrounding spaces matter.
    """
    aggs, rows = [], []
    for i, (col, values) in enumerate(sets.items()):
        c = F.col(col)
        aggs += [F.count_if(c.isNotNull() & ~c.isin(list(values))).alias(f"_off{i}"),
                 F.count_if(c.isNull()).alias(f"_null{i}")]
        rows.append(f"{_lit_text(col)}, _off{i}, _null{i}")
    long = df.agg(*aggs).selectExpr(f"stack({len(rows)}, {', '.join(rows)}) as (column_name, off_set_n, null_n)")
    return long.withColumn("passed", (F.col("off_set_n") == 0) & (F.col("null_n") == 0))


def row_count_gate(tables: Mapping[str, DataFrame], expected: Mapping[str, int],
                   *, name: str = "table_name") -> DataFrame:
    """One row per table: actual rows, expected rows and whether they are equal."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias(name), "row_count",
            F.lit(int(expected[t])).cast("bigint").alias("expected"),
        ).withColumn("passed", F.col("row_count") == F.col("expected"))
        for t, df in tables.items()
    ])


def kpi_invariants(scorecard: DataFrame, expected_max_sales: int) -> DataFrame:
    """One row per headline invariant of the scorecard; a NULL operand fails."""
    rate = F.col("overall_availability_rate")
    checks: dict[str, Column] = {
        "pooled_rate_in_unit_interval": (rate >= 0) & (rate <= 1),
        "pooled_differs_from_mean_of_means": F.abs(rate - F.col("mean_of_class_means")) > 1e-9,
        "sales_2020_below_2019": F.col("ferry_sales_2020") < F.col("ferry_sales_2019"),
        "sales_max_equals_expected": F.col("ferry_sales_max") == F.lit(int(expected_max_sales)),
    }
    row = scorecard.select(*[F.coalesce(v, F.lit(False)).alias(k) for k, v in checks.items()])
    stack = ", ".join(f"{_lit_text(k)}, `{k}`" for k in checks)
    return row.selectExpr(f"stack({len(checks)}, {stack}) as (invariant, passed)")


def unique_key_check(fact: DataFrame, anchor: DataFrame, key: str = "UNIT_NO") -> DataFrame:
    """One row: fact rows, distinct non-NULL key texts, NULL keys and anchor rows.

    Passes only when all three counts agree and no key is NULL (no fan-out).
    """
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct(key).alias("distinct_keys"),
                 F.count_if(F.col(key).isNull()).alias("null_keys"))
    a = anchor.agg(F.count(F.lit(1)).alias("anchor_rows"))
    row = one_row([f, a], ["fact_rows", "distinct_keys", "null_keys", "anchor_rows"])
    return row.withColumn("passed", (F.col("fact_rows") == F.col("distinct_keys"))
                          & (F.col("distinct_keys") == F.col("anchor_rows")) & (F.col("null_keys") == 0))


def join_reconciliation(fact: DataFrame, unmatched: DataFrame, source: DataFrame,
                        label: str = "UTILIZATION") -> DataFrame:
    """One row: matched fact rows + unmatched rows against the source's rows."""
    row = one_row([
        fact.agg(F.count(label).alias("matched_n")),
        unmatched.agg(F.count(F.lit(1)).alias("unmatched_n")),
        source.agg(F.count(F.lit(1)).alias("source_n")),
    ], ["matched_n", "unmatched_n", "source_n"])
    return row.withColumn("passed", F.col("matched_n") + F.col("unmatched_n") == F.col("source_n"))


def key_audit(tables: Mapping[str, DataFrame], column: str = "UNIT_NO") -> DataFrame:
    """One row per table: rows, ids that do not parse to a key, ids with a leading zero."""
    return _union([
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(C.unit_key(column).isNull()).alias("unparsable_n"),
            F.count_if(F.col(column).startswith("0")).alias("leading_zero_n"),
        ).select(F.lit(t).alias("table_name"), "rows", "unparsable_n", "leading_zero_n")
        for t, df in tables.items()
    ])


def spine_gap_check(spine: DataFrame, column: str = "date_key") -> DataFrame:
    """One row: days from first to last inclusive against rows (a gapless spine)."""
    d = F.col(column)
    agg = spine.agg((F.datediff(F.max(d), F.min(d)) + 1).alias("span_days"),
                    F.count(F.lit(1)).alias("rows"))
    return agg.withColumn("passed", F.col("span_days") == F.col("rows"))


def calendar_gaps(dates: DataFrame, events: DataFrame, *, ts: str = "ts") -> DataFrame:
    """One row: whether a date dimension has each day of its span once and covers all dated events."""
    day = F.col("date_key")
    span = dates.agg(F.count(F.lit(1)).alias("days_n"), (F.datediff(F.max(day), F.min(day)) + 1).cast("long").alias("span_days"),
                     F.count_distinct(day).alias("_days"))
    used = events.where(F.col(ts).isNotNull()).groupBy(F.to_date(ts).alias("date_key")).agg(F.count(F.lit(1)).alias("_n"))
    uncovered = used.join(dates, "date_key", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("uncovered_n"))
    return one_row([span.withColumn("missing_n", F.col("span_days") - F.col("_days")), uncovered]).select(
        "days_n", "span_days", "missing_n", "uncovered_n",
        ((F.col("days_n") == F.col("span_days")) & (F.col("missing_n") == 0) & (F.col("uncovered_n") == 0)).alias("passed"))


def derived_column_check(event_fact: DataFrame) -> DataFrame:
    """One row: stored slot and gap against their formulas, NULL slots, negative gaps."""
    slot_bad = ~F.col("ts_15").eqNullSafe(C.time_slot("ts"))
    gap_bad = ~F.col("sales_redemption_gap").eqNullSafe(C.signed_gap("sales_count", "redemption_count"))
    agg = event_fact.agg(
        F.count_if(slot_bad).alias("ts15_mismatch_n"),
        F.count_if(gap_bad).alias("gap_mismatch_n"),
        F.count_if(F.col("ts_15").isNull()).alias("null_slot_n"),
        F.count_if(F.col("sales_redemption_gap") < 0).alias("negative_gap_n"),
    )
    return agg.withColumn("passed", (F.col("ts15_mismatch_n") == 0) & (F.col("gap_mismatch_n") == 0)
                          & (F.col("null_slot_n") == 0) & (F.col("negative_gap_n") > 0))


def period_coverage(ferry: DataFrame, trend: DataFrame, years: tuple[int, int],
                    ts: str = "ts") -> DataFrame:
    """One row: trend years outside the range, complete years with data but no trend row,
    and trend years without data.

    Both sides are reduced to their distinct years (at most one row per year)
    before the full outer join.
    """
    lo, hi = years
    data_years = (ferry.where(C.year_range(ts, lo, hi)).select(F.year(ts).alias("year")).distinct()
                  .withColumn("_data", F.lit(True)))
    all_data_years = ferry.where(F.col(ts).isNotNull()).select(F.year(ts).alias("year")).distinct() \
        .withColumn("_any", F.lit(True))
    trend_years = trend.select(F.col("year").cast("int").alias("year")).distinct().withColumn("_trend", F.lit(True))
    joined = trend_years.join(data_years, "year", "full").join(all_data_years, "year", "left")
    agg = joined.agg(
        F.count_if(F.col("_trend") & ~F.col("year").between(lo, hi)).alias("out_of_range_n"),
        F.count_if(F.col("_data") & F.col("_trend").isNull()).alias("missing_n"),
        F.count_if(F.col("_trend") & F.col("_any").isNull()).alias("extra_n"),
    )
    return agg.withColumn("passed", (F.col("out_of_range_n") == 0) & (F.col("missing_n") == 0)
                          & (F.col("extra_n") == 0))


def null_zero_preservation(raw: DataFrame, typed: DataFrame, staged: DataFrame,
                           column: str = "AVAILABILITY_YTD") -> DataFrame:
    """One row: blank and zero cells in the raw text against NULLs and zeros after the
    typed load and after staging. Passes when blanks became NULLs and zeros stayed zeros.
    """
    text = F.col(column)
    raw_row = raw.agg(
        F.count_if(text.isNull() | (F.trim(text) == "")).alias("raw_blank_n"),
        F.count_if(F.trim(text).try_cast("double") == 0.0).alias("raw_zero_n"),
    )
    typed_row = typed.agg(F.count_if(F.col(column).isNull()).alias("typed_null_n"),
                          F.count_if(F.col(column) == 0.0).alias("typed_zero_n"))
    staged_row = staged.agg(F.count_if(F.col(column).isNull()).alias("staged_null_n"))
    row = one_row([raw_row, typed_row, staged_row],
                  ["raw_blank_n", "typed_null_n", "staged_null_n", "raw_zero_n", "typed_zero_n"])
    return row.withColumn("passed", (F.col("raw_blank_n") == F.col("typed_null_n"))
                          & (F.col("typed_null_n") == F.col("staged_null_n"))
                          & (F.col("raw_zero_n") == F.col("typed_zero_n")))


def shared_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, the unit keys that more than one of its rows has, with all spellings of each.

    Keys are counted first; spellings are gathered only for the few repeated ones.
    """
    reports = []
    for name, df in sources.items():
        keyed = df.select(C.unit_key("UNIT_NO").alias("unit_key"), F.col("UNIT_NO").alias("unit_no")).where("unit_key is not null")
        repeated = keyed.groupBy("unit_key").agg(F.count(F.lit(1)).alias("rows_n")).where("rows_n > 1")
        spellings = keyed.join(repeated, "unit_key").distinct().groupBy("unit_key", "rows_n").agg(
            F.sort_array(F.collect_list("unit_no")).alias("unit_nos"))
        reports.append(spellings.select(F.lit(name).alias("table_name"), "unit_key", "rows_n", "unit_nos"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def _spelling(name: str) -> Column:
    """A make or model without the differences that case and white space make."""
    return F.upper(F.trim(F.regexp_replace(name, r"[ \t-\r]+", " ")))


def attribute_conflicts(availability: DataFrame, utilization: DataFrame) -> DataFrame:
    """One row per attribute in which two rows with the same unit key disagree.

    Model years are compared as numbers, makes and models regardless of case
    and spacing; a NULL disagrees with nothing. Values are returned as stored.
    """

    def side(df: DataFrame, prefix: str) -> DataFrame:
        seen = {"YEAR": F.col("YEAR").cast("string"), "MAKE": _spelling("MAKE"), "MODEL": _spelling("MODEL")}
        parts = [F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("stored"), value.alias("seen")) for name, value in seen.items()]
        return df.select(C.unit_key("UNIT_NO").alias("unit_key"), F.col("_id").alias(f"{prefix}_id"), F.array(*parts).alias(prefix)).where("unit_key is not null")

    pairs = side(availability, "availability").join(side(utilization, "utilization"), "unit_key")
    each = pairs.select("unit_key", "availability_id", "utilization_id", F.explode(F.arrays_zip("availability", "utilization")).alias("pair"))
    return each.where("pair.availability.seen != pair.utilization.seen").select(
        "unit_key", "availability_id", "utilization_id", F.col("pair.availability.name").alias("attribute"),
        F.col("pair.availability.stored").alias("availability_value"), F.col("pair.utilization.stored").alias("utilization_value"))
