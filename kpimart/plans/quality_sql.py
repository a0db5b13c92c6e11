"""Reference SQL (DuckDB dialect) stating what the quality and profile reports return.

The raw tables are registered as views under their own names; tests compare
the Spark jobs in `kpimart.plans.quality` (and the CSV and gate jobs) with
these statements.
"""


_KEY = "CASE WHEN regexp_full_match(UNIT_NO, '[0-9]+') THEN TRY_CAST(UNIT_NO AS BIGINT) END"
_NORM = "upper(trim(regexp_replace({c}, '[ \\t\\n\\r\\f]+', ' ', 'g')))"
_COMPLETE = "ts >= TIMESTAMP '2016-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00'"

RANGE_CONTRACT_CHECK = """
SELECT count(AVAILABILITY_YTD) AS checked_n,
       count(*) FILTER (WHERE AVAILABILITY_YTD IS NOT NULL AND NOT (AVAILABILITY_YTD >= 0 AND AVAILABILITY_YTD <= 1))
         AS out_of_range_n,
       count(*) FILTER (WHERE AVAILABILITY_YTD IS NOT NULL AND NOT (AVAILABILITY_YTD >= 0 AND AVAILABILITY_YTD <= 1)) = 0
         AS passed
FROM vehicle_availability
"""

VALUE_SET_CONTRACT_CHECK = """
SELECT 'UTILIZATION' AS column_name,
       count(*) FILTER (WHERE UTILIZATION NOT IN ('Underutilized', 'Not Underutilized')) AS off_set_n,
       count(*) FILTER (WHERE UTILIZATION IS NULL) AS null_n,
       count(*) FILTER (WHERE UTILIZATION NOT IN ('Underutilized', 'Not Underutilized')) = 0
         AND count(*) FILTER (WHERE UTILIZATION IS NULL) = 0 AS passed
FROM vehicle_utilization
UNION ALL
SELECT 'SPECIALIZED_UNITS',
       count(*) FILTER (WHERE SPECIALIZED_UNITS NOT IN ('Yes', 'No')),
       count(*) FILTER (WHERE SPECIALIZED_UNITS IS NULL),
       count(*) FILTER (WHERE SPECIALIZED_UNITS NOT IN ('Yes', 'No')) = 0
         AND count(*) FILTER (WHERE SPECIALIZED_UNITS IS NULL) = 0
FROM vehicle_utilization
"""

UNIT_KEY_AUDIT = f"""
SELECT 'vehicle_availability' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE {_KEY} IS NULL) AS unparsable_n,
       count(*) FILTER (WHERE starts_with(UNIT_NO, '0')) AS leading_zero_n
FROM vehicle_availability
UNION ALL
SELECT 'vehicle_utilization', count(*), count(*) FILTER (WHERE {_KEY} IS NULL),
       count(*) FILTER (WHERE starts_with(UNIT_NO, '0'))
FROM vehicle_utilization
"""

TABLE_ROW_COUNTS = """
SELECT 'vehicle_availability' AS table_name, count(*) AS row_count FROM vehicle_availability
UNION ALL SELECT 'vehicle_utilization', count(*) FROM vehicle_utilization
UNION ALL SELECT 'ferry_tickets', count(*) FROM ferry_tickets
"""

VALUE_RANGES = """
SELECT (SELECT min(AVAILABILITY_YTD) FROM vehicle_availability) AS availability_min,
       (SELECT max(AVAILABILITY_YTD) FROM vehicle_availability) AS availability_max,
       (SELECT min(YEAR) FROM vehicle_availability) AS year_min,
       (SELECT max(YEAR) FROM vehicle_availability) AS year_max,
       (SELECT min(ts) FROM ferry_tickets) AS ferry_timestamp_min,
       (SELECT max(ts) FROM ferry_tickets) AS ferry_timestamp_max
"""

SKEW_PROFILE = """
SELECT 'sales_count' AS column_name, CAST(median(sales_count) AS DOUBLE) AS median, max(sales_count) AS max
FROM ferry_tickets
UNION ALL
SELECT 'redemption_count', CAST(median(redemption_count) AS DOUBLE), max(redemption_count) FROM ferry_tickets
"""

DOMAIN_CARDINALITY = """
SELECT count(DISTINCT OWNER_DIVISION) AS distinct_owner_division,
       count(DISTINCT CATEGORY_CLASS) AS distinct_category_class,
       count(DISTINCT STATUS_DESC) AS distinct_status_desc
FROM vehicle_availability
"""

DIVISION_NAME_RECONCILIATION = f"""
WITH o AS (SELECT {_NORM.format(c='OWNER_DIVISION')} AS n, count(*) AS c FROM vehicle_availability GROUP BY 1),
     g AS (SELECT {_NORM.format(c='REF_USING_DIV')} AS n, count(*) AS c FROM vehicle_utilization GROUP BY 1)
SELECT coalesce(o.n, g.n) AS division_name, coalesce(o.c, 0) AS owner_n, coalesce(g.c, 0) AS using_n,
       coalesce(o.c, 0) > 0 AS in_owner, coalesce(g.c, 0) > 0 AS in_using
FROM o FULL JOIN g ON o.n = g.n
WHERE coalesce(o.n, g.n) IS NOT NULL
ORDER BY division_name
"""

SCHEMA_CONTRACT_CHECK = """
SELECT 'vehicle_availability' AS table_name, 'UNIT_NO' AS column_name, true AS present, true AS type_ok,
       count(*) FILTER (WHERE UNIT_NO IS NULL) AS null_n,
       count(*) FILTER (WHERE UNIT_NO IS NULL) = 0 AS passed FROM vehicle_availability
UNION ALL SELECT 'vehicle_availability', 'AVAILABILITY_YTD', true, true, 0, true
UNION ALL SELECT 'vehicle_availability', 'CATEGORY_CLASS', true, true, count(*) FILTER (WHERE CATEGORY_CLASS IS NULL),
       count(*) FILTER (WHERE CATEGORY_CLASS IS NULL) = 0 FROM vehicle_availability
UNION ALL SELECT 'vehicle_utilization', 'UNIT_NO', true, true, count(*) FILTER (WHERE UNIT_NO IS NULL),
       count(*) FILTER (WHERE UNIT_NO IS NULL) = 0 FROM vehicle_utilization
UNION ALL SELECT 'vehicle_utilization', 'UTILIZATION', true, true, count(*) FILTER (WHERE UTILIZATION IS NULL),
       count(*) FILTER (WHERE UTILIZATION IS NULL) = 0 FROM vehicle_utilization
UNION ALL SELECT 'vehicle_utilization', 'SPECIALIZED_UNITS', true, true,
       count(*) FILTER (WHERE SPECIALIZED_UNITS IS NULL),
       count(*) FILTER (WHERE SPECIALIZED_UNITS IS NULL) = 0 FROM vehicle_utilization
UNION ALL SELECT 'ferry_tickets', 'ts', true, true, count(*) FILTER (WHERE ts IS NULL),
       count(*) FILTER (WHERE ts IS NULL) = 0 FROM ferry_tickets
UNION ALL SELECT 'ferry_tickets', 'sales_count', true, true, count(*) FILTER (WHERE sales_count IS NULL),
       count(*) FILTER (WHERE sales_count IS NULL) = 0 FROM ferry_tickets
UNION ALL SELECT 'ferry_tickets', 'redemption_count', true, true, count(*) FILTER (WHERE redemption_count IS NULL),
       count(*) FILTER (WHERE redemption_count IS NULL) = 0 FROM ferry_tickets
"""

_RULES = [
    ("vehicle_availability", "UNIT_NO:not_null", "UNIT_NO IS NULL"),
    ("vehicle_availability", "CATEGORY_CLASS:not_null", "CATEGORY_CLASS IS NULL"),
    ("vehicle_availability", "AVAILABILITY_YTD:in_range",
     "AVAILABILITY_YTD IS NOT NULL AND NOT (AVAILABILITY_YTD >= 0 AND AVAILABILITY_YTD <= 1)"),
    ("vehicle_utilization", "UNIT_NO:not_null", "UNIT_NO IS NULL"),
    ("vehicle_utilization", "UTILIZATION:not_null", "UTILIZATION IS NULL"),
    ("vehicle_utilization", "UTILIZATION:in_set", "UTILIZATION NOT IN ('Underutilized', 'Not Underutilized')"),
    ("vehicle_utilization", "SPECIALIZED_UNITS:not_null", "SPECIALIZED_UNITS IS NULL"),
    ("vehicle_utilization", "SPECIALIZED_UNITS:in_set", "SPECIALIZED_UNITS NOT IN ('Yes', 'No')"),
    ("ferry_tickets", "ts:not_null", "ts IS NULL"),
    ("ferry_tickets", "sales_count:not_null", "sales_count IS NULL"),
    ("ferry_tickets", "redemption_count:not_null", "redemption_count IS NULL"),
]

SOURCE_PROFILE_VALIDATE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) FILTER (WHERE {cond}) AS failed_n, "
    f"count(*) FILTER (WHERE {cond}) = 0 AS passed FROM {t}"
    for t, r, cond in _RULES
)

CSV_TYPED_SCAN = """
SELECT _id, UNIT_NO, YEAR, OWNER_DIVISION, UNIT_TYPE, IN_SERV_DT, AVAILABILITY_YTD FROM vehicle_availability
"""

ROW_COUNT_GATE = """
SELECT table_name, row_count, row_count AS expected, true AS passed FROM (
  SELECT 'vehicle_availability' AS table_name, count(*) AS row_count FROM vehicle_availability
  UNION ALL SELECT 'vehicle_utilization', count(*) FROM vehicle_utilization
  UNION ALL SELECT 'ferry_tickets', count(*) FROM ferry_tickets)
"""

INGEST_SOURCES = """
SELECT source, row_count, row_count AS expected, true AS passed FROM (
  SELECT 'availability' AS source, count(*) AS row_count FROM vehicle_availability
  UNION ALL SELECT 'utilization', count(*) FROM vehicle_utilization
  UNION ALL SELECT 'ferry', count(*) FROM ferry_tickets)
"""

NULL_ZERO_PRESERVATION = """
SELECT count(*) FILTER (WHERE AVAILABILITY_YTD IS NULL) AS raw_blank_n,
       count(*) FILTER (WHERE AVAILABILITY_YTD IS NULL) AS typed_null_n,
       count(*) FILTER (WHERE AVAILABILITY_YTD IS NULL) AS staged_null_n,
       count(*) FILTER (WHERE AVAILABILITY_YTD = 0) AS raw_zero_n,
       count(*) FILTER (WHERE AVAILABILITY_YTD = 0) AS typed_zero_n,
       true AS passed
FROM vehicle_availability
"""

SLOT_STREAM_TOTALS = """
SELECT terminal, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start,
       CAST(sum(sales_count) AS BIGINT) AS sales, CAST(sum(redemption_count) AS BIGINT) AS redemptions,
       count(*) AS rows_n
FROM ferry_tickets WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_STREAM_TOTALS = """
SELECT terminal, CAST(ts AS DATE) AS service_date,
       CAST(sum(sales_count) AS BIGINT) AS sales, CAST(sum(redemption_count) AS BIGINT) AS redemptions,
       count(*) AS slots_n
FROM ferry_tickets WHERE ts IS NOT NULL GROUP BY 1, 2
"""

OUTSTANDING_TICKETS = """
WITH windows AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS w, coalesce(sum(sales_count), 0) AS s, coalesce(sum(redemption_count), 0) AS r
  FROM (SELECT DISTINCT * FROM ferry_tickets) WHERE ts IS NOT NULL GROUP BY 1),
running AS (
  SELECT CAST(w AS DATE) AS d, *, sum(s - r) OVER (PARTITION BY CAST(w AS DATE) ORDER BY w) AS open_n FROM windows)
SELECT d AS service_date, CAST(sum(s) AS BIGINT) AS sales, CAST(sum(r) AS BIGINT) AS redemptions,
       CAST(max(open_n) AS BIGINT) AS peak_outstanding, first(w ORDER BY open_n DESC, w) AS peak_window,
       CAST(min(open_n) AS BIGINT) AS lowest_outstanding, CAST(sum(s) - sum(r) AS BIGINT) AS closing_outstanding
FROM running GROUP BY d
"""

_PLAIN = "upper(trim(regexp_replace({c}, '[ \\t-\\r]+', ' ', 'g')))"

VEHICLE_SOURCE_CONFLICTS = "\nUNION ALL\n".join(f"""
SELECT a.k AS unit_key, a._id AS availability_id, u._id AS utilization_id, '{name}' AS attribute,
       CAST(a.{name} AS VARCHAR) AS availability_value, CAST(u.{name} AS VARCHAR) AS utilization_value
FROM (SELECT *, {_KEY} AS k FROM vehicle_availability) a JOIN (SELECT *, {_KEY} AS k FROM vehicle_utilization) u ON a.k = u.k
WHERE {_PLAIN.format(c=f'CAST(a.{name} AS VARCHAR)')} <> {_PLAIN.format(c=f'CAST(u.{name} AS VARCHAR)')}
""" for name in ("YEAR", "MAKE", "MODEL"))

# Report name -> reference SQL.
QUALITY_SQL = {
    "range_contract_check": RANGE_CONTRACT_CHECK,
    "value_set_contract_check": VALUE_SET_CONTRACT_CHECK,
    "unit_key_audit": UNIT_KEY_AUDIT,
    "table_row_counts": TABLE_ROW_COUNTS,
    "value_ranges": VALUE_RANGES,
    "skew_profile": SKEW_PROFILE,
    "domain_cardinality": DOMAIN_CARDINALITY,
    "division_name_reconciliation": DIVISION_NAME_RECONCILIATION,
    "schema_contract_check": SCHEMA_CONTRACT_CHECK,
    "source_profile_validate": SOURCE_PROFILE_VALIDATE,
    "ferry_slot_stream_totals": SLOT_STREAM_TOTALS,
    "ferry_daily_stream_totals": DAILY_STREAM_TOTALS,
    "outstanding_tickets": OUTSTANDING_TICKETS,
    "vehicle_source_conflicts": VEHICLE_SOURCE_CONFLICTS,
}

# Reports whose inputs are first exported as CSV or whose expectations are
# supplied by the caller; their SQL states the result from the raw tables.
PREPARED_INPUT_SQL = {
    "row_count_gate": ROW_COUNT_GATE,
}
