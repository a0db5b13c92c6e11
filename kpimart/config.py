"""Default business parameters of the fleet and ferry KPI model.

Every operator takes these as keyword arguments; the values below are only
defaults, so a caller can run the same code for another fleet or period.
"""

from __future__ import annotations

# Asset class targets: exact UNIT_TYPE value, class label, availability
# target in whole percent.
CLASS_TARGETS: tuple[tuple[str, str, int], ...] = (
    ("LIGHT DUTY", "Light", 95),
    ("MEDIUM DUTY", "Medium", 92),
    ("HEAVY DUTY", "Heavy", 85),
    ("OFF-ROAD", "Off-Road", 88),
    ("OTHER", "Other", 90),
)

# Fleet age is measured against this model-year reference.
REFERENCE_YEAR = 2023

# Inclusive range of calendar years with a complete ferry history; yearly
# trends use only these, totals and profiles use everything.
COMPLETE_YEARS = (2016, 2025)

# Years whose sales the scorecard reports side by side (the demand dip).
PERIOD_YEARS = (2019, 2020)

# Inclusive bounds of the date dimension.
DATE_SPINE = ("2015-01-01", "2026-12-31")

# Width of a ferry time slot in minutes.
SLOT_MINUTES = 15

# Season by calendar month.
SEASON_MONTHS: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
)
SEASON_OTHERWISE = "Fall"

# Daypart by hour of day: label, first hour, first hour after the band.
DAYPART_BANDS: tuple[tuple[str, int, int], ...] = (
    ("Morning", 6, 11),
    ("Midday", 11, 15),
    ("Afternoon/Evening", 15, 20),
)
DAYPART_OTHERWISE = "Night"

# Utilization and specialized-unit value sets.
UNDERUTILIZED = "Underutilized"
UTILIZATION_LABELS = ("Underutilized", "Not Underutilized")
SPECIALIZED_LABELS = ("Yes", "No")
SPECIALIZED_YES = "Yes"

# Source table names.
AVAILABILITY = "vehicle_availability"
UTILIZATION = "vehicle_utilization"
FERRY = "ferry_tickets"
SOURCE_TABLES = (AVAILABILITY, UTILIZATION, FERRY)

# Forced column types when a source arrives as CSV (other columns inferred).
FORCED_TYPES: dict[str, dict[str, str]] = {
    AVAILABILITY: {
        "UNIT_NO": "string",
        "YEAR": "int",
        "IN_SERV_DT": "date",
        "AVAILABILITY_YTD": "double",
    },
    UTILIZATION: {
        "UNIT_NO": "string",
        "SPECIALIZED_UNITS": "string",
        "UTILIZATION": "string",
        "YEAR": "int",
    },
    FERRY: {
        "ts": "timestamp_ntz",
        "redemption_count": "bigint",
        "sales_count": "bigint",
    },
}

# Short source names used by the ingest report.
SOURCE_LABELS = {AVAILABILITY: "availability", UTILIZATION: "utilization", FERRY: "ferry"}

# Rounding applied to the mean of class means in the scorecard.
MEAN_OF_MEANS_DECIMALS = 10

# Rank accuracy for approximate quantiles (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000

# Rows that one task sorts or sums at a time, however large the files are that it reads from.
ROWS_PER_TASK = 1_000_000
