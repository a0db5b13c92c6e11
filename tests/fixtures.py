"""Hand-made fleet rows covering the edge cases of the vehicle model.

The unit numbers, names and rates are made up for the tests.
"""

AVAILABILITY_SCHEMA = (
    "_id bigint, UNIT_NO string, YEAR int, UNIT_TYPE string, CATEGORY_CLASS string, STATUS_DESC string, "
    "OWNER_DIVISION string, AVAILABILITY_YTD double"
)
AVAILABILITY_ROWS = [
    (1, "001", 2015, "LIGHT DUTY", "C1", "ACTIVE", "Roads", 0.95),      # exactly on target
    (2, "002", 2016, "LIGHT DUTY", "C1", "ACTIVE", " roads ", 0.50),    # disposal candidate
    (3, "003", 2017, "LIGHT DUTY", "C1", "ACTIVE", "Parks, East", 0.0),  # a real zero
    (4, "004", 2018, "LIGHT DUTY", "C1", "ACTIVE", "Depot", None),      # unrated; all-NULL division
    (5, "05X", 2019, "HEAVY DUTY", "C2", "ACTIVE", "Roads", 0.75),      # no integer key
    (6, "006", 2026, "UNLISTED", "C3", "ACTIVE", None, 1.0),            # no target, no owner
]

UTILIZATION_SCHEMA = "_id bigint, UNIT_NO string, SPECIALIZED_UNITS string, REF_USING_DIV string, UTILIZATION string"
UTILIZATION_ROWS = [
    (1, "1", "No", "Roads", "Not Underutilized"),
    (2, "2", "Yes", "Roads", "Underutilized"),
    (3, "3", "No", "parks,  east", "Not Underutilized"),
    (4, "4", "No", "Roads", "Underutilized"),
    (5, "99", "No", "Harbour", "Underutilized"),  # orphan
]


def frames(spark):
    return (spark.createDataFrame(AVAILABILITY_ROWS, AVAILABILITY_SCHEMA),
            spark.createDataFrame(UTILIZATION_ROWS, UTILIZATION_SCHEMA))


FERRY = "_id bigint, ts timestamp_ntz, redemption_count bigint, sales_count bigint, terminal string"


def ferry_rows(spark, *rows):
    """Rows of (time, sales, redemptions, terminal)."""
    return spark.createDataFrame([(i, t, r, s, k) for i, (t, s, r, k) in enumerate(rows)], FERRY)
