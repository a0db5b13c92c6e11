"""Column expressions shared by every job.

Each function returns a `Column` built only from Spark built-ins, so the
expressions stay inside whole-stage code generation and never call Python per
row. Times are naive wall-clock values (`timestamp_ntz`): calendar fields are
extracted directly and nothing passes through the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpimart import config

ColumnOrName = Column | str

# Full English day names, Monday first (weekday() numbers Monday as 0).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# White space collapsed by name normalisation: space, tab, line feed,
# carriage return, form feed. U+00A0 is deliberately not included.
_WHITESPACE_RUN = r"[ \t\n\r\f]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_key(unit_no: ColumnOrName) -> Column:
    """Integer key of a unit number: only ASCII digits parse, padding ignored.

    "0012345" and "12345" both give 12345; "0012345A", "", " 12" and values
    that overflow 64 bits give NULL, and the row keeps going.
    """
    c = _col(unit_no)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("bigint"))


def fleet_age(model_year: ColumnOrName, reference_year: int = config.REFERENCE_YEAR) -> Column:
    """Signed age against a reference year; a future model year is negative."""
    return (F.lit(reference_year) - _col(model_year)).cast("int")


def normalize_name(name: ColumnOrName) -> Column:
    """Collapse white-space runs to one space, trim, then upper-case."""
    return F.upper(F.trim(F.regexp_replace(_col(name), _WHITESPACE_RUN, " ")))


def time_slot(ts: ColumnOrName, minutes: int = config.SLOT_MINUTES) -> Column:
    """Floor a naive timestamp to the start of its slot, dropping seconds."""
    c = _col(ts)
    minute = F.minute(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
        minute - minute % F.lit(minutes), F.lit(0),
    )


def slot_of_day(ts: ColumnOrName, minutes: int = config.SLOT_MINUTES) -> Column:
    """Key of the slot within the day, from 1 (00:00) to 1440 / minutes."""
    c = _col(ts)
    return (F.hour(c) * (60 // minutes) + F.floor(F.minute(c) / minutes) + 1).cast("bigint")


def season(ts: ColumnOrName) -> Column:
    """Season label from the calendar month; a NULL time falls to the default."""
    month = F.month(_col(ts))
    expr = None
    for label, months in config.SEASON_MONTHS:
        cond = month.isin(*months)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(config.SEASON_OTHERWISE)


def daypart(ts: ColumnOrName) -> Column:
    """Daypart label from the hour; a NULL time falls to the default."""
    hour = F.hour(_col(ts))
    expr = None
    for label, lo, hi in config.DAYPART_BANDS:
        cond = (hour >= lo) & (hour < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(config.DAYPART_OTHERWISE)


def day_name(ts_or_date: ColumnOrName) -> Column:
    """Full English weekday name, independent of locale and time zone; NULL stays NULL."""
    c = _col(ts_or_date)
    return F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.weekday(c) + 1))


def month_name(ts_or_date: ColumnOrName) -> Column:
    """Full English month name; NULL stays NULL."""
    c = _col(ts_or_date)
    return F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(c)))


def is_weekend(ts_or_date: ColumnOrName) -> Column:
    """True on Saturday and Sunday, NULL for a NULL time."""
    return F.weekday(_col(ts_or_date)) >= 5


def signed_gap(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a - b, signed and never clamped; NULL if either side is NULL."""
    return _col(a) - _col(b)


def time_of_day(ts: ColumnOrName, minutes: int = config.SLOT_MINUTES) -> Column:
    """Slot start as HH:mm:ss text."""
    c = _col(ts)
    minute = F.minute(c)
    return F.format_string("%02d:%02d:00", F.hour(c), minute - minute % F.lit(minutes))


def naive_ts_literal(text: str) -> Column:
    """A `timestamp_ntz` literal, folded at plan time so it reaches the scan."""
    return F.lit(text).cast("timestamp_ntz")


def year_range(ts: ColumnOrName, first_year: int, last_year: int) -> Column:
    """ts lies in the inclusive calendar-year range.

    Written as a timestamp range rather than `year(ts) BETWEEN`, so Parquet
    row groups outside the range are skipped; NULL times never qualify.
    """
    c = _col(ts)
    return (c >= naive_ts_literal(f"{first_year:04d}-01-01 00:00:00")) & (
        c < naive_ts_literal(f"{last_year + 1:04d}-01-01 00:00:00")
    )


def in_values(c: ColumnOrName, values: Sequence | None) -> Column:
    """Membership filter where an empty or missing list means no filter."""
    if not values:
        return F.lit(True)
    return _col(c).isin(list(values))


def ts_text(ts: ColumnOrName) -> Column:
    """A naive timestamp as yyyy-MM-dd HH:mm:ss text, without zone conversion."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def names(cols: Iterable[str]) -> list[Column]:
    return [F.col(c) for c in cols]
