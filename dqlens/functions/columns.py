"""Small Column builders. All of them stay inside Spark's expression engine."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality dimension and issue type a check reports when its configuration names none.
DIMENSION_BY_KIND = {
    "unique": "Uniqueness",
    "not_null": "Completeness",
    "accepted_values": "Validity",
    "relationships": "Consistency",
    "recency": "Timeliness",
    "expression": "Accuracy",
}
ISSUE_TYPE_BY_KIND = {
    "unique": "duplicate",
    "not_null": "missing",
    "accepted_values": "invalid",
    "relationships": "orphan",
    "recency": "stale",
    "expression": "rule",
}


def _lookup(kind: Column, table: dict[str, str]) -> Column:
    expr = None
    for key, value in table.items():
        expr = F.when(kind == key, F.lit(value)) if expr is None else expr.when(kind == key, F.lit(value))
    return expr.otherwise(F.lit(None).cast("string"))


def default_dimension(kind: Column) -> Column:
    """Quality dimension of a check kind (NULL for an unknown kind)."""
    return _lookup(kind, DIMENSION_BY_KIND)


def default_issue_type(kind: Column) -> Column:
    """Issue type of a check kind (NULL for an unknown kind)."""
    return _lookup(kind, ISSUE_TYPE_BY_KIND)


def ts_literal(value: _dt.datetime | _dt.date | str) -> Column:
    """A zone-free timestamp literal.

    A bare Python datetime becomes a session-zoned timestamp; casting the ISO text keeps
    the wall-clock value whatever the session zone is.
    """
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def round_to_long(c: Column) -> Column:
    """Round half away from zero, then make it a 64-bit integer (2.5 -> 3, -2.5 -> -3)."""
    return F.round(c, 0).cast("long")


def cents_to_dollars(cents: Column) -> Column:
    """Exact cents-to-dollars conversion as DECIMAL(18,2); 1 -> 0.01, NULL stays NULL."""
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def is_failing(failed: Column) -> Column:
    """An execution fails unless its failed-record count is exactly 0; NULL fails."""
    return F.coalesce(failed != 0, F.lit(True))


def pass_ratio(records: Column, failed: Column) -> Column:
    """(records - failed) / records, NULL where either is NULL or records is 0.

    It is averaged into a score, so the NULL rows drop out of the mean.
    """
    return F.when(records != 0, (records - failed) / records)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start of zone-free timestamps in wall-clock seconds, as a double.

    Subtracting zone-free timestamps gives a day-time interval on the wall clock;
    ``timestamp_diff`` would pass through the session time zone and lose or gain an hour
    around daylight-saving changes.
    """
    return (end - start).cast("decimal(38,6)").cast("double")


def micros_since_epoch(ts: Column) -> Column:
    """Wall-clock microseconds of a zone-free timestamp since 1970-01-01 00:00, as a long."""
    return ((ts - ts_literal("1970-01-01 00:00:00")).cast("decimal(38,6)") * 1_000_000).cast("long")


_DAY_TIME_UNITS = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1, "week": 7 * 86_400}
_YEAR_MONTH_UNITS = {"month": 1, "quarter": 3, "year": 12}


def shift(ts: Column, datepart: str, amount: int) -> Column:
    """``ts`` moved by ``amount`` ``datepart`` units on the wall clock (negative moves back).

    Days and smaller units move by a day-time interval, months and years by a year-month
    interval (so month ends clamp), both without the session time zone.
    """
    unit = datepart.lower()
    if unit in _DAY_TIME_UNITS:
        return ts + F.make_dt_interval(secs=F.lit(amount * _DAY_TIME_UNITS[unit]).cast("decimal(18,6)"))
    if unit in _YEAR_MONTH_UNITS:
        return ts + F.make_ym_interval(months=F.lit(amount * _YEAR_MONTH_UNITS[unit]))
    raise ValueError(f"unsupported datepart {datepart!r}")


def order_key(ts: Column, tiebreak: Column) -> Column:
    """One DECIMAL(38,0) that orders rows by (ts, tiebreak), both ascending.

    Zone-free microseconds since 1970 times 10^20, plus the 64-bit tiebreak shifted to be
    non-negative (< 2^64 < 10^20). A decimal is a fixed-width aggregation buffer, so max and
    max_by over it stay in Spark's hash aggregate, where a struct would force a sort.
    """
    micros = micros_since_epoch(ts).cast("decimal(38,0)")
    shifted = tiebreak.cast("decimal(38,0)") + F.lit(Decimal(2**63))
    return (micros * F.lit(Decimal(10**20)) + shifted).cast("decimal(38,0)")
