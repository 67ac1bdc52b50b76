"""Day arithmetic for `yyyyMMdd` snapshot keys.

Job parameters (the board day, week and month ranges) are resolved on the
driver as plain strings so that they reach the scan as literals: Spark can
then prune day partitions and push the predicate into the Parquet reader.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_FMT = "%Y%m%d"


def parse_day(day: str) -> _dt.date:
    return _dt.datetime.strptime(day, DAY_FMT).date()


def format_day(value: _dt.date) -> str:
    return value.strftime(DAY_FMT)


def add_days(day: str, n: int) -> str:
    """`day` shifted by `n` calendar days."""
    return format_day(parse_day(day) + _dt.timedelta(days=n))


def days_between(first: str, last: str) -> list[str]:
    """All days from `first` to `last`, both included."""
    start, end = parse_day(first), parse_day(last)
    return [format_day(start + _dt.timedelta(days=i))
            for i in range((end - start).days + 1)]


def week_range(day: str) -> tuple[str, str]:
    """The seven days ending on `day`."""
    return add_days(day, -6), day


def previous_month(day: str) -> tuple[str, str, str]:
    """First day, last day and `yyyyMM` label of the month before `day`'s month."""
    first_of_month = parse_day(day).replace(day=1)
    last = first_of_month - _dt.timedelta(days=1)
    first = last.replace(day=1)
    return format_day(first), format_day(last), last.strftime("%Y%m")


def last_full_week(day: str) -> tuple[str, str]:
    """Monday and Sunday of the latest ISO week that ends strictly before `day`."""
    value = parse_day(day)
    # isoweekday: Monday 1 .. Sunday 7; the latest Sunday before `day`.
    back = value.isoweekday() % 7 or 7
    sunday = value - _dt.timedelta(days=back)
    monday = sunday - _dt.timedelta(days=6)
    return format_day(monday), format_day(sunday)


def latest_day(df: DataFrame, column: str) -> str:
    """Largest value of a day column: the default "as of" day of a job."""
    return df.agg(F.max(column)).first()[0]


def latest_calendar_day(df: DataFrame, column: str) -> str:
    """Largest value of a day column that is a calendar day."""
    return latest_day(df.where(is_valid_day(F.col(column))), column)


def latest_date(df: DataFrame, column: str) -> str:
    """Date (as `yyyyMMdd`) of the latest timestamp in `column`."""
    return df.agg(F.date_format(F.max(column), "yyyyMMdd")).first()[0]


def month_after(day: str) -> str:
    """First day of the month after `day`: makes `day`'s month the "previous" one."""
    value = parse_day(day)
    nxt = (value.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return format_day(nxt)


def is_valid_day(col: Column) -> Column:
    """True when the text is an 8-digit `yyyyMMdd` calendar date."""
    return (col.rlike("^[0-9]{8}$")
            & F.try_to_date(col, "yyyyMMdd").isNotNull())


def as_date(day: str) -> Column:
    return F.to_date(F.lit(day), "yyyyMMdd")
