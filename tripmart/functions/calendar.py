"""Column expressions for months, weekdays and parts of the day."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofweek,
    dayofyear,
    format_string,
    last_day,
    lit,
    make_date,
    sequence,
    weekday,
    when,
)

from tripmart.functions.predicates import any_of
from tripmart.months import Month
from tripmart.schemas import PERIOD_COLUMNS


def month_ordinal(period_cols: Sequence[str] = PERIOD_COLUMNS) -> Column:
    """Compute ``Month.ordinal`` from year and month columns."""
    year, month = period_cols
    return col(year) * 12 + col(month) - 1


def month_ordinal_at(time: str | Column) -> Column:
    """Compute ``Month.ordinal`` from a date or timestamp."""
    return F.year(time) * 12 + F.month(time) - 1


def period_label(period_cols: Sequence[str] = PERIOD_COLUMNS) -> Column:
    """Format year and month columns as ``YYYY-MM``."""
    return format_string("%04d-%02d", *period_cols)


def period_columns(time: str | Column) -> dict[str, Column]:
    """Derive the ``year`` and ``month`` columns from a date or timestamp."""
    return {"year": F.year(time), "month": F.month(time)}


def in_months(
    months: Iterable[Month], period_cols: Sequence[str] = PERIOD_COLUMNS
) -> Column:
    """Build a filter for ``months``, using plain comparisons to allow partition pruning."""
    years_by_months = defaultdict(list)
    for year, year_months in groupby(sorted(months), key=attrgetter("year")):
        years_by_months[tuple(month for _, month in year_months)].append(year)
    year_col, month_col = map(col, period_cols)
    return any_of(
        year_col.isin(years) & month_col.isin(*month_numbers)
        for month_numbers, years in years_by_months.items()
    )


def day_in_period(day_of_year: Column) -> Column:
    """Check whether ``day_of_year`` falls within the row's ``year`` and ``month``."""
    first_day = make_date(*PERIOD_COLUMNS, lit(1))
    return day_of_year.between(dayofyear(first_day), dayofyear(last_day(first_day)))


def pickup_date() -> Column:
    """Return a fact row's date, or null if ``pickup_date_id`` is out of range for its ``year``."""
    day_of_year = col("pickup_date_id")
    year_end = make_date("year", lit(12), lit(31))
    n_days = dayofyear(year_end)
    return when(
        day_of_year.between(1, n_days), date_add(year_end, day_of_year - n_days)
    )


def day_of_week(time: Column, monday_first: bool = False) -> Column:
    """Return 1 (Sunday) to 7 (Saturday), or 0 (Monday) to 6 (Sunday) if ``monday_first``."""
    return weekday(time) if monday_first else dayofweek(time)


def weekend_flag(time: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (weekday(time) >= 5).cast("int")


def part_of_day(hour: Column) -> Column:
    """Map an hour to the dashboard's time-of-day label. Morning starts at midnight."""
    return (
        when(hour < 12, "Morning")
        .when(hour < 17, "Afternoon")
        .when(hour < 22, "Evening")
        .when(hour < 24, "Night")
    )


def days_of_month(period_cols: Sequence[str] = PERIOD_COLUMNS) -> Column:
    """Return an array of every date in the month."""
    first_day = make_date(*period_cols, lit(1))
    return sequence(first_day, last_day(first_day))


def days_of_year(year: Column) -> Column:
    """Return an array of every date in the year."""
    first_day = make_date(year, lit(1), lit(1))
    return sequence(first_day, make_date(year, lit(12), lit(31)))
