"""The company calendar and the date parts that reports group by."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    floor,
    lit,
    month,
    next_day,
    quarter,
    trunc,
    year,
)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the calendar dimension."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"a calendar from {self.first_day} cannot end on {self.last_day}"
            )

    def holds(self, column: str) -> Column:
        """Check whether the date column falls within the calendar range.

        The calendar has no gaps, so this predicate replaces a join and is pushed down to the scan.
        """
        return col(column).between(self.first_day, self.last_day)

    def latest_up_to(self, day: date | None) -> date | None:
        """Return the latest calendar date on or before ``day``, or None if there is none."""
        return None if day is None or day < self.first_day else min(day, self.last_day)


STANDARD_CALENDAR = Calendar(date(2022, 1, 1), date(2026, 12, 31))


def date_literal(day: date | None) -> Column:
    """Return a date-typed literal, even when ``day`` is None."""
    return lit(day).cast("date")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month number that is continuous across year boundaries."""
    return year(day) * 12 + month(day)


def quarter_start(day: Column | str) -> Column:
    """Return the first day of the quarter."""
    return trunc(day, "quarter")


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the quarter."""
    return F.last_day(add_months(quarter_start(day), 2))


def in_quarter_of(day: Column, column: str) -> Column:
    """Check whether ``column`` is in the same quarter as the constant ``day``.

    Uses a range comparison to allow predicate pushdown.
    """
    return col(column).between(quarter_start(day), quarter_end(day))


def year_and_quarter(day: Column | str) -> list[Column]:
    """Return the ``year`` and ``quarter`` (1 to 4) columns."""
    return [year(day).alias("year"), quarter(day).alias("quarter")]


def year_and_month(day: Column | str) -> list[Column]:
    """Return the ``year`` and ``month`` (1 to 12) columns."""
    return [year(day).alias("year"), month(day).alias("month")]


def sunday_week_of_year(day: Column | str) -> Column:
    """Return the week of the year, where weeks start on Sunday and 1 January is in week 1."""
    second_week_start = next_day(trunc(day, "year"), "Sunday")
    return (floor(datediff(day, second_week_start) / 7) + 2).cast("int")
