"""The trading period and calendar attributes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, date_column: str) -> Column:
        """Return a date range predicate that Parquet scans can use to skip row groups."""
        return F.col(date_column).between(self.first, self.last)

    def days(self) -> Column:
        return F.sequence(F.lit(self.first), F.lit(self.last))

    def month_ends(self) -> Column:
        month_starts = [
            date(year, month, 1)
            for year in range(self.first.year, self.last.year + 1)
            for month in range(1, 13)
        ]
        months = [
            day for day in month_starts if self.first.replace(day=1) <= day <= self.last
        ]
        return F.array(*[F.last_day(F.lit(day)) for day in months])


# Default period between the opening and closing stock counts; can be overridden per job.
TRADING_YEAR = Period.year(2016)
THIRD_QUARTER_CLOSE = date(2016, 9, 30)


def month_of(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")


def date_parts(date_column: str) -> dict[str, Column]:
    """Extract the calendar year, quarter, month, ISO week and day of week (Sunday = 0)."""
    return {
        "year": F.year(date_column),
        "quarter": F.quarter(date_column),
        "month": F.month(date_column),
        "week": F.weekofyear(date_column),
        "day_of_week": F.dayofweek(date_column) - 1,
    }
