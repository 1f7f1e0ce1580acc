"""Dashboard filters for keyword, posting date range and salary range."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SEARCHED_COLUMNS = ("title", "company", "location")

# Default dashboard filter values.
DEFAULT_KEYWORD = "data"
DEFAULT_LOOK_BACK_DAYS = 30
DEFAULT_MIN_SALARY = 0
DEFAULT_MAX_SALARY = 250_000


def keyword_pattern(keyword: Column) -> Column:
    """Build a LIKE pattern that matches a keyword anywhere in lowercase text.

    In the keyword, ``%`` matches any string, ``_`` matches one character and a backslash escapes
    the next character. Backslashes before ordinary characters are removed as Spark rejects them.
    """
    pattern = F.concat(F.lit("%"), F.lower(keyword), F.lit("%"))
    return F.regexp_replace(pattern, r"(\\[%_\\])|\\", "$1")


@dataclass(frozen=True)
class JobFilter:
    """Job filter criteria. Both ranges are inclusive and always applied, so nulls are excluded."""

    start: date
    end: date
    keyword: str | None = DEFAULT_KEYWORD
    min_salary: int | Decimal = DEFAULT_MIN_SALARY
    max_salary: int | Decimal = DEFAULT_MAX_SALARY

    @classmethod
    def as_of(cls, today: date) -> "JobFilter":
        """Return the default dashboard filter as of the given date."""
        return cls(today - timedelta(days=DEFAULT_LOOK_BACK_DAYS), today)

    def date_condition(self) -> Column:
        """Match jobs posted within the date range."""
        return F.col("date_posted").between(self.start, self.end)

    def salary_condition(self) -> Column:
        """Match jobs whose midpoint salary is within the salary range."""
        return F.col("avg_salary").between(self.min_salary, self.max_salary)

    def keyword_condition(self) -> Column:
        """Match the keyword in title, company or location, ignoring case; always true if unset."""
        if not self.keyword:
            return F.lit(True)
        pattern = keyword_pattern(F.lit(self.keyword))
        return reduce(
            or_, (F.like(F.lower(col_name), pattern) for col_name in SEARCHED_COLUMNS)
        )

    def condition(self) -> Column:
        """Match jobs that satisfy the date, salary and keyword conditions."""
        return (
            self.date_condition() & self.salary_condition() & self.keyword_condition()
        )
