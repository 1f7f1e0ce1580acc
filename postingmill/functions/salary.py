"""Salary calculations using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postingmill.schemas import MIDPOINT_TYPE

HISTOGRAM_BINS = 20

YEARLY_PAY_RANGE = (10_000, 1_000_000)

# Pay periods in a year of full-time work.
PERIODS_PER_YEAR = {"HOUR": 2080, "WEEK": 52, "MONTH": 12, "YEAR": 1}


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of the non-null bounds, or null if both are null."""
    return ((F.coalesce(low, high) + F.coalesce(high, low)) * F.expr("0.5")).cast(
        MIDPOINT_TYPE
    )


def annualize(amount: Column, period: Column) -> Column:
    """Convert per-period pay to an annual salary; return null for an unknown period."""
    multipliers = [
        F.when(period == name, count) for name, count in PERIODS_PER_YEAR.items()
    ]
    return amount * F.coalesce(*multipliers)


def is_plausible_yearly_pay(amount: Column) -> Column:
    """Check that an amount is a plausible annual salary, to exclude hourly rates and typos."""
    return amount.between(*YEARLY_PAY_RANGE)


def unrounded_mean(amount: Column | str) -> Column:
    """Return the mean of decimals as a double; ``avg`` would round it to a fixed scale."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def to_thousandths(amount: Column) -> Column:
    """Convert an amount to integer thousandths, as exact as a wide decimal but much cheaper."""
    return (amount.cast(MIDPOINT_TYPE) * 1000).try_cast("bigint")


def histogram_bin(
    amount: Column, low: Column, high: Column, num_bins: int = HISTOGRAM_BINS
) -> Column:
    """Return an amount's 1-based bin index among ``num_bins`` equal-width bins over low..high.

    The amount and bounds must be scaled with ``to_thousandths``. ``high`` itself falls in an
    overflow bin. Unlike ``width_bucket``, which uses floating point, this never assigns a
    boundary value to the wrong bin.
    """
    range_width = F.when(high > low, high - low)
    return (F.call_function("div", (amount - low) * num_bins, range_width) + 1).cast(
        "int"
    )


def range_label(low: Column, high: Column) -> Column:
    """Format a range by truncating both bounds to integers and joining them with an en dash."""
    return F.concat_ws("–", low.cast("bigint"), high.cast("bigint"))
