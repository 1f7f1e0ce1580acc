"""Exact percentiles per group.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory. This module
first counts values in narrow logarithmic buckets (``band``). A window over each group's few buckets
finds those containing the target ranks, and only the distinct values in those buckets are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.operators.grouping import null_safe_join

# Buckets have a relative width of about 0.4%, and 19-digit decimals span under 20,000 of them.
_BUCKETS_PER_LOG_UNIT = 256


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the value."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _interpolation_ranks(percent: int) -> tuple[Column, Column, Column]:
    """Return the zero-based ranks around a percentile of ``n`` values, and the upper's weight."""
    scaled_rank = (F.col("n") - 1) * percent
    lower = F.call_function("div", scaled_rank, F.lit(100))
    upper = F.call_function("div", scaled_rank + 99, F.lit(100))
    return lower, upper, (scaled_rank % 100).cast("decimal(2,0)") * F.expr("0.01")


def _contains_rank(rank: Column) -> Column:
    """Check whether a rank falls in the row's rank range, ``[below, below + copies)``."""
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("copies"))


def _interpolate_percentile(value_col: str, percent: int) -> Column:
    lower, upper, weight = _interpolation_ranks(percent)
    low, high = (
        F.max(F.when(_contains_rank(rank), F.col(value_col))) for rank in (lower, upper)
    )
    return low + (high - low) * weight


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's non-null count ``n`` and one column per entry in ``percentiles``.

    Percentiles are linearly interpolated between adjacent values; decimal inputs give exact
    decimal results. Null keys form their own group.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("band", _log_bucket(F.col(value_col)))
    )
    group_window = Window.partitionBy(*keys)
    contains_target_rank = F.lit(False)
    for percent in percentiles.values():
        lower, upper, _ = _interpolation_ranks(percent)
        contains_target_rank |= _contains_rank(lower) | _contains_rank(upper)
    target_buckets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("n", F.sum("copies").over(group_window))
        .withColumn(
            "below",
            F.sum("copies").over(group_window.orderBy("band")) - F.col("copies"),
        )
        .filter(contains_target_rank)
        .drop("copies")
    )
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        null_safe_join(value_counts, target_buckets, [*keys, "band"])
        .withColumn("below", F.col("below") + cumulative_count - F.col("copies"))
        .groupBy(*keys, "n")
        .agg(
            *(
                _interpolate_percentile(value_col, percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's non-null count ``n`` and its exact median as ``output_col``."""
    return compute_percentiles(df, keys, value_col, {output_col: 50})
