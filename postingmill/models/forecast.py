"""Forecasting daily posting counts per location.

Most locations average less than one posting a day, too few to model individually. Trend and
weekly seasonality are therefore fitted on all locations combined, and the forecast is allocated by
each location's recent share. Window functions here only run over one row per day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingmill.operators.reports import build_date_spine
from postingmill.scratch import materialize

# Half-life of the exponential decay used to weight days in a location's share.
_SHARE_HALF_LIFE_DAYS = 56

# Daily growth or decline is clamped to this rate; larger values are treated as sparse-data noise.
_MAX_DAILY_GROWTH = 0.1


def _daily_totals(training: DataFrame) -> DataFrame:
    """Compute each day's ``total`` and ``usual``, which replaces spikes with a rolling median."""
    weekday_window = (
        Window.partitionBy(F.dayofweek("d")).orderBy("d").rowsBetween(-2, 2)
    )
    median = F.percentile_approx("total", 0.5).over(weekday_window)
    # Allow for a few weeks of growth plus four standard deviations of Poisson noise.
    outlier_threshold = 1.25 * median + 4 * F.sqrt(median)
    totals = training.groupBy("d").agg(F.sum("jobs").alias("total"))
    adjusted_total = F.when(F.col("total") > outlier_threshold, median).otherwise(
        F.col("total")
    )
    return totals.withColumn("usual", adjusted_total)


def _with_expected(days: DataFrame, last_training_day: date) -> DataFrame:
    """Add the ``expected`` total: a per-weekday level times a shared exponential trend."""
    day = F.datediff("d", F.lit(last_training_day))
    adjusted_total = F.col("usual")
    weekday_window = Window.partitionBy(F.dayofweek("d"))
    global_window = Window.partitionBy()

    # The growth rate is the slope of log counts within weekdays. Days without postings have no
    # logarithm and are excluded from the slope, but count as zero in the weekday level.
    nonzero_day = F.when(adjusted_total.isNotNull(), day)
    slope = F.try_divide(
        F.sum(F.col("offset") * F.log(adjusted_total)).over(global_window),
        F.sum(F.col("offset") ** 2).over(global_window),
    )
    limit = F.lit(_MAX_DAILY_GROWTH)
    level = F.sum(adjusted_total).over(weekday_window) / F.sum(
        F.when(day <= 0, F.col("growth"))
    ).over(weekday_window)
    return (
        days.withColumn("offset", nonzero_day - F.avg(nonzero_day).over(weekday_window))
        .withColumn("slope", F.coalesce(slope, F.lit(0.0)))
        .withColumn("growth", F.exp(day * F.least(F.greatest("slope", -limit), limit)))
        .select(
            *days.columns,
            (F.coalesce(level, F.lit(0.0)) * F.col("growth")).alias("expected")
        )
    )


def forecast_daily_postings(
    jobs: DataFrame, start: date, end: date, horizon_days: int = 14, min_jobs: int = 20
) -> DataFrame:
    """Train on jobs posted from ``start`` to ``end`` and forecast the next ``horizon_days`` days.

    Returns one row per day for each location with at least ``min_jobs`` training jobs. The
    ``actual`` count is included for comparison and does not affect the ``forecast``.
    """
    horizon_end = end + timedelta(days=horizon_days)
    is_training = F.col("d") <= end
    training_jobs = F.sum(F.when(is_training, F.col("jobs"))).over(
        Window.partitionBy("location")
    )
    counts = materialize(
        jobs.filter(
            F.col("location").isNotNull()
            & F.col("date_posted").between(start, horizon_end)
        )
        .groupBy("location", F.col("date_posted").alias("d"))
        .agg(F.count("*").alias("jobs"))
        .withColumn("training_jobs", training_jobs)
        .filter(F.col("training_jobs") >= min_jobs),
        "daily-counts",
    )
    training = counts.filter(is_training)
    days = build_date_spine(jobs.sparkSession, start, horizon_end)
    days = days.join(_daily_totals(training), "d", "left")
    market = materialize(_with_expected(days, end), "market-curve")

    weight = F.col("usual") * F.pow(
        0.5, F.datediff(F.lit(end), "d") / _SHARE_HALF_LIFE_DAYS
    )
    curve = (
        market.filter(~is_training)
        .agg(F.collect_list(F.struct("d", "expected")))
        .scalar()
    )
    share = F.col("weight") / market.agg(F.sum(weight)).scalar()
    return (
        training.join(market, "d")
        .groupBy("location")
        .agg(F.sum(weight * F.col("jobs") / F.col("total")).alias("weight"))
        .withColumn("curve", curve)
        .select("location", share.alias("share"), F.inline("curve"))
        .join(counts.filter(~is_training), ["location", "d"], "left")
        .select(
            "location",
            "d",
            F.coalesce("jobs", F.lit(0)).alias("actual"),
            (F.col("share") * F.col("expected")).alias("forecast"),
        )
    )
