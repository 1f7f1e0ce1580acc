"""Approximate aggregates from mergeable sketches, whose size does not grow with row count."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.filters import DEFAULT_LOOK_BACK_DAYS, JobFilter
from postingmill.functions.skills import is_real_skill
from postingmill.operators.reports import build_date_spine, matching_jobs

# 2**14 registers give a standard error of 0.8% in 16 KiB, and near-exact counts for small sets.
_HLL_PRECISION = 14

# The rank error of an estimated quantile is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many skills bounds each estimate's error at 0.043% of the table's row count.
_MAX_TRACKED_SKILLS = 6000
_SKETCH_MERGE_GROUPS = 256


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_PRECISION
    )


def estimate_rolling_kpis(
    jobs: DataFrame, job_filter: JobFilter, look_back_days: int = DEFAULT_LOOK_BACK_DAYS
) -> DataFrame:
    """Estimate KPIs over the look-back window ending on each day of the filter's date range.

    Sketches are built once per posting date and then merged for each window.
    """
    extended_filter = replace(
        job_filter, start=job_filter.start - timedelta(days=look_back_days)
    )
    daily_sketches = (
        matching_jobs(jobs, extended_filter)
        .groupBy("date_posted")
        .agg(
            F.count("*").alias("jobs"),
            _distinct_sketch("company").alias("companies"),
            _distinct_sketch("location").alias("locations"),
        )
    )
    window_ends = F.sequence(
        F.greatest("date_posted", F.lit(job_filter.start)),
        F.least(F.date_add("date_posted", look_back_days), F.lit(job_filter.end)),
    )
    rolling_kpis = (
        daily_sketches.withColumn("d", F.explode(window_ends))
        .groupBy("d")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies"),
            F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("locations"),
        )
    )
    date_spine = build_date_spine(jobs.sparkSession, job_filter.start, job_filter.end)
    return (
        date_spine.join(rolling_kpis, "d", "left")
        .fillna(0)
        .withColumnRenamed("d", "as_of")
    )


def estimate_skill_reach(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Estimate the number of distinct companies and locations per skill."""
    return (
        job_skills.filter(is_real_skill(F.col("skill")))
        .join(jobs, "job_id")
        .groupBy("skill")
        .agg(
            F.hll_sketch_estimate(_distinct_sketch("company")).alias("companies"),
            F.hll_sketch_estimate(_distinct_sketch("location")).alias("locations"),
        )
    )


def estimate_salary_quantiles(jobs: DataFrame) -> DataFrame:
    """Estimate salary quantiles per company. Each is an observed salary, not an interpolation."""
    estimates = F.percentile_approx(
        F.col("avg_salary").cast("double"),
        list(_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        jobs.filter(F.col("avg_salary").isNotNull())
        .groupBy("company")
        .agg(
            F.count("*").alias("jobs"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def frequent_skills(job_skills: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all skills in at least ``min_share`` of the skill rows, with estimated counts.

    Skills up to 0.1 percentage points below the threshold may also be returned. Only sketches are
    shuffled, never the long tail of rare skills, and they are merged in two stages.
    """
    if min_share <= 0.001:
        raise ValueError("the sketch cannot tell shares of 0.1% or less from zero")
    cutoff = min_share - 0.0005
    partial_sketches = (
        job_skills.filter(F.col("skill").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(skill, {_MAX_TRACKED_SKILLS})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant because a global aggregate would emit an empty sketch for empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_SKILLS})").alias("sketch"),
    )
    return (
        merged.select(
            "rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_SKILLS})")),
        )
        .filter(F.col("count") >= F.col("rows") * cutoff)
        .select(F.col("item").alias("skill"), F.col("count").alias("mentions"))
    )
