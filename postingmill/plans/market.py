"""Market-wide company, location and salary analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postingmill.functions.filters import JobFilter
from postingmill.models import forecast, pay_periods, salary
from postingmill.operators import market, pay, sketches
from postingmill.plans.common import REPORT_FILTER, cast_decimals_to_double
from postingmill.sources.dataset import DatasetReader


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate job counts and mean salary by month, company and location, with all subtotals."""
    return market.cube(DatasetReader(spark, data_dir).jobs())


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's job volume, reach, active period, median salary and top skill."""
    reader = DatasetReader(spark, data_dir)
    return cast_decimals_to_double(
        market.company_profiles(reader.jobs(), reader.job_skills())
    )


def salary_percentiles_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary percentiles for each location."""
    return cast_decimals_to_double(
        pay.compute_percentiles_by_location(DatasetReader(spark, data_dir).jobs())
    )


def annualized_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each posting's hourly, weekly or monthly pay to an annual salary."""
    return cast_decimals_to_double(
        pay.annualize_salaries(DatasetReader(spark, data_dir).deliveries())
    )


def infer_pay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each stored job's pay period and annual salary, as ``jobs`` records neither."""
    reader = DatasetReader(spark, data_dir)
    return cast_decimals_to_double(
        pay_periods.infer_pay_periods(reader.jobs(), reader.deliveries())
    )


def salary_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each employer's postings that disclose a salary.

    Only postings with a salary appear on the dashboard.
    """
    return pay.compute_disclosure_rates(DatasetReader(spark, data_dir).deliveries())


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers among jobs with the same title."""
    return cast_decimals_to_double(
        pay.find_outliers(DatasetReader(spark, data_dir).jobs())
    )


def approx_rolling_kpis(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Compute 30-day rolling job counts and approximate distinct company and location counts."""
    return sketches.estimate_rolling_kpis(
        DatasetReader(spark, data_dir).jobs(), job_filter
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles for each company."""
    return sketches.estimate_salary_quantiles(DatasetReader(spark, data_dir).jobs())


def estimate_missing_salaries(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 7, 23)
) -> DataFrame:
    """Estimate annual salaries for postings without one and for a labelled holdout set."""
    deliveries = DatasetReader(spark, data_dir).deliveries()
    return cast_decimals_to_double(
        salary.estimate_missing_salaries(deliveries, test_from)
    )


def forecast_daily_postings(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2025, 3, 3),
    train_until: date = date(2025, 7, 16),
) -> DataFrame:
    """Return a two-week forecast of daily postings per location, with the actual counts."""
    jobs = DatasetReader(spark, data_dir).jobs()
    return forecast.forecast_daily_postings(jobs, train_from, train_until)
