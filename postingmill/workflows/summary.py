"""Incrementally maintained summary of job counts and salaries by posting date and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.operators.cleaning import clean_deliveries
from postingmill.schemas import DELIVERY_ORDER
from postingmill.sources import files
from postingmill.sources.editions import VersionedDirectory
from postingmill.workflows.load import select_new_postings

_GROUP_COLUMNS = ("date_posted", "location")
_SALARY_SUM_TYPE = "decimal(38,3)"
_SUMMARY_SCHEMA = f"""
    date_posted date, location string, jobs bigint, salary_sum {_SALARY_SUM_TYPE}, salary_top decimal(19,3)
"""


def _as_summary_rows(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        *_GROUP_COLUMNS,
        F.lit(1).alias("jobs"),
        F.col("avg_salary").cast(_SALARY_SUM_TYPE).alias("salary_sum"),
        F.col("avg_salary").alias("salary_top"),
    )


def _aggregate_summary_rows(summary_rows: DataFrame) -> DataFrame:
    return summary_rows.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("jobs").alias("jobs"),
        F.sum("salary_sum").alias("salary_sum"),
        F.max("salary_top").alias("salary_top"),
    )


class DailySummary:
    """Summary of ``base_jobs`` and all subsequently merged postings, stored under ``root``.

    Each version contains the summary and the postings it added. Both are published atomically,
    so no posting is double-counted after an interrupted run or a replay. In older versions, only
    the ``summary`` may be expired.
    """

    def __init__(self, spark: SparkSession, root: str, base_jobs: DataFrame):
        self.spark = spark
        self._base_jobs = base_jobs
        self._editions = VersionedDirectory(spark, root)

    def create(self) -> None:
        """Summarize the base jobs unless a summary already exists."""
        if self._editions.current() is None:
            with self._editions.publish() as folder:
                _aggregate_summary_rows(
                    _as_summary_rows(self._base_jobs)
                ).write.parquet(f"{folder}/summary")

    def read(self) -> DataFrame:
        """Read the current summary. Null dates and locations form their own groups."""
        return self._editions.read("summary", _SUMMARY_SCHEMA)

    def merge(self, deliveries: DataFrame) -> None:
        """Add postings that have not been counted yet. Late arrivals update earlier dates."""
        self.create()
        cleaned = clean_deliveries(deliveries).select(
            "job_id", *_GROUP_COLUMNS, "avg_salary", *DELIVERY_ORDER
        )
        new_postings = select_new_postings(cleaned, self._counted_ids(), DELIVERY_ORDER)
        with self._editions.publish() as folder:
            added = files.write_parquet(new_postings, f"{folder}/added")
            merged = _aggregate_summary_rows(
                self.read().unionByName(_as_summary_rows(added))
            )
            merged.write.parquet(f"{folder}/summary")

    def _counted_ids(self) -> DataFrame:
        ids = self._base_jobs.select("job_id")
        *paths, _initial_path = (
            f"{folder}/added" for folder in self._editions.published()
        )
        return (
            ids.union(self.spark.read.schema(ids.schema).parquet(*paths))
            if paths
            else ids
        )
