"""Compute and publish all dashboard panels for one filter."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.filters import JobFilter
from postingmill.functions.taxonomy import Taxonomy
from postingmill.operators import categories, reports
from postingmill.operators.grouping import with_position
from postingmill.scratch import materialize, scratch_scope
from postingmill.session import run_concurrently
from postingmill.sources import files
from postingmill.sources.editions import VersionedDirectory

# Panel name -> (label column, value column).
PANELS = {
    "job_listing": ("job_id", "avg_salary"),
    "listing_kpis": ("figure", "value"),
    "daily_trend": ("d", "jobs"),
    "top_companies": ("company", "c"),
    "salary_histogram": ("range", "c"),
    "skill_category_overview": ("cat", "c"),
    "category_report": ("category", "postings"),
}


def _write(folder: str, panel_name: str, df: DataFrame) -> DataFrame:
    return files.write_parquet(df, f"{folder}/{panel_name}")


def _write_listing_panels(folder: str, jobs: DataFrame, job_filter: JobFilter) -> None:
    listing = _write(folder, "job_listing", reports.job_listing(jobs, job_filter))
    _write(folder, "listing_kpis", reports.listing_kpis(listing))


def _write_charts(folder: str, jobs: DataFrame, job_filter: JobFilter) -> None:
    _write(
        folder, "daily_trend", with_position(reports.daily_trend(jobs, job_filter), "d")
    )
    _write(folder, "top_companies", reports.top_companies(jobs, job_filter))
    _write(
        folder,
        "salary_histogram",
        with_position(reports.salary_histogram(jobs, job_filter), "bin"),
    )


def _write_category_panels(
    folder: str,
    jobs: DataFrame,
    job_skills: DataFrame,
    taxonomy: Taxonomy,
    descriptions: DataFrame,
) -> None:
    breakdown, overview = categories.breakdown_and_overview(jobs, job_skills, taxonomy)
    overview = _write(folder, "skill_category_overview", overview)
    _write(
        folder,
        "category_report",
        categories.category_report(breakdown, overview, descriptions),
    )


class Dashboard:
    """Dashboard panels published under ``root``. A refresh replaces all of them atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._editions = VersionedDirectory(spark, root)

    def refresh(
        self,
        jobs: DataFrame,
        job_skills: DataFrame,
        job_filter: JobFilter,
        taxonomy: Taxonomy = Taxonomy(),
        skill_categories: DataFrame | None = None,
    ) -> None:
        """Publish all panels. The filter is applied once, so they describe the same jobs."""
        if skill_categories is None:
            skill_categories = taxonomy.descriptions(self.spark)
        with scratch_scope(self.spark), self._editions.publish() as folder:
            filtered_jobs = materialize(
                reports.matching_jobs(jobs, job_filter), "matching-jobs"
            )
            run_concurrently(
                self.spark,
                lambda: _write_category_panels(
                    folder, filtered_jobs, job_skills, taxonomy, skill_categories
                ),
                lambda: _write_listing_panels(folder, filtered_jobs, job_filter),
                lambda: _write_charts(folder, filtered_jobs, job_filter),
            )

    def panel(self, name: str) -> DataFrame:
        """Read a published panel with all its columns."""
        return self._editions.read(name)

    def digest(self) -> DataFrame:
        """Union all published panels into one table of (panel, position, label, value)."""
        panels = run_concurrently(
            self.spark, *(partial(self._digest_of, name) for name in PANELS)
        )
        return reduce(DataFrame.union, panels)

    def _digest_of(self, name: str) -> DataFrame:
        df = self.panel(name)
        label_col, value_col = PANELS[name]
        if name == "listing_kpis":
            position = F.array_position(F.lit(df.columns), F.col(label_col))
            df = df.unpivot([], df.columns, label_col, value_col).withColumn(
                "position", position
            )
        return df.select(
            F.lit(name).alias("panel"),
            F.col("position").cast("int"),
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )
