"""Data quality checks for the stored tables and the source feed."""

from pyspark.sql import DataFrame, SparkSession

from postingmill.operators import history, matching, quality
from postingmill.plans.common import cast_decimals_to_double
from postingmill.sources.dataset import DatasetReader


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks: key uniqueness, skill row count and the top ten skills."""
    reader = DatasetReader(spark, data_dir)
    return quality.standing_checks(reader.jobs(), reader.job_skills())


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each integrity rule the load should enforce."""
    reader = DatasetReader(spark, data_dir)
    return quality.integrity_audit(reader.jobs(), reader.job_skills())


def fetch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new posting counts and delivery lag per fetch date."""
    reader = DatasetReader(spark, data_dir)
    return history.compute_freshness(reader.deliveries(), reader.jobs())


def ignored_posting_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored fields that are stale because the load is insert-only."""
    reader = DatasetReader(spark, data_dir)
    return history.find_stale_fields(reader.deliveries(), reader.jobs())


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each posting's SCD Type 2 history, with a validity interval per version."""
    return cast_decimals_to_double(
        history.build_version_history(DatasetReader(spark, data_dir).deliveries())
    )


def readvertised_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that repost a vacancy under a new ID within 30 days."""
    return cast_decimals_to_double(
        history.find_readvertised_jobs(DatasetReader(spark, data_dir).jobs())
    )


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posting IDs that refer to the same vacancy."""
    return matching.cluster_vacancies(DatasetReader(spark, data_dir).deliveries())


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name to its canonical spelling."""
    return matching.cluster_company_names(DatasetReader(spark, data_dir).jobs())
