"""Queries for skill demand and the relationships among skills and jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postingmill.models import category_suggestions, segments, substitutes
from postingmill.operators import (
    baskets,
    bullets,
    categories,
    centrality,
    demand,
    similarity,
    sketches,
)
from postingmill.plans.common import REPORT_DATE
from postingmill.sources.dataset import DatasetReader


def classify_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored skill with its cleaned text and its overview and detail categories."""
    reader = DatasetReader(spark, data_dir)
    return categories.classify_skills(reader.job_skills(), reader.taxonomy())


def weekly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill category's weekly share of jobs."""
    reader = DatasetReader(spark, data_dir)
    return categories.weekly_share(
        reader.jobs(), reader.job_skills(), reader.taxonomy()
    )


def uncategorized_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in uncategorized skills as candidates for new rules."""
    reader = DatasetReader(spark, data_dir)
    return categories.uncategorized_words(reader.job_skills(), reader.taxonomy())


def skills_in_bullets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per known skill, including mentions inside long bullet points."""
    return bullets.skills_in_bullets(DatasetReader(spark, data_dir).job_skills())


def skill_demand_shift(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compare skill demand in the last 30 days with the previous 30 days."""
    reader = DatasetReader(spark, data_dir)
    return demand.demand_shift(reader.jobs(), reader.job_skills(), today)


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salaries for each skill with the average salary in the same locations."""
    reader = DatasetReader(spark, data_dir)
    return demand.salary_premium(reader.jobs(), reader.job_skills())


def top_skills_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five skills by job count for each location."""
    reader = DatasetReader(spark, data_dir)
    return demand.top_skills_per_location(reader.jobs(), reader.job_skills())


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their lift."""
    reader = DatasetReader(spark, data_dir)
    return baskets.skill_pairs(reader.jobs(), reader.job_skills())


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four skills."""
    reader = DatasetReader(spark, data_dir)
    return baskets.frequent_skill_sets(reader.jobs(), reader.job_skills())


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score skills by PageRank centrality in the skill co-occurrence graph."""
    reader = DatasetReader(spark, data_dir)
    return centrality.skill_centrality(reader.jobs(), reader.job_skills())


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each job to another job with a nearly identical skill set."""
    reader = DatasetReader(spark, data_dir)
    return similarity.find_similar_jobs(reader.jobs(), reader.job_skills())


def approx_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers and locations per skill."""
    reader = DatasetReader(spark, data_dir)
    return sketches.estimate_skill_reach(reader.jobs(), reader.job_skills())


def approx_frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent skills in ``job_skills`` with approximate counts."""
    return sketches.frequent_skills(DatasetReader(spark, data_dir).job_skills())


def job_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into eight segments by their skills, without using the curated categories."""
    reader = DatasetReader(spark, data_dir)
    return segments.job_segments(reader.jobs(), reader.job_skills())


def suggest_skill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for uncategorized skills based on co-occurrence in postings."""
    reader = DatasetReader(spark, data_dir)
    return category_suggestions.suggest_categories(
        reader.job_skills(), reader.taxonomy()
    )


def related_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants and substitutes for each skill."""
    return substitutes.related_skills(DatasetReader(spark, data_dir).job_skills())
