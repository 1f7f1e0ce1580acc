"""Repair imported or manually edited tables to meet the constraints enforced on load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.salary import midpoint
from postingmill.functions.skills import NO_SKILLS_PLACEHOLDER, normalize_skill
from postingmill.operators.cleaning import fill_salary_bounds
from postingmill.operators.quality import verify_keys
from postingmill.schemas import JOB_COLUMNS
from postingmill.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from postingmill.sources.store import PostingStore

_SALARY_COLUMNS = ("salary_min", "salary_max", "avg_salary")


def _repair_jobs(jobs: DataFrame) -> DataFrame:
    """Fill missing salary bounds and recompute the midpoint.

    ``stays`` flags jobs that have a salary, and ``repaid`` flags jobs whose salary changed.
    """
    return (
        fill_salary_bounds(jobs.withColumn("pay", F.struct(*_SALARY_COLUMNS)))
        .withColumn("avg_salary", midpoint(F.col("salary_min"), F.col("salary_max")))
        .select(
            *JOB_COLUMNS,
            F.col("salary_min").isNotNull().alias("stays"),
            (F.struct(*_SALARY_COLUMNS) != F.col("pay")).alias("repaid"),
        )
    )


def _normalize_skills(job_skills: DataFrame) -> DataFrame:
    """Normalize and deduplicate skills, flagging changes as ``altered``. Blanks become null."""
    normalized = F.nullif(normalize_skill(F.col("stored")), F.lit(""))
    is_unchanged = F.coalesce(F.col("skill") == F.col("stored"), F.lit(False))
    return (
        job_skills.withColumnRenamed("skill", "stored")
        .withColumn("skill", normalized)
        .groupBy("job_id", "skill")
        .agg(((F.count("*") > 1) | ~F.bool_and(is_unchanged)).alias("altered"))
    )


def _find_rejected_skills(job_skills: DataFrame, repaired_jobs: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("job_id").isNull(), "no job id")
        .when(F.col("stays").isNull(), "unknown job")
        .when(~F.col("stays"), "job without salary")
    )
    joined = job_skills.join(repaired_jobs.select("job_id", "stays"), "job_id", "left")
    return joined.select("job_id", "skill", reason.alias("reason")).dropna(
        subset="reason"
    )


def repair_tables(store: PostingStore) -> DataFrame:
    """Repair the jobs and job skills tables together and return each ``job_id`` and ``status``.

    A missing salary bound is filled from the other and the midpoint is recomputed. Skills are
    normalized, blanks and duplicates are dropped, and jobs without skills get the placeholder.
    Jobs with neither bound, their skill rows and orphaned skill rows cannot be repaired: they are
    moved, unchanged and with a ``reason``, to a new version of ``store.quarantine``. The status is
    'quarantined', 'repaired' or 'unchanged'. Nothing is rewritten if both tables are valid.
    """
    store.recover()
    jobs = store.jobs()
    job_skills = store.job_skills()
    repaired_jobs = _repair_jobs(jobs)
    skills = materialize(_normalize_skills(job_skills), "mended-skills")
    rejected_skills, rejected_count = materialize_with_count(
        _find_rejected_skills(job_skills, repaired_jobs), "homeless"
    )

    skill_changes = skills.groupBy("job_id").agg(F.bool_or("altered").alias("altered"))
    status = (
        F.when(~F.col("stays"), "quarantined")
        .when(F.col("repaid") | F.coalesce("altered", F.lit(True)), "repaired")
        .otherwise("unchanged")
    )
    statuses, metrics = materialize_with_metrics(
        repaired_jobs.join(skill_changes, "job_id", "left").select(
            "job_id", status.alias("status")
        ),
        "repair-statuses",
        changes=F.count_if(F.col("status") != "unchanged"),
    )
    valid_jobs = repaired_jobs.filter("stays")
    valid_skills = (
        valid_jobs.join(skills.dropna(subset="skill"), "job_id", "left")
        .select("job_id", "skill")
        .fillna({"skill": NO_SKILLS_PLACEHOLDER})
    )
    verify_keys(valid_jobs, valid_skills)
    if rejected_count or metrics["changes"]:
        rejected_jobs = jobs.filter(F.coalesce("salary_min", "salary_max").isNull())
        with store.quarantine.publish() as folder:
            rejected_jobs.withColumn("reason", F.lit("no salary")).write.parquet(
                f"{folder}/jobs"
            )
            rejected_skills.write.parquet(f"{folder}/job_skills")
        store.replace(valid_jobs, valid_skills)
    return statuses
