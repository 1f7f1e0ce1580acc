"""Ad hoc SQL over the stored tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame


def run_sql(
    jobs: DataFrame,
    job_skills: DataFrame,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL over the temporary views ``jobs`` and ``job_skills``.

    A ``:name`` placeholder refers to ``parameters["name"]``. Values are bound as typed literals
    and are never parsed as SQL. Existing session views with the same names are replaced.
    """
    jobs.createOrReplaceTempView("jobs")
    job_skills.createOrReplaceTempView("job_skills")
    return jobs.sparkSession.sql(sql, args=dict(parameters or {}))
