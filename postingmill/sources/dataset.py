"""Reader for a dataset directory that stores each table as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postingmill import schemas
from postingmill.functions.taxonomy import Taxonomy
from postingmill.session import empty_table, apply_required_settings
from postingmill.sources import files


@dataclass(frozen=True)
class DatasetReader:
    """Reads the tables of a dataset with their declared schemas."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_required_settings(self.spark)

    def jobs(self) -> DataFrame:
        """Read the stored postings, one row per ``job_id``."""
        return self._read("jobs", schemas.JOBS)

    def job_skills(self) -> DataFrame:
        """Read the qualification bullets. Rows may be duplicated and both columns are nullable."""
        return self._read("job_skills", schemas.JOB_SKILLS)

    def deliveries(self) -> DataFrame:
        """Read the raw feed postings. Rows with the same ``delivery_id`` are duplicates."""
        return self._read("fetched_postings", schemas.DELIVERIES)

    def archived_objects(self) -> DataFrame:
        """Read the landing zone archive: one row per stored object, with its body.

        Returns an empty DataFrame if the table is missing, as it may be before anything has landed.
        """
        if not files.exists(self.spark, self._path("raw_pages")):
            return empty_table(self.spark, schemas.ARCHIVED_OBJECTS)
        return self._read("raw_pages", schemas.ARCHIVED_OBJECTS)

    def arrival_events(self) -> DataFrame:
        """Read object arrival notifications. Rows with the same ``event_id`` are duplicates."""
        return self._read("arrival_events", schemas.ARRIVAL_EVENTS)

    def report_filters(self) -> DataFrame:
        """Read the dashboard filters requested by users."""
        return self._read("report_filters", schemas.REPORT_FILTERS)

    def skill_categories(self) -> DataFrame:
        """Read the display text of each skill category."""
        return self._read("skill_categories", schemas.SKILL_CATEGORIES)

    def skill_rules(self) -> DataFrame:
        """Read the numbered skill classification rules."""
        return self._read("skill_rules", schemas.SKILL_RULES)

    def taxonomy(self) -> Taxonomy:
        """Build the skill taxonomy from the dataset's classification rules."""
        return Taxonomy.from_table(self.skill_rules())

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
