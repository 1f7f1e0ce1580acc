"""Storage for the ``jobs`` and ``job_skills`` tables as plain Parquet directories.

Layout under the store's root::

    tables/<version>/jobs/posted_month=<month>/
    tables/<version>/job_skills/posted_month=<month>/
    tables/<version>/borrowed.json    references to partitions reused from earlier versions
    quarantine/<number>/        rows quarantined by each repair
    loads/<number>/postings/    postings added by each load, with their lineage
    objects/                    ledger of processed and unreadable landing zone objects

Parquet has no transactions, so a load takes three steps: it stages its new postings, appends
their skills, and appends the jobs last. A job is therefore never visible without its skills, and
a load interrupted at any point can be recovered from its staged data. Concurrent writers are not
supported.
"""

import json
import logging
import posixpath
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postingmill import schemas
from postingmill.operators.cleaning import skill_row_count, skill_rows
from postingmill.session import run_concurrently
from postingmill.sources import files
from postingmill.sources.editions import VersionedDirectory
from postingmill.sources.ledger import ObjectLedger

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 8 << 20

_MONTH_COLUMN = "posted_month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FINISHED = "_FINISHED"
_PARTITION_REFERENCES_FILE = "borrowed.json"

# A table's month partition directory names, keyed by the version that contains them.
MonthFolders = dict[str, list[str]]


@dataclass(frozen=True)
class StagedLoad:
    """A load's durably staged postings and the number of rows they add to each table."""

    folder: str
    postings: DataFrame
    job_count: int
    skill_count: int


def _rebalance_by_month(postings_df: DataFrame) -> DataFrame:
    # Rebalancing produces one file for a small partition and splits a large one across many tasks.
    return postings_df.withColumn(_MONTH_COLUMN, F.trunc("date_posted", "month")).hint(
        "rebalance", _MONTH_COLUMN
    )


def _build_job_rows(postings_df: DataFrame) -> DataFrame:
    typed_columns = (
        F.col(name).cast(data_type) for name, data_type in schemas.JOB_TYPES.items()
    )
    return _rebalance_by_month(postings_df.select(*typed_columns))


def _build_skill_rows(postings_df: DataFrame) -> DataFrame:
    return skill_rows(
        _rebalance_by_month(postings_df).select("job_id", "skills", _MONTH_COLUMN)
    )


def _get_partitioned_schema(table: str) -> str:
    return f"{schemas.STORED_TABLES[table]}, {_MONTH_COLUMN} date"


def _append_to_table(rows: DataFrame, edition: str, table: str) -> None:
    files.append_parquet(rows, f"{edition}/{table}", partition_by=_MONTH_COLUMN)


class PostingStore:
    """Manages both tables under ``root`` and the metadata that makes loads idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = ObjectLedger(spark, f"{self.root}/objects")
        self.quarantine = VersionedDirectory(spark, f"{self.root}/quarantine")
        self._tables = VersionedDirectory(spark, f"{self.root}/tables")
        self._loads = VersionedDirectory(spark, f"{self.root}/loads")

    def create(self) -> None:
        """Create both tables, empty, if they do not exist."""
        if self._tables.current() is None:
            with self._tables.publish() as version_dir:
                for table in schemas.STORED_TABLES:
                    files.make_folder(self.spark, f"{version_dir}/{table}")

    def jobs(self) -> DataFrame:
        """Read the ``jobs`` table.

        A DataFrame snapshots its file listing when it is created. If a load may be running, call
        this before ``job_skills``.
        """
        return self._read("jobs").drop(_MONTH_COLUMN)

    def job_skills(self) -> DataFrame:
        """Read the ``job_skills`` table."""
        return self._read("job_skills").drop(_MONTH_COLUMN)

    def posted_between(self, start: date, end: date) -> tuple[DataFrame, DataFrame]:
        """Read jobs in a date range and a superset of their skills, pruning other partitions."""
        in_range = F.col(_MONTH_COLUMN).between(start.replace(day=1), end)
        jobs_df = self._read("jobs").filter(
            in_range & F.col("date_posted").between(start, end)
        )
        skills_df = self._read("job_skills").filter(
            in_range | F.col(_MONTH_COLUMN).isNull()
        )
        return jobs_df.drop(_MONTH_COLUMN), skills_df.drop(_MONTH_COLUMN)

    def replace(self, jobs_df: DataFrame, skills_df: DataFrame) -> None:
        """Atomically overwrite both tables.

        To avoid a join, skill rows are stored in the null partition until ``compact`` is run.
        """
        self.recover()
        self.ledger.forget_processed()
        undated_skills_df = skills_df.select(
            "job_id", "skill", F.lit(None).cast("date").alias(_MONTH_COLUMN)
        )
        self._publish(
            {"jobs": _build_job_rows(jobs_df), "job_skills": undated_skills_df}
        )

    def replace_postings(self, postings_df: DataFrame) -> None:
        """Atomically upsert cleaned postings with unique IDs, replacing all rows with those IDs.

        Parquet files are immutable, so affected partitions are rewritten into a new version
        without the old rows. That version references all other partitions without copying them.
        """
        self.recover()
        tables = {
            "jobs": _build_job_rows(postings_df),
            "job_skills": _build_skill_rows(postings_df),
        }
        partition_refs = {}
        for table, output_df in tables.items():
            months_df = (
                self._read(table)
                .join(postings_df, "job_id", "left_semi")
                .select(_MONTH_COLUMN)
                .distinct()
            )
            affected_partitions = {
                f"{_MONTH_COLUMN}={month or _NULL_PARTITION}"
                for (month,) in months_df.collect()
            }
            partitions_to_rewrite, partition_refs[table] = self._split_months(
                table, affected_partitions
            )
            for existing_df in self._read_months(table, partitions_to_rewrite):
                output_df = output_df.unionByName(
                    existing_df.join(postings_df, "job_id", "left_anti")
                )
            tables[table] = output_df
        self._publish(tables, partition_refs)

    def compact(self) -> None:
        """Compact both tables into a few large files, partitioning skills by their job's month.

        Frequent small loads create many small files, and ``replace`` leaves skill rows in the null
        partition. The new version references no earlier versions, so they can all be expired.
        """
        self.recover()
        jobs_df = self.jobs()
        dated_skills_df = self.job_skills().join(
            jobs_df.select("job_id", "date_posted"), "job_id", "left"
        )
        self._publish(
            {
                "jobs": _build_job_rows(jobs_df),
                "job_skills": _rebalance_by_month(dated_skills_df).drop("date_posted"),
            }
        )

    def merge_small_files(self, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact only the partitions with multiple files averaging under ``small_bytes``.

        The new version references all other partitions, so the cost scales with recent loads
        rather than table size. No version is created if no partition needs compaction.
        """
        self.recover()
        tables, partition_refs = {}, {}
        for table in schemas.STORED_TABLES:
            fragmented_partitions = self._fragmented_months(table, small_bytes)
            partitions_to_rewrite, partition_refs[table] = self._split_months(
                table, fragmented_partitions
            )
            if fragmented_partitions:
                df = reduce(
                    DataFrame.union, self._read_months(table, partitions_to_rewrite)
                )
                tables[table] = df.hint("rebalance", _MONTH_COLUMN)
        if tables:
            self._publish(tables, partition_refs)

    def stage(self, new_postings_df: DataFrame) -> StagedLoad:
        """Begin a load by staging cleaned postings, whose IDs must be unique and not yet stored."""
        if self._unfinished_load():
            raise RuntimeError("the previous load is unfinished; call recover() first")
        counts = Observation()
        observed_df = new_postings_df.observe(
            counts,
            F.count("*").alias("jobs"),
            F.sum(skill_row_count(F.col("skills"))).alias("skills"),
        )
        with self._loads.publish() as load_dir:
            staged_df = files.write_parquet(observed_df, f"{load_dir}/postings")
        return StagedLoad(
            load_dir, staged_df, counts.get["jobs"], counts.get["skills"] or 0
        )

    def append_skills(self, load: StagedLoad) -> None:
        """Append the staged skill rows. This is the first of a load's two table writes."""
        if load.job_count:
            _append_to_table(
                _build_skill_rows(load.postings), self._tables.current(), "job_skills"
            )

    def append_jobs(self, load: StagedLoad) -> None:
        """Append the staged jobs and mark the load finished. Call after ``append_skills``."""
        if load.job_count:
            _append_to_table(
                _build_job_rows(load.postings), self._tables.current(), "jobs"
            )
        files.write_marker(self.spark, f"{load.folder}/{_FINISHED}")

    def recover(self) -> bool:
        """Finish any interrupted load and return whether one was found.

        Either write may have partially completed, so only missing rows are appended. This is
        the only time that loading reads ``job_skills``.
        """
        load_dir = self._unfinished_load()
        if load_dir is None:
            return False
        log.warning("finishing the interrupted load %s", load_dir)
        staged_df = self._loads.read("postings")
        written_jobs_df, written_skills_df = (
            df.join(staged_df, "job_id", "left_semi")
            for df in (self.jobs(), self.job_skills())
        )
        missing_skills_df = _build_skill_rows(staged_df).join(
            written_skills_df, ["job_id", "skill"], "left_anti"
        )
        missing_jobs_df = _build_job_rows(
            staged_df.join(written_jobs_df, "job_id", "left_anti")
        )
        _append_to_table(missing_skills_df, self._tables.current(), "job_skills")
        _append_to_table(missing_jobs_df, self._tables.current(), "jobs")
        files.write_marker(self.spark, f"{load_dir}/{_FINISHED}")
        return True

    def staged_postings(self, schema: str) -> DataFrame:
        """Read the columns in ``schema``, such as lineage, from every load's staged postings."""
        paths = [f"{load_dir}/postings" for load_dir in self._loads.published()]
        return self.spark.read.schema(schema).parquet(*paths)

    def _unfinished_load(self) -> str | None:
        load_dir = self._loads.current()
        return (
            load_dir
            if load_dir and not files.exists(self.spark, f"{load_dir}/{_FINISHED}")
            else None
        )

    def _read(self, table: str) -> DataFrame:
        current_df = self._tables.read(table, _get_partitioned_schema(table))
        return reduce(
            DataFrame.union, self._read_months(table, self._borrowed(table)), current_df
        )

    def _read_months(self, table: str, partitions: MonthFolders) -> Iterator[DataFrame]:
        for version, names in partitions.items():
            if names:
                base_path = f"{self._tables.root}/{version}/{table}"
                reader = self.spark.read.schema(_get_partitioned_schema(table)).option(
                    "basePath", base_path
                )
                yield reader.parquet(*(f"{base_path}/{name}" for name in names))

    def _borrowed(self, table: str) -> MonthFolders:
        refs_json = files.read_text(
            self.spark, f"{self._tables.current()}/{_PARTITION_REFERENCES_FILE}"
        )
        partitions = json.loads(refs_json)[table] if refs_json else {}
        return {version: names for version, names in partitions.items() if names}

    def _month_folders(self, table: str) -> MonthFolders:
        version_dir = self._tables.current()
        names = files.list_child_names(self.spark, f"{version_dir}/{table}")
        current_partitions = [name for name in names if name.startswith(_MONTH_COLUMN)]
        return self._borrowed(table) | {
            posixpath.basename(version_dir): current_partitions
        }

    def _split_months(
        self, table: str, partition_names: set[str]
    ) -> tuple[MonthFolders, MonthFolders]:
        """Split a table's partition directories into those in ``partition_names`` and the rest."""
        partitions = self._month_folders(table).items()
        selected = {
            version: sorted(partition_names.intersection(names))
            for version, names in partitions
        }
        return selected, {
            version: sorted(set(names) - partition_names)
            for version, names in partitions
        }

    def _fragmented_months(self, table: str, small_bytes: int) -> set[str]:
        file_counts, total_bytes = Counter(), Counter()
        for version, names in self._month_folders(table).items():
            base_path = f"{self._tables.root}/{version}/{table}"
            for name in names:
                file_count, size_bytes = files.get_disk_usage(
                    self.spark, f"{base_path}/{name}"
                )
                file_counts[name] += file_count
                total_bytes[name] += size_bytes
        return {
            name
            for name in file_counts
            if file_counts[name] > max(total_bytes[name] / small_bytes, 1)
        }

    def _publish(
        self,
        tables: dict[str, DataFrame],
        partition_refs: dict[str, MonthFolders] | None = None,
    ) -> None:
        with self._tables.publish() as version_dir:
            for table in schemas.STORED_TABLES.keys() - tables.keys():
                files.make_folder(self.spark, f"{version_dir}/{table}")
            writes = (
                partial(_append_to_table, df, version_dir, table)
                for table, df in tables.items()
            )
            run_concurrently(self.spark, *writes)
            if partition_refs:
                files.write_text(
                    self.spark,
                    f"{version_dir}/{_PARTITION_REFERENCES_FILE}",
                    json.dumps(partition_refs),
                )
