"""Shared helpers for the predefined queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from postingmill.functions.filters import JobFilter
from postingmill.scratch import new_folder_path, temporary_folder
from postingmill.session import run_concurrently
from postingmill.sources.dataset import DatasetReader
from postingmill.sources.landing import LandingZone
from postingmill.sources.store import PostingStore

# Default as-of date for the queries.
REPORT_DATE = date(2025, 7, 30)
REPORT_FILTER = JobFilter.as_of(REPORT_DATE)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


@contextmanager
def temporary_landing_zone(data: DatasetReader) -> Iterator[LandingZone]:
    """Yield an empty landing zone in the scratch folder and remove it on exit."""
    with temporary_folder(data.spark, "landing") as folder:
        yield LandingZone(data.spark, folder)


def create_empty_store(data: DatasetReader) -> PostingStore:
    """Create a store with no tables in the scratch folder."""
    return PostingStore(data.spark, new_folder_path(data.spark, "store"))


def create_store_copy(data: DatasetReader) -> PostingStore:
    """Create a scratch store with copies of the dataset's ``jobs`` and ``job_skills`` tables."""
    store = create_empty_store(data)
    store.replace(data.jobs(), data.job_skills())
    return store


@contextmanager
def sandbox(
    data: DatasetReader,
    make_store: Callable[[DatasetReader], PostingStore] = create_store_copy,
) -> Iterator[tuple[LandingZone, PostingStore]]:
    """Yield a temporary landing zone populated with the archived objects, and a scratch store.

    The store remains available after the context exits.
    """
    with temporary_landing_zone(data) as zone:
        _, store = run_concurrently(
            data.spark,
            lambda: zone.write(data.archived_objects()),
            lambda: make_store(data),
        )
        yield zone, store
