"""Write raw fetched postings to the landing zone as page files for the load workflow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.functions.json_values import parse_value
from postingmill.functions.object_keys import page_key
from postingmill.schemas import DELIVERY_COLUMNS
from postingmill.session import apply_required_settings, get_task_count
from postingmill.sources.landing import LandingZone


def _object_key() -> Column:
    return page_key(F.to_date("fetched_at"), F.col("page")).alias("object_key")


def assign_fetch_rounds(deliveries: DataFrame) -> DataFrame:
    """Return each fetch with its ``object_key`` and its 1-based ``fetch_round`` within that key."""
    fetch_round = F.row_number().over(
        Window.partitionBy("object_key").orderBy("fetched_at")
    )
    fetches = deliveries.select("fetched_at", "page").distinct()
    return fetches.select("*", _object_key()).withColumn("fetch_round", fetch_round)


def page_records(deliveries: DataFrame) -> DataFrame:
    """Return the records of each page's latest fetch as JSON ``text``, grouped by key and ordered.

    A single shuffle and sort co-locate each page's rows and drop earlier fetches and duplicates.
    """
    spark = apply_required_settings(deliveries.sparkSession)
    record = F.struct(
        *(name for name in deliveries.columns if name not in DELIVERY_COLUMNS)
    )
    page_window = Window.partitionBy("object_key").orderBy(
        F.desc("fetched_at"), "pos", "delivery_id"
    )
    is_latest = F.col("fetched_at") == F.first("fetched_at").over(page_window)
    is_duplicate = F.col("delivery_id").eqNullSafe(
        F.lag("delivery_id").over(page_window)
    )
    highlights = parse_value(F.col("record.job_highlights"))
    nested_record = F.col("record").withField("job_highlights", highlights)
    return (
        deliveries.select(_object_key(), *DELIVERY_COLUMNS, record.alias("record"))
        .repartition(get_task_count(spark), "object_key")
        .withColumn("wanted", is_latest & ~is_duplicate)
        .filter("wanted")
        .select(
            "object_key",
            F.to_json(nested_record, {"ignoreNullFields": "false"}).alias("text"),
        )
    )


def land_pages(deliveries: DataFrame, zone: LandingZone) -> int:
    """Write one JSON array per fetch date and page, and return the number of files.

    Records include every posting column, even those the load does not use. A page refetched on
    the same day overwrites the earlier one, including across runs.
    """
    return zone.write_arrays(page_records(deliveries))
