"""Arrival notifications: events that each list newly landed objects, delivered at least once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Processing order of notification records.
NOTIFICATION_ORDER = ("event_time", "event_id", "record_no")


def extract_object_keys() -> Column:
    """Return the object key of each record in an event; null where any nested field is missing."""
    return F.col("records.s3.object.key")


def announcements(events: DataFrame) -> DataFrame:
    """Explode events into one row per record, with ``record_no`` and ``object_key``."""
    records = F.posexplode(extract_object_keys()).alias("record_no", "object_key")
    return events.select("event_id", "event_time", records)


def with_status(notifications: DataFrame, objects: DataFrame) -> DataFrame:
    """Add each notification record's status, based on whether its object exists and is readable.

    ``status`` is 'missing', 'unreadable' or 'loaded'; after the first failure within an event,
    its remaining records are 'skipped'.
    """
    object_status = (
        F.when(F.col("readable"), "loaded")
        .when(F.col("found"), "unreadable")
        .otherwise("missing")
    )
    records = notifications.join(
        objects.select("object_key", "found", "readable"), "object_key", "left"
    ).select(*notifications.columns, object_status.alias("status"))
    failures = (
        records.filter(F.col("status") != "loaded")
        .groupBy("event_id")
        .agg(F.min("record_no").alias("failed_at"))
    )
    status = F.when(F.col("record_no") > F.col("failed_at"), "skipped").otherwise(
        F.col("status")
    )
    return (
        records.join(failures, "event_id", "left")
        .withColumn("status", status)
        .drop("failed_at")
    )


def reconcile(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile notifications against the landing zone listing by object key.

    An object is 'missing' if it has a notification but is not listed, 'unannounced' if it has no
    notification, 'stale' if it was modified after its latest notification, and otherwise 'ok'.
    """
    notification_stats = (
        announcements(events)
        .filter(F.col("object_key").isNotNull())
        .groupBy("object_key")
        .agg(
            F.count_distinct("event_id").alias("notices"),
            F.max("event_time").alias("last_notice"),
        )
    )
    status = (
        F.when(F.col("last_modified").isNull(), "missing")
        .when(F.col("last_notice").isNull(), "unannounced")
        .when(F.col("last_notice") < F.col("last_modified"), "stale")
        .otherwise("ok")
    )
    return (
        listing.join(notification_stats, "object_key", "full")
        .select("object_key", "notices", "last_notice", status.alias("status"))
        .fillna({"notices": 0})
    )
