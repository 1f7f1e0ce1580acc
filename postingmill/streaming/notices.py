"""Landing zone monitoring based on the stream of arrival notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.dates import (
    HOUR_MICROS,
    micros_between,
    start_of_hour,
    time_bucket,
)
from postingmill.operators.arrivals import extract_object_keys
from postingmill.streaming.repeats import deduplicate_stream, deduplicate_within_batches


def hourly_traffic(events_df: DataFrame) -> DataFrame:
    """Count distinct events, their records and the distinct objects they reference per clock hour.

    Each event is exploded into one event row plus one row per object, so that a single
    deduplication serves both distinct counts.
    """
    object_keys = F.coalesce(F.array_compact(extract_object_keys()), F.array())
    is_event_row = F.col("object_key").isNull()
    return (
        events_df.withColumn(
            "object_key", F.explode(F.array_append(object_keys, F.lit(None)))
        )
        .select(
            start_of_hour(F.col("event_time")).alias("window_start"),
            "object_key",
            F.when(is_event_row, F.col("event_id")).alias("event_id"),
            F.when(is_event_row, F.array_size("records")).alias("elements"),
        )
        .transform(deduplicate_stream)
        .groupBy("window_start")
        .agg(
            F.count("event_id").alias("events"),
            F.coalesce(F.sum("elements"), F.lit(0)).alias("records"),
            F.count("object_key").alias("objects"),
        )
    )


def timely_notices(
    objects_df: DataFrame, events_df: DataFrame, max_delay_hours: int = 1
) -> DataFrame:
    """Emit one row per landed object, plus one per notification within ``max_delay_hours``.

    Either stream may lag the other. The join key includes a time bucket as well as the object
    key, so a notification is only compared with objects close to it in time, and an object with
    many notifications does not skew one state store partition.
    """
    max_delay_micros = max_delay_hours * HOUR_MICROS
    period = time_bucket(F.col("last_modified"), max_delay_micros)
    bucketed_objects_df = objects_df.select(
        "object_key",
        "last_modified",
        F.explode(F.array(period, period + 1)).alias("period"),
    )
    notifications_df = events_df.select(
        "event_id",
        "event_time",
        time_bucket(F.col("event_time"), max_delay_micros).alias("period"),
        F.explode(F.array_distinct(extract_object_keys())).alias("object_key"),
    )
    delay_micros = micros_between(F.col("last_modified"), F.col("event_time"))
    on_time_df = (
        bucketed_objects_df.join(
            deduplicate_within_batches(notifications_df), ["object_key", "period"]
        )
        .select("object_key", "event_id", delay_micros.alias("delay_micros"))
        .filter(F.col("delay_micros").between(0, max_delay_micros))
    )
    return on_time_df.unionByName(
        objects_df.select("object_key"), allowMissingColumns=True
    )


def get_first_notifications(notification_log_df: DataFrame) -> DataFrame:
    """Return each object's lowest-delay notification from the logged ``timely_notices`` output.

    ``event_id`` and ``delay_micros`` are null for objects that have no notification yet.
    """
    notification = F.when(
        F.col("event_id").isNotNull(), F.struct("delay_micros", "event_id")
    )
    return (
        notification_log_df.groupBy("object_key")
        .agg(F.min(notification).alias("first"))
        .select("object_key", "first.event_id", "first.delay_micros")
    )
