"""Continuous ingestion of new and modified page files.

Spark's file source reads each path only once and tracks all paths on the driver. The stream
therefore watches a directory of *notifications* instead of the landing zone, each identifying one
version of a page. They are generated by comparing a parallel listing with the store's ledger;
storage that emits its own write events can add to the same directory.

The ledger and the IDs in ``jobs`` track what has been loaded, so ingestion is idempotent: replayed
batches, duplicate notifications and redelivered pages add no rows.
"""

import math
import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.object_keys import RAW_FOLDER
from postingmill.operators.pages import filter_page_objects
from postingmill.scratch import materialize, materialize_with_count, scratch_scope
from postingmill.sources import files
from postingmill.sources.landing import LandingZone
from postingmill.sources.ledger import OBJECT_VERSION_SCHEMA
from postingmill.sources.store import PostingStore
from postingmill.streaming.sinks import Sink
from postingmill.workflows.load import load_listed_objects

BATCH_PAGES = 100_000
ARRIVAL_ORDER = ("arrival", "object_key", "pos")


def get_notification_folder(store: PostingStore) -> str:
    """Return the stream's source directory, which holds Parquet files with the listing schema."""
    return f"{store.root}/notice_stream/notices"


def write_change_notifications(zone: LandingZone, store: PostingStore) -> None:
    """Write a notification for every page that is new or was modified since it was loaded."""
    changed_df = store.ledger.unprocessed(filter_page_objects(zone.listing(RAW_FOLDER)))
    files.append_parquet(changed_df.hint("rebalance"), get_notification_folder(store))


def _load_backlog(
    zone: LandingZone, store: PostingStore, pending_df: DataFrame, batch_pages: int
) -> None:
    """Load pages in ``arrival`` order, in batches of roughly ``batch_pages``."""
    with scratch_scope(zone.spark):
        pending_df, page_count = materialize_with_count(
            pending_df.withColumn("batch", F.lit(0)), "pending-pages"
        )
        batch_count = math.ceil(page_count / batch_pages)
        if batch_count > 1:
            partitioned_df = pending_df.repartitionByRange(
                batch_count, "arrival", "object_key"
            )
            pending_df = materialize(
                partitioned_df.withColumn("batch", F.spark_partition_id()), "backlog"
            )
        for (batch_id,) in sorted(pending_df.select("batch").distinct().collect()):
            load_listed_objects(
                zone,
                store,
                pending_df.filter(F.col("batch") == batch_id),
                ARRIVAL_ORDER,
            )


def load_notified_pages(
    zone: LandingZone,
    store: PostingStore,
    batch_pages: int = BATCH_PAGES,
    arrivals: DataFrame | None = None,
) -> None:
    """Resume the stream from its checkpoint and process all available notifications.

    Among pending pages, the earliest written takes precedence. Copying a landing zone changes its
    modification times; pass ``arrivals`` (object_key, arrival) to supply the original order.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        pending_df = store.ledger.unprocessed(filter_page_objects(batch_df).distinct())
        if arrivals is None:
            pending_df = pending_df.withColumn("arrival", F.col("last_modified"))
        else:
            pending_df = pending_df.join(arrivals, "object_key", "left")
        _load_backlog(zone, store, pending_df, batch_pages)

    store.create()
    files.make_folder(zone.spark, get_notification_folder(store))
    notifications_df = zone.spark.readStream.schema(OBJECT_VERSION_SCHEMA).parquet(
        get_notification_folder(store)
    )
    sink = Sink(zone.spark, f"{store.root}/notice_stream")
    sink.run(notifications_df.writeStream.foreachBatch(load_batch))


def load_arriving_pages(
    zone: LandingZone,
    store: PostingStore,
    poll_interval: timedelta | None = None,
    batch_pages: int = BATCH_PAGES,
    arrivals: DataFrame | None = None,
) -> None:
    """Load pages changed since the last run, polling continuously if ``poll_interval`` is set."""
    while True:
        write_change_notifications(zone, store)
        load_notified_pages(zone, store, batch_pages, arrivals)
        if poll_interval is None:
            return
        time.sleep(poll_interval.total_seconds())
