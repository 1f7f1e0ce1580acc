"""Upsert the latest version of each posting, as an alternative to the insert-only load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.cleaning import clean_deliveries
from postingmill.operators.grouping import last_per_key
from postingmill.schemas import DELIVERY_ORDER, JOB_COLUMNS
from postingmill.scratch import materialize
from postingmill.sources.store import PostingStore


def upsert_latest(store: PostingStore, deliveries: DataFrame) -> DataFrame:
    """Upsert each job from its latest salaried delivery, replacing all its skill rows.

    Returns each merged ``job_id`` with its ``action``, 'inserted' or 'updated'. An upsert costs
    one full pass over the store regardless of batch size, which suits a periodic refresh.
    """
    store.create()
    store.recover()
    existing_ids = store.jobs().select("job_id", F.lit("updated").alias("action"))
    cleaned = clean_deliveries(deliveries).select(
        *JOB_COLUMNS, "skills", *DELIVERY_ORDER
    )
    latest_postings = materialize(
        last_per_key(cleaned, "job_id", DELIVERY_ORDER)
        .join(existing_ids, "job_id", "left")
        .fillna({"action": "inserted"}),
        "latest-postings",
    )
    store.replace_postings(latest_postings)
    return latest_postings.select("job_id", "action")
