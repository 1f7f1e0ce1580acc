"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from postingmill.operators import categories, filter_sets
from postingmill.operators.grouping import join_group_summary, drop_existing_keys
from postingmill.plans import (
    dashboard,
    load_steps,
    market,
    quality,
    report_steps,
    skills,
)
from postingmill.plans.common import REPORT_FILTER
from postingmill.scratch import materialize
from postingmill.session import with_default_settings, repartition_by_key_hash, spread
from postingmill.workflows.ingest import page_records
from postingmill.workflows.load import load_deliveries
from postingmill.workflows.repair import repair_tables
from tests.builders import (
    make_delivery,
    job,
    collect_sorted_rows,
    skill_rows,
    make_dataframe,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    with with_default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        dashboard.category_report,
        dashboard.filter_set_categories,
        dashboard.filter_set_totals,
        market.company_profiles,
        market.forecast_daily_postings,
        quality.fetch_freshness,
        quality.store_integrity_audit,
        skills.skill_demand_shift,
        skills.skill_pairs,
    ],
)
def test_no_nested_loop_join_forced_broadcast_or_python_udf(spark, small_dir, query):
    with with_default_settings(spark, NO_BROADCAST_SETTINGS):
        assert not re.search(
            "Cartesian|Broadcast|Python|Arrow",
            get_physical_plan(query(spark, small_dir)),
        )


def test_filter_join_avoids_month_skew_without_broadcast(spark, medium):
    july_jobs = medium.jobs().filter(F.trunc("date_posted", "month") == "2025-07-01")
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with with_default_settings(spark, NO_BROADCAST_SETTINGS | no_coalesce_settings):
        matches = filter_sets.match_filters(july_jobs, medium.report_filters())
        partition_sizes = [
            row["count"]
            for row in matches.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes)
        == filter_sets.match_filters(
            july_jobs, medium.report_filters(), lanes=1
        ).count()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_filter_and_projection_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(dashboard.daily_trend(spark, small_dir))
    assert "GreaterThanOrEqual(date_posted,2025-06-30)" in plan
    assert "LessThanOrEqual(avg_salary,250000" in plan
    assert "job_id" not in plan


def test_listing_limits_are_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        dashboard.job_listing(spark, small_dir)
    )
    assert "500, Partial" in get_physical_plan(
        dashboard.filter_set_listings(spark, small_dir)
    )


def test_highlights_column_is_pruned_when_skills_are_unused(spark, small_dir):
    assert "job_highlights" not in get_physical_plan(
        market.annualized_salaries(spark, small_dir)
    )


def test_store_prunes_month_partitions_of_both_tables(store):
    rows = [
        make_delivery(1, "july"),
        make_delivery(2, "may", job_posted_at_datetime_utc="2025-05-31"),
    ]
    load_deliveries(store, make_dataframe("fetched_postings", rows))
    for df in store.posted_between(REPORT_FILTER.start, REPORT_FILTER.end):
        assert re.search(
            r"PartitionFilters: \[[^]]*posted_month", get_physical_plan(df)
        )
        assert collect_sorted_rows(df, "job_id") == [("july",)]


@pytest.mark.parametrize(
    "query", [dashboard.category_report, report_steps.align_to_overview]
)
def test_category_table_scans_skills_once(spark, small_dir, monkeypatch, query):
    plans = []

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(categories, "materialize", materialize_spy)
    plans.append(get_physical_plan(query(spark, small_dir)))
    assert "".join(plans).count("job_skills.parquet") == 1


def test_uncategorized_words_are_aggregated_before_shuffle(spark, small_dir):
    with with_default_settings(spark, NO_BROADCAST_SETTINGS):
        words = skills.uncategorized_words(spark, small_dir)
        assert words.collect()
        plan = get_physical_plan(words).split("== Initial Plan ==")[0]
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*?)\)", plan)
    shuffle_keys = sorted(re.findall(r"(\w+)#", shuffle) for shuffle in shuffles)
    assert shuffle_keys == [["digest"], ["job_id"], ["word"], ["word"]]
    assert plan.count("FileScan") == 1


def test_latest_partition_prefix_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(load_steps.latest_partition(spark, small_dir))
    assert "StringStartsWith(object_key,raw/" in plan


def test_page_records_shuffles_and_sorts_once(medium):
    plan = get_physical_plan(page_records(medium.deliveries()))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )


def test_small_batch_does_not_shuffle_existing_keys(spark):
    existing_keys = spark.range(10**10).select((F.col("id") * 2).alias("id"))
    plan = get_physical_plan(
        drop_existing_keys(materialize(spark.range(9), "batch"), existing_keys, "id")
    )
    assert re.search(r"BroadcastHashJoin .* LeftSemi.*\n.*Project.*\n.*Range", plan)


def test_join_group_summary_splits_skewed_partition(plain_session):
    spark = plain_session
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    )
    skew_join_settings = {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with with_default_settings(spark, skew_join_settings):
        joined = join_group_summary(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined)


def test_repartition_helpers_ensure_parallelism(spark):
    assert (
        repartition_by_key_hash(spark.range(99).distinct(), "id").rdd.getNumPartitions()
        == 8
    )
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        spread(spark.range(99, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(99, numPartitions=parallelism))
    )
