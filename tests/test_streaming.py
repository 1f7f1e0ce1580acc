"""Test streaming queries with late data, cross-batch duplicates, restarts and replayed batches."""

import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from postingmill.functions.filters import JobFilter
from postingmill.streaming import loader, notices, postings
from postingmill.streaming.sinks import (
    AppendSink,
    SnapshotSink,
    FilteredAppendSink,
    UpdateLogSink,
)
from postingmill.workflows.ingest import land_pages
from tests.builders import (
    TABLE_SCHEMAS,
    make_archived_object,
    make_delivery,
    make_event,
    job,
    july,
    put_file,
    record,
    collect_sorted_rows,
    make_dataframe,
)

FILTER = JobFilter.as_of(date(2025, 7, 30))


@pytest.fixture
def inbox(spark, tmp_path) -> Callable:
    """Return a factory that creates a table's file stream and a function to append rows to it."""

    def open_stream(table_name: str):
        source_dir = tmp_path / table_name
        source_dir.mkdir()

        def append_rows(*rows: dict) -> None:
            make_dataframe(table_name, rows).coalesce(1).write.parquet(
                str(source_dir), mode="append"
            )

        return (
            spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(str(source_dir)),
            append_rows,
        )

    return open_stream


def delete_last_commit(root: str) -> None:
    """Simulate a crash after the last batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(root, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_daily_counts_are_updated_after_every_run(spark, tmp_path, inbox):
    stream_df, append_rows = inbox("fetched_postings")
    sink = SnapshotSink(spark, f"{tmp_path}/out")
    trend_df = postings.daily_trend(stream_df, FILTER)
    append_rows(
        make_delivery(1, "a"), make_delivery(2, None), make_delivery(3, "unpaid", None)
    )
    sink.write(trend_df)
    assert collect_sorted_rows(sink.read()) == [(date(2025, 7, 15), 1)]

    delete_last_commit(sink.root)
    redated_row = make_delivery(5, "a", job_posted_at_datetime_utc="2025-07-01")
    append_rows(
        make_delivery(1, "a"),
        make_delivery(4, "b", fetched_at=datetime(2020, 1, 1)),
        redated_row,
    )
    sink.write(trend_df)
    assert collect_sorted_rows(sink.read()) == [
        (date(2025, 7, 1), 1),
        (date(2025, 7, 15), 2),
    ]


def test_polling_stream_processes_new_rows_until_stopped(spark, tmp_path, inbox):
    stream_df, append_rows = inbox("fetched_postings")
    sink = AppendSink(spark, f"{tmp_path}/out", poll_interval="100 milliseconds")
    with ThreadPoolExecutor(max_workers=1) as pool:
        write_future = pool.submit(sink.write, stream_df.select("job_id"))
        while not spark.streams.active and not write_future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for number, job_id in enumerate("ab"):
                append_rows(make_delivery(number, job_id))
                query.processAllAvailable()
            # A poll that began before the last file arrived may have ended the wait above.
            query.processAllAvailable()
            assert not write_future.done()
        finally:
            query.stop()
        write_future.result()
    assert collect_sorted_rows(sink.read()) == [("a",), ("b",)]


def test_alerts_are_deduplicated_across_batches_and_replays(spark, tmp_path, inbox):
    stream_df, append_rows = inbox("fetched_postings")
    filter_row = {
        "filter_id": 1,
        "start_d": FILTER.start,
        "end_d": FILTER.end,
        "smin": 0,
        "smax": 500,
    }
    existing_jobs_df = make_dataframe("jobs", [job("stored")])
    filters_df = make_dataframe("report_filters", [filter_row])
    sink = FilteredAppendSink(spark, f"{tmp_path}/out")
    append_rows(
        make_delivery(1, "a"), make_delivery(2, "stored"), make_delivery(3, "b", 900)
    )
    postings.send_alerts(stream_df, existing_jobs_df, filters_df, sink)
    delete_last_commit(sink.root)
    append_rows(make_delivery(4, "a"), make_delivery(5, "b", 400))
    postings.send_alerts(stream_df, existing_jobs_df, filters_df, sink)
    assert collect_sorted_rows(sink.read()) == [(1, "a"), (1, "b")]


def test_late_event_merges_two_sessions(spark, tmp_path, inbox):
    stream_df, append_rows = inbox("fetched_postings")
    sink = UpdateLogSink(spark, f"{tmp_path}/out")
    just_past_session_gap = july(10, micros=1)
    fetch_times = [july(1), july(7), just_past_session_gap]
    initial_rows = [
        make_delivery(number, "a", fetched_at=timestamp)
        for number, timestamp in enumerate(fetch_times)
    ]
    append_rows(*initial_rows)
    sink.write(postings.sightings(stream_df))
    assert postings.sessionize_listings(sink.read()).count() == 3

    delete_last_commit(sink.root)
    append_rows(
        *initial_rows,
        make_delivery(8, "a", fetched_at=july(4)),
        make_delivery(9, "a", fetched_at=july(1)),
    )
    sink.write(postings.sightings(stream_df))
    assert collect_sorted_rows(postings.sessionize_listings(sink.read())) == [
        ("a", july(1), july(7), 4),
        ("a", just_past_session_gap, just_past_session_gap, 1),
    ]


def test_hourly_traffic_deduplicates_across_batches(spark, tmp_path, inbox):
    stream_df, append_rows = inbox("arrival_events")
    sink = SnapshotSink(spark, f"{tmp_path}/out")
    # This timestamp falls in the DST gap of the session time zone.
    event_time = datetime(2025, 3, 9, 2, 30)
    first_event = make_event(1, event_time, ["x", "x", None])
    for batch in (
        [first_event],
        [
            first_event,
            make_event(2, event_time, ["x", "y"]),
            make_event(3, event_time, None),
        ],
    ):
        append_rows(*batch)
        sink.write(notices.hourly_traffic(stream_df))
    assert collect_sorted_rows(sink.read()) == [(datetime(2025, 3, 9, 2), 3, 5, 2)]


def test_objects_join_notifications_regardless_of_arrival_order(spark, tmp_path, inbox):
    (objects_df, append_objects), (events_df, append_events) = inbox(
        "raw_pages"
    ), inbox("arrival_events")
    sink = AppendSink(spark, f"{tmp_path}/out")
    append_objects(
        make_archived_object("early", "", july(1, 5, 30)),
        make_archived_object("ignored", "", july(1, 5, 29)),
    )
    append_events(make_event(9, july(1, 6, 30), ["early", "late", "ignored"]))
    sink.write(notices.timely_notices(objects_df, events_df))
    append_objects(make_archived_object("late", "", july(1, 5, 30)))
    append_events(
        make_event(7, july(1, 5, 30), ["early"]), make_event(1, july(1, 5), ["late"])
    )
    sink.write(notices.timely_notices(objects_df, events_df))
    assert collect_sorted_rows(notices.get_first_notifications(sink.read())) == [
        ("early", 7, 0),
        ("ignored", None, None),
        ("late", 9, 3_600_000_000),
    ]


def test_pages_are_loaded_exactly_once_in_arrival_order(zone, store):
    def write_page(page: int, body, modified_at: datetime) -> None:
        path = put_file(zone.root, f"raw/2025-07-01/page_{page}.json", body)
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))

    loader.load_arriving_pages(zone, store)
    write_page(1, [record("a", 1)], july(3))
    write_page(2, [record("a", 2)], july(2))
    # These two malformed pages are synthetic test data.
    write_page(3, "[{", july(2))
    write_page(4, "", july(2))
    loader.load_arriving_pages(zone, store)

    delete_last_commit(f"{store.root}/notice_stream")
    write_page(2, [record("a", 2)], july(4))
    write_page(5, [record("a", 5), record("b", 5, None, ["go"])], datetime(2020, 1, 1))
    loader.load_arriving_pages(zone, store)

    assert collect_sorted_rows(store.jobs(), "job_id", "avg_salary") == [
        ("a", 2),
        ("b", 5),
    ]
    assert collect_sorted_rows(store.job_skills()) == [("a", "nan"), ("b", "go")]
    assert collect_sorted_rows(store.ledger.unreadable()) == [
        ("raw/2025-07-01/page_3.json", "[{"),
        ("raw/2025-07-01/page_4.json", ""),
    ]


def test_reloads_refetched_page_and_skips_unchanged_page(zone, store):
    for hour, job_id in [(6, "morning"), (18, "evening")]:
        fetched_rows = [make_delivery(hour, job_id, fetched_at=july(20, hour))]
        land_pages(make_dataframe("fetched_postings", fetched_rows), zone)
        loader.load_arriving_pages(zone, store)
    loader.load_arriving_pages(zone, store)
    assert collect_sorted_rows(store.jobs(), "job_id") == [("evening",), ("morning",)]
    assert len(list(Path(store.root).glob("loads/*/postings"))) == 2


@pytest.mark.parametrize("batch_pages, batches", [(2, 3), (6, 1)])
def test_backlog_loads_same_jobs_regardless_of_batch_size(
    zone, store, batch_pages, batches
):
    for page in range(1, 7):
        body = [record(str(number), page) for number in (page, page + 1)]
        path = put_file(zone.root, f"raw/2025-07-01/page_{page}.json", body)
        os.utime(path, (1000 - page, 1000 - page))
    loader.load_arriving_pages(zone, store, batch_pages=batch_pages)
    expected = [(str(number), min(number, 6)) for number in range(1, 8)]
    assert collect_sorted_rows(store.jobs(), "job_id", "avg_salary") == expected
    assert len(list(Path(store.root).glob("loads/*/postings"))) == batches
