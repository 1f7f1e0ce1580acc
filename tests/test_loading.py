"""Tests for loading, idempotency and crash recovery, using synthetic corrupt files and failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from postingmill.operators.cleaning import to_raw_postings
from postingmill.schemas import DELIVERY_ORDER
from postingmill.scratch import materialize
from postingmill.sources.store import PostingStore
from postingmill.workflows import load
from postingmill.workflows.repair import repair_tables
from postingmill.workflows.summary import DailySummary
from postingmill.workflows.upsert import upsert_latest
from tests.builders import (
    make_delivery,
    make_event,
    job,
    july,
    to_decimal,
    put_file,
    record,
    collect_sorted_rows,
    skill_rows,
    make_dataframe,
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def crash(monkeypatch):
    """Inject a failure before or after the next write to a folder with the given name."""
    original_write = DataFrameWriter.parquet

    def inject_failure(folder_name: str, after: bool) -> None:
        def failing_write(writer, path, *args, **kwargs):
            should_fail = path.endswith(f"/{folder_name}")
            if after or not should_fail:
                original_write(writer, path, *args, **kwargs)
            if should_fail:
                monkeypatch.undo()
                raise SimulatedCrash

        monkeypatch.setattr(DataFrameWriter, "parquet", failing_write)

    return inject_failure


@pytest.fixture
def filled_store(store) -> PostingStore:
    skills = skill_rows({"old": ["r", "r"], "kept": ["go", "go"], None: ["x"]})
    store.replace(
        make_dataframe("jobs", [job("old"), job("kept")]),
        make_dataframe("job_skills", skills),
    )
    return store


def collect_store_rows(store: PostingStore) -> tuple[list, list]:
    return collect_sorted_rows(
        store.jobs(), "job_id", "avg_salary"
    ), collect_sorted_rows(store.job_skills())


def test_table_creation_is_idempotent(store):
    store.create()
    assert store.jobs().dtypes == make_dataframe("jobs", []).dtypes
    assert store.job_skills().dtypes == make_dataframe("job_skills", []).dtypes
    assert collect_store_rows(store) == ([], [])
    load.load_deliveries(
        store, make_dataframe("fetched_postings", [make_delivery(1, "a")])
    )
    store.create()
    assert collect_store_rows(store) == ([("a", 100)], [("a", "nan")])


def test_backfill_keeps_first_record_with_salary_in_page_order(zone, store):
    put_file(zone.root, "raw/2025-07-01/page_10.json", [record("a", 1), record("b", 2)])
    put_file(zone.root, "raw/2025-07-01/page_2.json", [record("a", 3), record("a", 4)])
    put_file(
        zone.root, "raw/2025-06-30/page_99.json", [record("b", None), record(None)]
    )
    put_file(zone.root, "raw/2025-06-30/page_1.json.tmp", [record("c")])
    load.backfill(zone, store)
    assert collect_store_rows(store)[0] == [("a", 3), ("b", 2)]


def test_incremental_load_reads_only_new_and_modified_files(zone, store):
    page_key = "raw/2025-07-01/page_1.json"
    corrupt_pages = {
        2: b"",
        3: b'[{"job_id": "cut", "job_min_salary": 1}, {',
        4: b'[{"a": "\xff"}]',
    }
    put_file(zone.root, page_key, [record("a", qualifications=["x", "y"])])
    for page_number, body in corrupt_pages.items():
        put_file(zone.root, f"raw/2025-07-01/page_{page_number}.json", body)

    def load_and_get_counts() -> list[int]:
        return list(load.load_landing_zone(zone, store).counts().values())

    assert load_and_get_counts() == [1, 3, 1, 2]
    assert load_and_get_counts() == [0, 0, 0, 0]
    put_file(zone.root, page_key, [record("a", 5), record("b")])
    assert load_and_get_counts() == [1, 0, 1, 1]
    assert collect_store_rows(store) == (
        [("a", 100), ("b", 100)],
        [("a", "x"), ("a", "y"), ("b", "nan")],
    )
    assert collect_sorted_rows(store.ledger.unreadable(), "object_key") == [
        (f"raw/2025-07-01/page_{page_number}.json",) for page_number in corrupt_pages
    ]


def test_load_uses_inventory_instead_of_listing_files(zone, store):
    put_file(zone.root, "raw/2025-07-01/page_1.json", [record("listed")])
    inventory = materialize(zone.listing("raw"), "inventory")
    put_file(zone.root, "raw/2025-07-01/page_2.json", [record("too new")])
    load.load_landing_zone(zone, store, inventory)
    assert collect_store_rows(store)[0] == [("listed", 100)]


def test_load_latest_folder_reads_only_that_folder_in_key_order(zone, store):
    put_file(zone.root, "raw/2025-07-01/page_1.json", "not even JSON")
    put_file(zone.root, "raw/zzz.json", [record("loose")])
    put_file(zone.root, "raw/2025-07-02/page_2.json", [record("a", 2)])
    put_file(zone.root, "raw/2025-07-02/page_10.json", [record("a", 10)])
    put_file(zone.root, "raw/2025-07-02/_extra", [record("b")])
    report = load.load_latest_folder(zone, store)
    assert (report.files_processed, report.files_set_aside) == (3, 0)
    assert collect_store_rows(store)[0] == [("a", 10), ("b", 100)]


def test_failed_object_aborts_only_its_own_event(zone, store):
    for key, body in {
        "one": [record("a")],
        "two": [record("a"), record("b")],
        "bad": "{",
    }.items():
        put_file(zone.root, key, body)
    put_file(zone.root, "never named", "{")
    event_rows = [
        make_event(2, july(1), ["one", "bad", "two"]),
        make_event(1, july(2), ["two", "one", "gone"]),
    ]
    events = make_dataframe("arrival_events", event_rows * 2)
    assert collect_sorted_rows(load.load_from_events(zone, store, events)) == [
        (1, 0, "two", "loaded", 1, 1),
        (1, 1, "one", "loaded", 0, 0),
        (1, 2, "gone", "missing", 0, 0),
        (2, 0, "one", "loaded", 1, 1),
        (2, 1, "bad", "unreadable", 0, 0),
        (2, 2, "two", "skipped", 0, 0),
    ]
    assert (
        load.load_from_events(zone, store, events).filter("jobs_inserted > 0").isEmpty()
    )
    assert collect_store_rows(store)[1] == [("a", "nan"), ("b", "nan")]
    assert collect_sorted_rows(store.ledger.unreadable()) == [("bad", "{")]


@pytest.mark.parametrize(
    ("write", "after"),
    [("postings", True), ("job_skills", False), ("jobs", False), ("jobs", True)],
)
def test_retry_completes_crashed_load(spark, store, crash, write, after):
    batch = make_dataframe(
        "fetched_postings",
        [make_delivery(1, "a", qualifications="x-y"), make_delivery(2, "b")],
    )
    crash(write, after)
    with pytest.raises(SimulatedCrash):
        load.load_deliveries(store, batch)
    assert store.jobs().join(store.job_skills(), "job_id", "left_anti").isEmpty()

    load.load_deliveries(PostingStore(spark, store.root), batch)
    assert collect_store_rows(store) == (
        [("a", 100), ("b", 100)],
        [("a", "x"), ("a", "y"), ("b", "nan")],
    )


def test_interrupted_load_is_recovered_before_next_batch(store):
    rows = [make_delivery(1, "a", 1, qualifications="x")]
    rows += [
        make_delivery(
            2, "b", 1, qualifications="y", job_posted_at_datetime_utc="2025-01-01"
        )
    ]
    postings = to_raw_postings(make_dataframe("fetched_postings", rows))
    staged = load.stage_postings(store, postings, DELIVERY_ORDER)
    store.append_skills(staged)
    # Simulate a partial write that committed only one of its two files.
    next(Path(store.root).glob("tables/*/job_skills/*/*.parquet")).unlink()
    with pytest.raises(RuntimeError, match="unfinished"):
        store.stage(staged.postings)

    next_batch = make_dataframe(
        "fetched_postings", [make_delivery(3, "a", 2, qualifications="z")]
    )
    assert load.load_deliveries(store, next_batch).job_count == 0
    assert collect_store_rows(store) == ([("a", 1), ("b", 1)], [("a", "x"), ("b", "y")])


def test_recovery_excludes_uncommitted_files(store):
    postings = to_raw_postings(
        make_dataframe("fetched_postings", [make_delivery(1, "a", qualifications="x")])
    )
    store.append_skills(load.stage_postings(store, postings, DELIVERY_ORDER))
    # Simulate the process being killed between the task commit and the job commit.
    (partition_dir,) = Path(store.root).glob("tables/*/job_skills/posted_month=*")
    task_dir = (
        partition_dir.parent / "_temporary" / "0" / "task_202507200000_0001_m_000000"
    )
    task_dir.mkdir(parents=True)
    partition_dir.rename(task_dir / partition_dir.name)

    assert store.recover()
    assert collect_store_rows(store) == ([("a", 100)], [("a", "x")])


def test_pages_are_reloaded_after_tables_are_replaced(zone, store):
    put_file(zone.root, "raw/2025-07-01/page_1.json", [record("a")])
    load.load_landing_zone(zone, store)
    store.replace(make_dataframe("jobs", []), make_dataframe("job_skills", []))
    assert load.load_landing_zone(zone, store).jobs_inserted == 1


def test_upsert_replaces_skills_and_is_idempotent(filled_store):
    rows = [
        make_delivery(1, "old", 1, qualifications="x"),
        make_delivery(2, "old", 2, qualifications="y"),
    ]
    rows += [
        make_delivery(3, "old", None),
        make_delivery(4, "new"),
        make_delivery(5, None),
    ]
    deliveries = make_dataframe("fetched_postings", rows)
    actions = upsert_latest(filled_store, deliveries)
    assert collect_sorted_rows(actions) == [("new", "inserted"), ("old", "updated")]
    merged = collect_store_rows(filled_store)
    assert merged == (
        [("kept", 100_000), ("new", 100), ("old", 2)],
        [("kept", "go"), ("kept", "go"), ("new", "nan"), ("old", "y"), (None, "x")],
    )
    upsert_latest(filled_store, deliveries)
    assert collect_store_rows(filled_store) == merged


def test_upsert_rewrites_only_affected_month_partitions(store):
    def make_posting(job_id: str, month: int, skill: str):
        day = f"2025-{month:02}-01"
        return make_delivery(
            month, job_id, qualifications=skill, job_posted_at_datetime_utc=day
        )

    def list_march_files() -> list[str]:
        paths = store.jobs().inputFiles() + store.job_skills().inputFiles()
        return [path for path in paths if "2025-03-01" in path]

    first_batch = [
        make_posting("a", 3, "x"),
        make_posting("moves", 4, "x"),
        make_posting("b", 4, "x"),
    ]
    load.load_deliveries(store, make_dataframe("fetched_postings", first_batch))
    files_before = list_march_files()
    for month, skill in [(5, "y"), (4, "z")]:
        upsert_latest(
            store,
            make_dataframe("fetched_postings", [make_posting("moves", month, skill)]),
        )
    assert len(files_before) == 2 and list_march_files() == files_before
    next_batch = [make_posting("a", 6, "y"), make_posting("c", 3, "x")]
    load.load_deliveries(store, make_dataframe("fetched_postings", next_batch))
    months = [
        (job_id, day.month)
        for job_id, day in collect_sorted_rows(store.jobs(), "job_id", "date_posted")
    ]
    assert months == [("a", 3), ("b", 4), ("c", 3), ("moves", 4)]
    assert collect_sorted_rows(store.job_skills()) == [
        ("a", "x"),
        ("b", "x"),
        ("c", "x"),
        ("moves", "z"),
    ]


def test_repair_fixes_or_quarantines_rows_and_is_idempotent(store):
    jobs = [
        job("sound"),
        job("one bound", None, salary_max=to_decimal(0)),
        job("messy"),
        job("bare"),
    ]
    skills_by_job = {
        "sound": ["go"],
        "one bound": ["nan"],
        "messy": ["\u2003Go", "go", " ", None],
    }
    skills_by_job |= {"unpaid": ["R", "R"], None: ["x"], "gone": ["y"]}
    jobs = make_dataframe(
        "jobs", [*jobs, job("unpaid", None, avg_salary=to_decimal(5))]
    )
    store.replace(jobs, make_dataframe("job_skills", skill_rows(skills_by_job)))
    assert dict(collect_sorted_rows(repair_tables(store))) == {
        **dict.fromkeys(["one bound", "messy", "bare"], "repaired"),
        "sound": "unchanged",
        "unpaid": "quarantined",
    }
    assert collect_sorted_rows(repair_tables(store), "status") == [("unchanged",)] * 4
    assert collect_store_rows(store) == (
        [("bare", 100_000), ("messy", 100_000), ("one bound", 0), ("sound", 100_000)],
        [("bare", "nan"), ("messy", "go"), ("one bound", "nan"), ("sound", "go")],
    )
    assert collect_sorted_rows(
        store.quarantine.read("jobs"), "avg_salary", "reason"
    ) == [(5, "no salary")]
    assert collect_sorted_rows(store.quarantine.read("job_skills")) == [
        ("gone", "y", "unknown job"),
        *[("unpaid", "R", "job without salary")] * 2,
        (None, "x", "no job id"),
    ]


def test_compaction_preserves_rows_and_writes_one_file_per_month(filled_store):
    for i in range(2):
        load.load_deliveries(
            filled_store, make_dataframe("fetched_postings", [make_delivery(1, str(i))])
        )
    rows_before = collect_store_rows(filled_store)
    filled_store.compact()
    assert collect_store_rows(filled_store) == rows_before
    assert len(filled_store.jobs().inputFiles()) == 1
    _, january_skills = filled_store.posted_between(date(2025, 1, 1), date(2025, 1, 31))
    assert collect_sorted_rows(january_skills) == [(None, "x")]


def test_merge_small_files_rewrites_only_fragmented_partitions(store):
    jobs = [job("january", date_posted=date(2025, 1, 5)), job("july")]
    single_partition_skills = make_dataframe(
        "job_skills", skill_rows({"january": ["go", "go"]})
    ).coalesce(1)
    store.replace(make_dataframe("jobs", jobs), single_partition_skills)
    load.load_deliveries(
        store, make_dataframe("fetched_postings", [make_delivery(1, "new")])
    )

    def list_data_files() -> set[str]:
        return {*store.jobs().inputFiles(), *store.job_skills().inputFiles()}

    rows_before = collect_store_rows(store)
    files_before = list_data_files()
    store.merge_small_files(small_bytes=10)
    assert list_data_files() == files_before

    store.merge_small_files()
    files_after = list_data_files()
    assert collect_store_rows(store) == rows_before
    assert (len(files_before - files_after), len(files_after - files_before)) == (2, 1)
    assert all(
        "/jobs/posted_month=2025-07-01/" in path for path in files_before ^ files_after
    )
    store.merge_small_files()
    assert list_data_files() == files_after

    assert load.load_deliveries(
        store, make_dataframe("fetched_postings", [make_delivery(2, "later")])
    ).job_count
    assert len(collect_store_rows(store)[1]) == len(rows_before[1]) + 1


def test_crashed_upsert_leaves_both_tables_unchanged(filled_store, crash):
    rows_before = collect_store_rows(filled_store)
    crash("job_skills", after=False)
    with pytest.raises(SimulatedCrash):
        upsert_latest(
            filled_store, make_dataframe("fetched_postings", [make_delivery(1, "old")])
        )
    assert collect_store_rows(filled_store) == rows_before


def test_summary_counts_postings_exactly_once_after_crash_and_replay(
    spark, tmp_path, crash
):
    summary = DailySummary(
        spark, str(tmp_path), make_dataframe("jobs", [job("old", 10, location=None)])
    )
    batch = make_dataframe(
        "fetched_postings", [make_delivery(1, "old", 99), make_delivery(2, "late", 30)]
    )
    summary.create()
    crash("summary", after=True)
    with pytest.raises(SimulatedCrash):
        summary.merge(batch)
    assert collect_sorted_rows(summary.read()) == [(date(2025, 7, 15), None, 1, 10, 10)]
    for _ in range(2):
        summary.merge(batch)
        assert collect_sorted_rows(summary.read()) == [
            (date(2025, 7, 15), None, 2, 40, 30)
        ]
