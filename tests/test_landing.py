"""Test writing, listing and parsing landing zone objects. The malformed files are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from postingmill.operators import fields, pages
from postingmill.plans.landing import list_raw_files
from postingmill.session import with_default_settings
from postingmill.sources import object_io
from postingmill.workflows.ingest import land_pages
from tests.builders import (
    make_archived_object,
    make_delivery,
    july,
    put_file,
    record,
    collect_sorted_rows,
    make_dataframe,
)

PAGE_KEY = "raw/2025-07-20/page_1.json"


def read_zone_files(zone) -> dict[str, str]:
    paths = (path for path in Path(zone.root).rglob("*") if path.is_file())
    return {str(path.relative_to(zone.root)): path.read_text() for path in paths}


def test_landed_page_is_ordered_array_of_complete_postings(zone):
    description = 'He said "hi"\\\n\tZoë 🚀'
    rows = [
        make_delivery(2, None, None, pos=1, job_highlights='{"cut'),
        make_delivery(1, "a", 12.5, qualifications=["Go"], job_description=description),
    ]
    assert land_pages(make_dataframe("fetched_postings", rows + rows), zone) == 1
    first, second = json.loads(read_zone_files(zone)[PAGE_KEY])
    null_fields = (
        "employer_name",
        "job_location",
        "job_salary_period",
        "job_employment_type",
    )
    assert first == record(
        "a", 12.5, None, ["Go"], job_description=description
    ) | dict.fromkeys((*null_fields, "job_publisher", "job_apply_link"))
    assert (second["job_id"], second["job_highlights"]) == (None, None)


def test_later_fetch_overwrites_page_within_and_across_runs(zone):
    earlier_rows = [
        make_delivery(1, "old", fetched_at=july(20, 6)),
        make_delivery(2, "other", page=2),
    ]
    later_rows = [make_delivery(3, "new", fetched_at=july(20, 18))]
    land_pages(make_dataframe("fetched_postings", earlier_rows), zone)
    land_pages(make_dataframe("fetched_postings", later_rows), zone)
    incremental_files = read_zone_files(zone)
    assert [
        posting["job_id"] for posting in json.loads(incremental_files[PAGE_KEY])
    ] == ["new"]

    land_pages(make_dataframe("fetched_postings", earlier_rows + later_rows), zone)
    assert read_zone_files(zone) == incremental_files


def test_page_spanning_arrow_batches_is_written_as_one_array(spark, zone):
    rows = [make_delivery(n, str(n), pos=n, page=1 + n // 10) for n in range(12)]
    with with_default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        assert land_pages(make_dataframe("fetched_postings", rows[::-1]), zone) == 2
    assert [
        posting["job_id"] for posting in json.loads(read_zone_files(zone)[PAGE_KEY])
    ] == list("0123456789")


def test_write_batch_size_is_bounded(spark, zone, monkeypatch):
    def report_max_batch_bytes(root_uri, as_json_arrays, batches):
        yield pa.record_batch({"objects": [max(batch.nbytes for batch in batches)]})

    monkeypatch.setattr(object_io, "write_objects", report_max_batch_bytes)
    key = F.format_string("raw/%06d", "id")
    objects_df = spark.range(400, numPartitions=1).select(key, F.repeat(key, 10_000))
    assert 0 < zone.write(objects_df.toDF("object_key", "body")) < 5_000_000


def test_empty_input_writes_no_files_and_missing_zone_has_empty_manifest(zone):
    assert land_pages(make_dataframe("fetched_postings", []), zone) == 0
    assert not Path(zone.root).exists()
    assert pages.build_manifest(zone.listing("raw")).isEmpty()


def test_arbitrary_keys_round_trip_without_path_traversal(zone, tmp_path):
    keys = [
        "raw/../../escape",
        "raw//x",
        "raw/folder/",
        "raw/%",
        "raw/_hidden",
        "raw/.dot",
    ]
    keys += ["raw/a b%20:*[é].gz", "raw/very/deep/down"]
    keys += [
        "raw/very",
        "raw/2025-07-20",
        PAGE_KEY,
        f"{PAGE_KEY}/below",
        f"{PAGE_KEY}%/b",
        "raw/very%.json",
    ]
    zone.write(
        make_dataframe(
            "raw_pages", [make_archived_object(key, f"body of {key}") for key in keys]
        )
    )
    fetched_df = zone.fetch(zone.listing("raw"))
    assert collect_sorted_rows(fetched_df, "object_key", "body") == sorted(
        (k, f"body of {k}") for k in keys
    )
    assert list(tmp_path.iterdir()) == [Path(zone.root)]


def test_missing_and_invalid_keys_are_marked_not_found(zone):
    put_file(zone.root, PAGE_KEY, "[]")
    keys = ["raw/gone", "raw", f"{PAGE_KEY}/below", "", "raw/\0", "x" * 5000]
    fetched_df = zone.fetch(
        make_dataframe("raw_pages", [{"object_key": key} for key in keys]).drop("body")
    )
    assert collect_sorted_rows(fetched_df, "found", "body") == [(False, None)] * len(
        keys
    )


def test_read_batch_size_is_bounded_for_large_objects(zone):
    bodies = {f"raw/{n}.json": f"{n:02}" * 500_000 for n in range(22)}
    for key, body in bodies.items():
        put_file(zone.root, key, body)
    key_batch = pa.record_batch({"object_key": [*bodies, "raw/gone"]})
    batches = list(object_io.read_objects(Path(zone.root).as_uri(), iter([key_batch])))
    assert max(batch.nbytes for batch in batches) < 6_000_000
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert actual == [
        *((key, body.encode()) for key, body in bodies.items()),
        ("raw/gone", None),
    ]


def test_dataset_without_archive_has_empty_manifest(spark, tmp_path):
    assert list_raw_files(spark, str(tmp_path)).collect() == []


def test_listing_is_complete(zone):
    for page in range(1, 1201):
        put_file(zone.root, f"raw/2025-07-01/page_{page}.json", "")
    put_file(zone.root, PAGE_KEY, "[]")
    manifest_df = pages.build_manifest(zone.listing("raw"))
    assert manifest_df.count() == 1201
    assert collect_sorted_rows(
        manifest_df.filter("in_latest"), "object_key", "size_bytes"
    ) == [(PAGE_KEY, 2)]


def test_body_must_be_single_json_array_of_objects():
    readable = ["[]", ' [\n{"a": 1}\n]\n', "[{}]", '[{"job_id": "a", "job_id": "b"}]']
    unreadable = [
        "",
        "null",
        "{}",
        "[1]",
        "[{}, null]",
        "[{}, []]",
        '[{}, ""]',
        "[{}",
        "[{},]",
    ]
    unreadable += [
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{}][{}]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
    ]
    unreadable += [
        '[{"job_id":"a","job_min_salary":5}]],"errors":[',
        '[]],"arrays":[[{}]',
    ]
    objects_df = make_dataframe(
        "raw_pages",
        [make_archived_object(body, body) for body in readable + unreadable],
    )
    readable_by_key = dict(
        collect_sorted_rows(pages.parse_objects(objects_df), "object_key", "readable")
    )
    assert readable_by_key == dict.fromkeys(readable, True) | dict.fromkeys(
        unreadable, False
    )


def test_type_mismatches_are_null_and_salaries_round_to_cents():
    body = """[
        {"job_id": 7, "job_min_salary": "50000", "job_max_salary": true},
        {"job_id": "caf\\u00e9", "job_min_salary": 10.255, "job_max_salary": 1.5e3},
        {"JOB_ID": "shouted", "job_min_salary": 1.005}
    ]"""
    parsed_df = pages.parse_objects(
        make_dataframe("raw_pages", [make_archived_object(PAGE_KEY, body)])
    )
    actual = collect_sorted_rows(
        parsed_df, "pos", "job_id", "job_min_salary", "job_max_salary"
    )
    assert [tuple(map(str, row)) for row in actual] == [
        ("0", "None", "None", "None"),
        ("1", "café", "10.26", "1500.00"),
        ("2", "None", "1.01", "None"),
    ]


def test_field_profile_handles_deep_nesting_and_counts_each_record_once():
    nested = 1
    for _ in range(30):
        nested = {"n": nested}
    records = [
        nested,
        {"a.b": 1, "a": {"b": 2, "none": None, "empty": {}}, "list": [{"x": 1}]},
    ]
    profile_df = fields.profile_fields(
        make_dataframe("raw_pages", [make_archived_object(PAGE_KEY, records)])
    )
    assert collect_sorted_rows(profile_df, "field", "records", "filled") == [
        ("a.b", 1, 1),
        ("a.none", 1, 0),
        ("list", 1, 1),
        (".".join("n" * 30), 1, 1),
    ]


def test_wide_table_infers_schema_and_uses_variant_for_mixed_types():
    records = [
        {"id": 1, "pay": 1, "remote": True, "firm": {"name": "x"}, "pos": "first"},
        {"id": 2, "pay": 2.5, "remote": "yes", "tags": [1], "ID": "b"},
    ]
    (wide_df,) = fields.build_wide_tables(
        fields.flatten(
            make_dataframe("raw_pages", [make_archived_object(PAGE_KEY, records)])
        )
    )
    assert dict(wide_df.dtypes) == {
        "object_key": "string",
        "pos": "int",
        "ID": "string",
        "firm.name": "string",
        "id#2": "bigint",
        "pay": "double",
        "pos#2": "string",
        "remote": "variant",
        "tags": "variant",
    }
    assert [row.remote.toPython() for row in wide_df.orderBy("pos").collect()] == [
        True,
        "yes",
    ]


def test_flattens_thousands_of_fields_into_column_groups():
    records = [{"wide": {f"f{n}": {"v": n} for n in range(5000)}}, {"last": "x"}]
    flat_df = fields.flatten(
        make_dataframe("raw_pages", [make_archived_object(PAGE_KEY, records)])
    )
    wide_dfs = list(fields.build_wide_tables(flat_df))
    paths = [
        column.metadata["path"] for wide_df in wide_dfs for column in wide_df.schema[2:]
    ]
    assert sorted(paths) == ["last", *sorted(f"wide.f{n}.v" for n in range(5000))]
    assert collect_sorted_rows(wide_dfs[-1], "pos", "`wide.f999.v`") == [
        (0, 999),
        (1, None),
    ]
    populated_fields_df = flat_df.select("pos", fields.filled_fields(flat_df["fields"]))
    assert collect_sorted_rows(populated_fields_df) == [
        (0, ",".join(sorted(paths)[1:])),
        (1, "last"),
    ]
