"""Test nine synthetic postings from landing zone to reports against hand-calculated results."""

from datetime import date

import pytest

from postingmill.functions.filters import JobFilter
from postingmill.functions.taxonomy import Taxonomy
from postingmill.operators import categories, reports
from postingmill.sources.landing import LandingZone
from postingmill.sources.store import PostingStore
from postingmill.workflows.dashboard import Dashboard
from postingmill.workflows.load import load_landing_zone
from tests.builders import put_file, record, collect_sorted_rows

FILTER = JobFilter.as_of(date(2025, 7, 30))


def make_posting(
    job_id, title, employer, location, min_salary, max_salary, day, qualifications
):
    return record(job_id, min_salary, max_salary, qualifications) | {
        "job_title": title,
        "employer_name": employer,
        "job_location": location,
        "job_posted_at_datetime_utc": day and f"2025-07-{day}T23:30:00.000Z",
    }


MIXED_TYPE_QUALIFICATIONS = ["\tPython ", "python", "SQL", "", 7, None]
FREE_TEXT_QUALIFICATIONS = [
    "Spark SQL",
    "5+ years of Python",
    "Knowledge of state privacy laws",
    "R",
]
FIRST_PAGE = [
    make_posting(
        "a",
        "Data Scientist",
        "Acme",
        "Toronto",
        100_000,
        140_000,
        17,
        MIXED_TYPE_QUALIFICATIONS,
    ),
    make_posting(
        "b",
        "BI Analyst",
        "DataWorks",
        "Austin",
        None,
        90_000,
        18,
        "PowerBI - scikit-learn",
    ),
    make_posting(
        "c", "Data Engineer", "Acme", None, 250_000, None, 18, FREE_TEXT_QUALIFICATIONS
    ),
    make_posting("d", "Data Intern", "Acme", "Toronto", None, None, 18, ["Excel"]),
    make_posting("e", "Clerk", None, "Data City", 20, 25.5, 19, None),
    make_posting("f", "Chef", "Bistro", "Paris", 50_000, 60_000, 19, ["Docker"]),
    make_posting("g", "Data Lead", "Acme", "Toronto", 150_000, 150_000, None, ["AWS"]),
]
SECOND_PAGE = [
    make_posting("a", "Reposted", "Acme", "Toronto", 1, 2, 20, ["Hadoop"]),
    make_posting(
        "d", "Data Intern", "Acme", "Toronto", 120_000, 125_001, 18, ["deep, learning"]
    ),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("example")
    zone = LandingZone(spark, f"{root}/zone")
    store = PostingStore(spark, f"{root}/store")
    load_reports = []
    for day, page in ((19, FIRST_PAGE), (20, SECOND_PAGE)):
        put_file(zone.root, f"raw/2025-07-{day}/page_1.json", page)
        load_reports.append(load_landing_zone(zone, store))
    return store, load_reports


@pytest.fixture(scope="module")
def dashboard(spark, loaded, tmp_path_factory) -> Dashboard:
    store, _ = loaded
    example_dashboard = Dashboard(spark, str(tmp_path_factory.mktemp("panels")))
    example_dashboard.refresh(*store.posted_between(FILTER.start, FILTER.end), FILTER)
    return example_dashboard


def test_each_load_reports_file_and_insert_counts(loaded):
    _, load_reports = loaded
    counts = [
        (r.files_processed, r.jobs_inserted, r.skills_inserted) for r in load_reports
    ]
    assert counts == [(1, 6, 12), (1, 1, 1)]


def test_job_panels_match_expected_results(dashboard):
    listing = collect_sorted_rows(dashboard.panel("job_listing"), "position", "job_id")
    assert listing == list(enumerate("edcba", start=1))
    assert collect_sorted_rows(dashboard.panel("listing_kpis")) == [(5, 2, 3)]
    assert [
        job_count
        for *_, job_count in collect_sorted_rows(dashboard.panel("daily_trend"))
    ] == [1, 3, 1]
    companies = collect_sorted_rows(dashboard.panel("top_companies"))
    assert companies == [(1, "Acme", 3), (2, "DataWorks", 1), (3, None, 1)]
    assert collect_sorted_rows(
        dashboard.panel("salary_histogram"), "bin", "c", "range"
    ) == [
        (1, 1, "22–22"),
        (8, 1, "90000–90000"),
        (10, 2, "120000–122500"),
        (21, 1, "250000–250000"),
    ]


def test_category_report_includes_all_overview_categories(dashboard):
    assert collect_sorted_rows(dashboard.panel("skill_category_overview")) == [
        (1, "Other", 4),
        (2, "Databases", 2),
        (3, "Programming", 2),
        (4, "Cloud", 1),
    ]
    assert collect_sorted_rows(dashboard.panel("category_report")) == [
        (1, "Other", 2, 3, "everything else", "learn (1), nan (1), scikit (1)"),
        (
            2,
            "Databases",
            2,
            2,
            "sql, postgres, mysql, snowflake",
            "spark sql (1), sql (1)",
        ),
        (3, "Programming", 1, 1, "python, pandas, numpy, sklearn", "python (1)"),
        (4, "Cloud", None, None, "aws, azure, gcp", None),
    ]


def test_breakdown_finds_categories_that_the_overview_misses(loaded):
    store, _ = loaded
    skills_df = categories.skills_for_jobs(
        reports.matching_jobs(store.jobs(), FILTER), store.job_skills()
    )
    breakdown_df = categories.breakdown(
        categories.detail_mentions(skills_df, Taxonomy())
    )
    assert collect_sorted_rows(breakdown_df)[2:4] == [
        (3, "BI and viz", 1, 1, "powerbi (1)"),
        (4, "ML and AI", 1, 1, "deep learning (1)"),
    ]
