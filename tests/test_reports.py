from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from postingmill.functions.filters import JobFilter
from postingmill.functions.taxonomy import Rule, Taxonomy
from postingmill.operators import categories, filter_sets, reports
from postingmill.operators.named_sql import run_sql
from tests.builders import job, collect_sorted_rows, skill_rows, make_dataframe

FILTER = JobFilter.as_of(date(2025, 7, 30))

TITLES = ["Metadata", "D_TA", "100% remote", "1000 jobs", "a\\b", "INGÉNIEUR", None]
TITLES_BY_KEYWORD = {
    "DATA": ["Metadata"],
    " data": [],
    "d_ta": ["D_TA", "Metadata"],
    "d\\_ta": ["D_TA"],
    "d\\ata": ["Metadata"],
    "100%": ["100% remote", "1000 jobs"],
    "100\\%": ["100% remote"],
    "a\\\\b": ["a\\b"],
    "ingé": ["INGÉNIEUR"],
    ".*": [],
    "": [*sorted(TITLES[:-1]), None],
}


@pytest.fixture(scope="module")
def titled_jobs():
    rows = [
        job(str(n), title=title, company=None, location=None)
        for n, title in enumerate(TITLES)
    ]
    return make_dataframe("jobs", rows)


@pytest.mark.parametrize(("keyword", "titles"), TITLES_BY_KEYWORD.items())
def test_keyword_wildcards_and_escapes(titled_jobs, keyword, titles):
    matches = reports.matching_jobs(titled_jobs, replace(FILTER, keyword=keyword))
    assert [title for (title,) in collect_sorted_rows(matches, "title")] == titles


def test_filter_table_matches_keywords_like_single_filter(titled_jobs):
    ranges = {"start_d": FILTER.start, "end_d": FILTER.end, "smin": 0, "smax": 250_000}
    rows = [
        {"filter_id": n, "keyword": keyword, **ranges}
        for n, keyword in enumerate(TITLES_BY_KEYWORD)
    ]
    matches = filter_sets.match_filters(
        titled_jobs, make_dataframe("report_filters", rows)
    )
    assert collect_sorted_rows(matches, "filter_id", "title") == [
        (n, title)
        for n, titles in enumerate(TITLES_BY_KEYWORD.values())
        for title in titles
    ]


def test_range_filters_are_inclusive_and_exclude_nulls():
    rows = [
        job("first day", 0, date_posted=FILTER.start),
        job("undated", date_posted=None),
    ]
    rows += [job("last day", 250_000, date_posted=FILTER.end), job("unpaid", None)]
    rows += [job("early", date_posted=date(2025, 6, 29)), job("dear", 250_000.01)]
    matches = reports.matching_jobs(make_dataframe("jobs", rows), FILTER)
    assert collect_sorted_rows(matches, "job_id") == [("first day",), ("last day",)]


def test_kpis_are_computed_after_listing_limit():
    rows = [job(f"{n:04}", company=f"c{n}", location=None) for n in range(1001)]
    listing = reports.job_listing(make_dataframe("jobs", rows), FILTER)
    assert collect_sorted_rows(reports.listing_kpis(listing)) == [(1000, 1000, 0)]
    assert [row.job_id for row in listing.collect()] == [
        f"{n:04}" for n in range(1000, 0, -1)
    ]


def test_top_companies_breaks_ties_in_binary_order_with_nulls_last():
    rows = [
        job(str(n), company=name) for n, name in enumerate([None, "b", "B", "a", "é"])
    ]
    top_companies = reports.top_companies(make_dataframe("jobs", rows), FILTER, limit=4)
    assert [row.company for row in top_companies.collect()] == ["B", "a", "b", "é"]


def test_histogram_bins_include_lower_bound():
    edges = [Decimal("0.35") * step for step in range(21)]
    jobs = make_dataframe("jobs", [job(str(edge), edge) for edge in edges])
    histogram = reports.salary_histogram(jobs, replace(FILTER, max_salary=7))
    assert collect_sorted_rows(histogram, "bin", "bin_min") == list(
        enumerate(edges, start=1)
    )


@pytest.mark.parametrize("max_salary", [100_000, 5])
def test_histogram_is_empty_for_zero_width_or_inverted_range(max_salary):
    job_filter = replace(FILTER, min_salary=100_000, max_salary=max_salary)
    histogram = reports.salary_histogram(make_dataframe("jobs", [job("a")]), job_filter)
    assert histogram.columns == ["bin", "bin_min", "bin_max", "c", "range"]
    assert histogram.isEmpty()


def test_overview_and_detail_classification():
    expected = {
        "excellent communication": ("BI and viz", None),
        "spark sql": ("Databases", "Databases"),
        "java": ("Other", "Other"),
        "SQL": ("Other", None),
        "power\tbi": ("BI and viz", "BI and viz"),
        "power  bi": ("Other", "BI and viz"),
        "powerbi": ("Other", "BI and viz"),
        "r": ("Other", None),
        "x" * 50: ("Other", "Other"),
        "x" * 51: ("Other", None),
        "a b c aws": ("Cloud", "Cloud"),
        "a b c d aws": ("Cloud", None),
    }
    skills = make_dataframe("job_skills", skill_rows({"a": expected}))
    result = categories.classify_skills(skills, Taxonomy())
    assert {
        row.skill: (row.overview_cat, row.detail_cat) for row in result.collect()
    } == expected


def test_terms_match_literally_against_sanitized_text():
    taxonomy = Taxonomy(
        (Rule("r&d", "Research"), Rule("c++", "Native"), Rule(".net", "Managed"))
    )
    skills = make_dataframe(
        "job_skills", skill_rows({"a": ["r&d", "c++", "ccc", "asp.net", "ethernet"]})
    )
    classified = categories.classify_skills(skills, taxonomy).filter(
        "overview_cat <> 'Other'"
    )
    assert collect_sorted_rows(classified, "skill") == [("asp.net",), ("c++",)]


def test_default_taxonomy_matches_dataset_taxonomy(medium):
    assert medium.taxonomy() == Taxonomy()


def test_overview_supports_many_rules_and_categories():
    taxonomy = Taxonomy(tuple(Rule(f"t{n}.", f"c{n % 130}") for n in range(2001)))
    skills_by_job = {
        "a": ["t0.", "t63.", "t64.", "t2000.", "x"],
        "b": ["t64.", "t194.", "t129."],
    }
    overview = categories.overview(
        make_dataframe("jobs", map(job, skills_by_job)),
        make_dataframe("job_skills", skill_rows(skills_by_job)),
        taxonomy,
    )
    single_job_counts = dict.fromkeys(["c0", "c50", "c63", "c129", "Other"], 1)
    assert dict(collect_sorted_rows(overview, "cat", "c")) == {
        **single_job_counts,
        "c64": 2,
    }


def test_rule_impact_reports_reclassified_skills():
    skills_by_job = {
        "a": ["spark sql", "spark sql", "sql", None],
        "b": ["spark,sql", "Spark sql", "r"],
    }
    new_taxonomy = Taxonomy((Rule("spark sql", "Engines"), *Taxonomy().rules))
    descriptions = make_dataframe(
        "skill_categories", [{"category": "Engines", "description": "Runs it"}]
    )
    skills = make_dataframe("job_skills", skill_rows(skills_by_job))
    impact = categories.rule_impact(skills, Taxonomy(), new_taxonomy, descriptions)
    assert collect_sorted_rows(impact) == [
        ("Databases", "Databases", None, 2, 2, 2),
        ("Databases", "Engines", "Runs it", 2, 2, 3),
        ("Other", "Other", None, 1, 2, 2),
    ]


def test_skills_with_same_sanitized_text_are_not_deduplicated():
    skills = make_dataframe("job_skills", skill_rows({"a": ["sql", "sql!"]}))
    breakdown = categories.breakdown(categories.detail_mentions(skills, Taxonomy()))
    assert collect_sorted_rows(breakdown) == [(1, "Databases", 1, 2, "sql (2)")]


def test_report_is_empty_without_detail_mentions(spark):
    jobs = make_dataframe("jobs", [job("a")])
    skills = make_dataframe("job_skills", skill_rows({"a": ["5 years"]}))
    taxonomy = Taxonomy()
    overview = categories.overview(jobs, skills, taxonomy)
    breakdown = categories.breakdown(categories.detail_mentions(skills, taxonomy))
    assert collect_sorted_rows(overview) == [(1, "Other", 1)]
    assert categories.category_report(
        breakdown, overview, taxonomy.descriptions(spark)
    ).isEmpty()


def test_parameter_binding_prevents_sql_injection():
    injection_payload = "x' OR '1'='1"
    jobs = make_dataframe("jobs", [job("a"), job("b", title=injection_payload)])
    skills = make_dataframe("job_skills", [])
    statement = "SELECT job_id, '{braces}' FROM jobs WHERE title = :title AND date_posted < :day"
    result = run_sql(
        jobs, skills, statement, {"title": injection_payload, "day": FILTER.end}
    )
    assert collect_sorted_rows(result) == [("b", "{braces}")]
