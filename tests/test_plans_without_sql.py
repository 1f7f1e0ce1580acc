"""Tests for the approximate and ML queries on edge-case and empty tables."""

import pytest

from postingmill.plans import market, skills
from tests.builders import collect_sorted_rows

KEY_COLUMNS_BY_QUERY = {
    market.approx_rolling_kpis: ["as_of"],
    market.approx_salary_quantiles: ["company"],
    market.estimate_missing_salaries: ["job_id"],
    market.forecast_daily_postings: ["location", "d"],
    market.infer_pay_periods: ["job_id"],
    skills.approx_frequent_skills: ["skill"],
    skills.approx_skill_reach: ["skill"],
    skills.job_segments: ["job_id"],
    skills.related_skills: ["skill", "position"],
    skills.similar_jobs: ["job_id"],
    skills.suggest_skill_categories: ["skill"],
}


@pytest.mark.parametrize("query", KEY_COLUMNS_BY_QUERY)
def test_edge_case_tables_produce_unique_keys(spark, awkward_dir, query):
    keys = [
        tuple(row[column] for column in KEY_COLUMNS_BY_QUERY[query])
        for row in query(spark, awkward_dir).collect()
    ]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("query", KEY_COLUMNS_BY_QUERY)
def test_empty_tables_produce_no_rows_except_date_spine(spark, empty_dir, query):
    expected = [(0, 0, 0)] * 31 if query is market.approx_rolling_kpis else []
    assert [row[1:] for row in collect_sorted_rows(query(spark, empty_dir))] == expected
