"""Tests comparing sketch estimates with exact results, on enough rows to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from postingmill.functions.filters import JobFilter
from postingmill.operators import sketches
from tests.builders import job, collect_sorted_rows, skill_rows, make_dataframe

FILTER = JobFilter.as_of(date(2025, 7, 30))


@pytest.fixture(scope="module")
def job_rows() -> list[dict]:
    rng = random.Random(1)
    return [
        job(
            str(n),
            int(rng.lognormvariate(10, 0.5)) % 250_000,
            company=rng.choice(["Hot", f"c{rng.randrange(8000)}", f"d{n % 9}", None]),
            location=f"l{rng.randrange(20_000)}",
            date_posted=date(2025, 5, 25) + timedelta(days=rng.randrange(30)),
        )
        for n in range(30_000)
    ]


def approx_expected_distinct_count(rows: list[dict], column: str):
    return pytest.approx(len({row[column] for row in rows} - {None}), rel=0.03)


def test_rolling_kpis(job_rows):
    result = collect_sorted_rows(
        sketches.estimate_rolling_kpis(make_dataframe("jobs", job_rows), FILTER)
    )
    assert [row[0] for row in result] == [
        FILTER.start + timedelta(days) for days in range(31)
    ]
    assert result[-1][1:] == (0, 0, 0)
    for as_of, *kpis in result:
        window_rows = [
            row for row in job_rows if 0 <= (as_of - row["date_posted"]).days <= 30
        ]
        company_count = approx_expected_distinct_count(window_rows, "company")
        location_count = approx_expected_distinct_count(window_rows, "location")
        assert kpis == [len(window_rows), company_count, location_count]


def test_skill_reach(job_rows):
    jobs = make_dataframe("jobs", [*job_rows, job("blank", company="", location=None)])
    skills_by_job = {row["job_id"]: ["common", "common", "nan"] for row in job_rows}
    skills_by_job |= {"blank": ["rare", "", None], "not a job": ["lost"]}
    assert collect_sorted_rows(
        sketches.estimate_skill_reach(
            jobs, make_dataframe("job_skills", skill_rows(skills_by_job))
        )
    ) == [
        (
            "common",
            approx_expected_distinct_count(job_rows, "company"),
            approx_expected_distinct_count(job_rows, "location"),
        ),
        ("rare", 1, 0),
    ]


def test_salary_quantile_rank_error_is_within_one_percent(job_rows):
    salaries_by_company = {}
    for row in job_rows:
        salaries_by_company.setdefault(row["company"], []).append(
            float(row["avg_salary"])
        )
    jobs = make_dataframe("jobs", [*job_rows, job("unpaid", None)]).repartition(8)
    result = sketches.estimate_salary_quantiles(jobs).collect()
    assert len(result) == len(salaries_by_company)
    for company, count, *estimates in result:
        salaries = sorted(salaries_by_company[company])
        assert count == len(salaries)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(salaries, estimate)
            upper_rank = bisect_right(salaries, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * count
                and upper_rank >= (quantile - 0.01) * count
            )


def test_frequent_skills_finds_heavy_hitters_in_long_tailed_data():
    counts = Counter({"python": 33_000, "nan": 700, "": 500, "almost": 399})
    rare_skills = [f"rare {n}" for n in range(100_000 - counts.total())]
    skills = [*counts.elements(), *rare_skills, *[None] * 5000]
    random.Random(2).shuffle(skills)
    skills_df = make_dataframe("job_skills", skill_rows({None: skills})).repartition(3)
    assert dict(collect_sorted_rows(sketches.frequent_skills(skills_df))) == {
        skill: pytest.approx(counts[skill], abs=100) for skill in ("python", "nan", "")
    }
