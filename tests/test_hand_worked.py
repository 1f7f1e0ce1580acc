"""Test analytical queries on small datasets against manually computed results."""

from datetime import date

import pytest

from postingmill.plans import dashboard, landing, market, quality, skills
from tests.builders import (
    RULE_ROWS,
    make_archived_object,
    make_delivery,
    make_event,
    job,
    july,
    collect_sorted_rows,
    skill_rows,
    write_dataset,
)


@pytest.fixture
def run(plain_session, tmp_path):
    def run_query(query, **tables) -> list[tuple]:
        data_dir = write_dataset(tmp_path, skill_rules=RULE_ROWS, **tables)
        return collect_sorted_rows(query(plain_session, data_dir))

    return run_query


def day(day_of_month: int, month: int = 7) -> date:
    return date(2025, month, day_of_month)


def page(day_of_month: int, page_number: int, body) -> dict:
    return make_archived_object(
        f"raw/{day(day_of_month)}/page_{page_number}.json", body
    )


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (landing.land_raw_pages, -1, 1),
    ],
)
def test_accepts_duplicate_json_keys_in_any_session(run, query, column, expected):
    highlights = '{"Benefits":["a"],"Benefits":["b"],"Qualifications":["SQL"]}'
    body = f'[{{"job_id":"a","job_min_salary":1,"job_highlights":{highlights}}}]'
    deliveries = [make_delivery(1, "a", job_highlights=highlights)]
    (row,) = run(query, raw_pages=[page(1, 1, body)], fetched_postings=deliveries)
    assert row[column] == expected


def test_reconcile_arrivals(run):
    objects = [
        make_archived_object(key, "", july(2)) for key in ("fine", "old", "quiet")
    ]
    events = [
        make_event(1, july(1), ["old", "fine", "fine", None]),
        make_event(2, july(2), ["fine", "gone"]),
    ]
    assert run(
        landing.reconcile_arrivals, raw_pages=objects, arrival_events=events * 2
    ) == [
        ("fine", 2, july(2), "ok"),
        ("gone", 1, july(2), "missing"),
        ("old", 1, july(1), "stale"),
        ("quiet", 0, None, "unannounced"),
    ]


def test_schema_drift_skips_dates_without_records(run):
    pages = [page(1, 1, [{"a": 1, "b": "x"}, {"a": 2.5}]), page(2, 1, [])]
    pages.append(page(4, 1, [{"a": "1", "b": "y", "c": None}]))
    assert run(landing.schema_drift_by_day, raw_pages=pages) == [
        (day(4), "a", "number", "vanished", 2),
        (day(4), "a", "string", "appeared", 1),
    ]


def test_landing_gaps(run):
    pages = [page(1, 1, []), page(1, 4, []), page(1, 5, None), page(3, 2, [])]
    expected = [(day(1), 2, 3), (day(1), 5, 5), (day(2), 1, 1), (day(3), 1, 1)]
    assert run(landing.landing_gaps, raw_pages=pages) == expected


def test_fetch_freshness(run):
    stale = make_delivery(2, "old", job_posted_at_datetime_utc="2025-06-19")
    invalid_date = {"job_posted_at_datetime_utc": "soon"}
    rows = [make_delivery(1, "a"), stale, stale, make_delivery(3, None, **invalid_date)]
    rows.append(make_delivery(4, "a", fetched_at=july(21), **invalid_date))
    assert run(quality.fetch_freshness, fetched_postings=rows, jobs=[job("old")]) == [
        (day(20), 3, 2, 1, 1, (5 + 31) / 2),
        (day(21), 1, 1, 0, 0, None),
    ]


def test_ignored_posting_edits_use_latest_delivery_with_salary(run):
    rows = [
        make_delivery(1, "a", 1),
        make_delivery(2, "a", 100, 200, employer_name="Acme"),
    ]
    rows += [make_delivery(3, "a", None), make_delivery(4, "unstored")]
    jobs = [job("a", 100), job("b")]
    actual = run(quality.ignored_posting_edits, fetched_postings=rows, jobs=jobs)
    assert actual == [("a", "location", 2), ("a", "salary_max", 2)]


def test_readvertised_jobs(run):
    jobs = [job("c", 10, date_posted=day(1, 5)), job("b", 25, date_posted=day(31, 5))]
    jobs += [
        job("a", date_posted=day(1)),
        job("d", None, date_posted=day(1), company=" ACME"),
    ]
    jobs += [job("e", date_posted=day(1), location=None)]
    assert run(quality.readvertised_jobs, jobs=jobs) == [
        ("b", "c", 30, 15),
        ("d", "a", 0, None),
    ]


def test_vacancy_clusters_include_transitive_matches(run):
    rows = [
        make_delivery(1, "c", job_apply_link="x"),
        make_delivery(2, "b", job_apply_link="x"),
    ]
    rows.append(make_delivery(3, "b", employer_name="Acme ", job_location="Here"))
    rows.append(
        make_delivery(
            4, "a", employer_name="ACME", job_location="here", job_apply_link=""
        )
    )
    rows.append(make_delivery(5, "d", job_apply_link=""))
    expected = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    assert run(quality.vacancy_clusters, fetched_postings=rows) == expected


def test_market_cube_distinguishes_null_groups_from_subtotals(run):
    cube = run(
        market.market_cube,
        jobs=[job("a", 10), job("b", 21, company=None), job("c", None)],
    )
    assert len(cube) == 12
    assert [row[1:] for row in cube if not row[0] and not row[2]] == [
        (False, False, None, None, None, 3, 15.5),
        (True, False, None, "Acme", None, 2, 10),
        (True, False, None, None, None, 1, 21),
    ]
    assert (True, True, True, day(1), None, "Springfield", 1, 21) in cube


def test_company_profiles(run):
    jobs = [
        job("a", 10),
        job("b", 21, location=None, date_posted=day(2)),
        job("c", company=None),
    ]
    job_skills = skill_rows({"a": ["sql", "sql", "nan"], "b": ["go", "nan"]})
    jobs.append({"job_id": "d", "company": "Bare"})
    assert run(market.company_profiles, jobs=jobs, job_skills=job_skills) == [
        ("Acme", 2, 1, day(2), day(15), 15.5, "go"),
        ("Bare", 1, 0, None, None, None, None),
    ]


@pytest.mark.parametrize("copies", [2, 10_001])
def test_company_profiles_count_duplicate_jobs_but_deduplicate_skills(run, copies):
    jobs = [job("a", 10), job("twice", 20), job("twice", 20), job(None, 30)]
    jobs += [job("a", 5, company="Twin"), job("blank", None, company="Twin")]
    skills_by_job = {
        "a": ["go"] * copies,
        "twice": ["sql"],
        None: ["c"] * 3,
        "gone": ["c"] * 3,
    }
    skills_by_job["blank"] = [None, None, "", "nan"]
    assert run(
        market.company_profiles, jobs=jobs, job_skills=skill_rows(skills_by_job)
    ) == [
        ("Acme", 4, 1, day(15), day(15), 20.0, "sql"),
        ("Twin", 2, 1, day(15), day(15), 5.0, "go"),
    ]


def test_salary_outliers(run):
    salaries = [99] * 8 + [101] * 8 + [94, 95, 105, 106]
    jobs = [
        job(f"{n}", salary, title=["Clerk", " CLERK"][n % 2])
        for n, salary in enumerate(salaries)
    ]
    jobs += [job(f"few{n}", salary) for n, salary in enumerate(salaries[1:])]
    assert run(market.salary_outliers, jobs=jobs) == [
        ("16", 94, 100, 1),
        ("19", 106, 100, 1),
    ]


def test_salary_disclosure(run):
    first_deliveries = [
        (1, "a", 5),
        (2, "b", None),
        (3, "c", None),
        (4, "d", None),
        (5, None, 5),
    ]
    rows = [
        *(make_delivery(*args, employer_name="Acme") for args in first_deliveries),
        make_delivery(6, "b", 5),
    ]
    assert run(market.salary_disclosure, fetched_postings=rows) == [
        ("Acme", 4, 2, 1, 0.5)
    ]


def test_rolling_daily_trend(run):
    jobs = [
        job("a", date_posted=day(1)),
        job("b", date_posted=day(7)),
        job("c", 250_001),
    ]
    trend = run(dashboard.rolling_daily_trend, jobs=jobs)
    assert trend[:2] == [(day(30, 6), 0, 0, 0), (day(1), 1, 1 / 2, 1)]
    assert trend[7:9] == [(day(7), 1, 2 / 7, 2), (day(8), 0, 1 / 7, 2)]
    assert trend[30:] == [(day(30), 0, 0, 2)]


def test_weekly_category_share(run):
    posted_day_by_job = {"a": 7, "b": 13, "c": 14, "d": 28}
    jobs = [
        job(job_id, date_posted=day(posted_day))
        for job_id, posted_day in posted_day_by_job.items()
    ]
    job_skills = skill_rows(
        {"a": ["sql", "mysql"], "c": ["sql", "powerbi"], "d": ["sql"]}
    )
    assert run(skills.weekly_category_share, jobs=jobs, job_skills=job_skills) == [
        (day(7), "Databases", 1, 0.5, None),
        (day(14), "Databases", 1, 1, 0.5),
        (day(14), "Other", 1, 1, None),
        (day(28), "Databases", 1, 1, None),
    ]


def test_uncategorized_words(run):
    skills_by_job = {
        job_id: ["go, go r", "nan", "rust sql", "perl"] for job_id in "abcd"
    }
    skills_by_job |= {"e": ["Lego go", "nan", "rust", "perl."], None: ["perl"]}
    assert run(skills.uncategorized_words, job_skills=skill_rows(skills_by_job)) == [
        ("go", 5, 2)
    ]


@pytest.mark.parametrize("copies", [2, 10_001])
def test_uncategorized_words_count_distinct_jobs_and_texts(run, copies):
    skills_by_job = {
        job_id: ["machine", "learning", "go", "go go", None, "", "x"]
        for job_id in "abcd"
    }
    skills_by_job[""] = ["go", "learning\ngo", "machine", *["go, perl"] * copies]
    skills_by_job |= {
        None: ["go on"] * copies,
        "blank": [None, " "],
        "matched": ["go sql"],
    }
    assert run(skills.uncategorized_words, job_skills=skill_rows(skills_by_job)) == [
        ("go", 5, 4),
        ("learning", 5, 2),
        ("machine", 5, 1),
    ]


def test_skill_demand_shift(run):
    jobs = [job(f"new{n}", date_posted=day(1)) for n in range(16)]
    jobs += [job(f"old{n}", date_posted=day(30, 6)) for n in range(8)]
    skills_by_job = {f"new{n}": ["rust", "go" if n < 8 else "r"] for n in range(10)}
    skills_by_job |= {"old0": ["go", "go"], "old1": ["go"]}
    actual = run(
        skills.skill_demand_shift, jobs=jobs, job_skills=skill_rows(skills_by_job)
    )
    assert actual == [("go", 8, 2, 2), ("rust", 10, 0, None)]


def test_skill_salary_premium(run):
    jobs = [job(f"go{n}", 150_000, location=None) for n in range(10)] + [
        job("hourly", 50)
    ]
    jobs += [job(f"none{n}", 50_000, location=None) for n in range(10)] + [
        job("elsewhere")
    ]
    job_skills = skill_rows({row["job_id"]: ["go", "go"] for row in jobs[:11]})
    assert run(skills.skill_salary_premium, jobs=jobs, job_skills=job_skills) == [
        ("go", 10, 15e4, 1.5)
    ]


def test_top_skills_per_location(run):
    job_skills = skill_rows(
        {"a": [*"edcbaa", "z"], "b": ["z", "nan"], "nowhere": ["e"]}
    )
    jobs = [*map(job, "abcd"), job("nowhere", location=None)]
    assert [
        row[1:]
        for row in run(skills.top_skills_per_location, jobs=jobs, job_skills=job_skills)
    ] == [
        (1, "z", 2, 0.5),
        *((rank, skill, 1, 0.25) for rank, skill in enumerate("abcd", 2)),
    ]


def test_skills_in_bullets(run):
    skills_by_job = {job_id: ["sql", "spark  sql.", "nan"] for job_id in "abcde"}
    skills_by_job["a"].append("years of sql...")
    skills_by_job |= {
        "f": ["you will write spark. sql daily"],
        "g": ["years of mysql or nan"],
    }
    actual = run(skills.skills_in_bullets, job_skills=skill_rows(skills_by_job))
    assert actual == [("spark sql.", 5, 1, 6), ("sql", 5, 2, 6)]
