"""Test row-level cleaning rules. The malformed JSON inputs are synthetic."""

from datetime import date
from decimal import Decimal

from postingmill.operators.cleaning import clean_deliveries, skill_rows
from tests.builders import make_delivery, collect_sorted_rows, make_dataframe


def cleaned(column: str, variants: list[dict]) -> list:
    rows = [
        make_delivery(delivery_id, "id", **variant)
        for delivery_id, variant in enumerate(variants)
    ]
    cleaned_df = clean_deliveries(make_dataframe("fetched_postings", rows))
    return [
        value for _, value in collect_sorted_rows(cleaned_df, "delivery_id", column)
    ]


def test_salary_midpoint_is_exact_and_accepts_missing_or_reversed_bounds():
    bounds = [(0, None), (None, 7), (200, 100), (0.01, 0.02), (None, None)]
    bounds.append(("9999999999999999.99", "9999999999999999.98"))
    assert cleaned(
        "avg_salary", [{"low": low, "high": high} for low, high in bounds]
    ) == [
        0,
        7,
        150,
        Decimal("0.015"),
        Decimal("9999999999999999.985"),
    ]


def test_parses_iso_date_without_timezone_conversion():
    expected = {
        "2025-01-01T23:30:00-05:00": date(2025, 1, 1),
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-1-1": None,
        "2025": None,
        "0000-01-01": None,
        "2 days ago": None,
    }
    variants = [{"job_posted_at_datetime_utc": text} for text in expected]
    assert cleaned("date_posted", variants) == list(expected.values())


def test_skill_extraction_handles_every_json_type():
    cases = [
        (["SQL", "\t\xa0sql\N{IDEOGRAPHIC SPACE}\n", "A-B", "É"], ["a-b", "sql", "é"]),
        ([7, None, True, ["x"], {"a": "b"}, " "], []),
        ("scikit-learn - SQL--", ["learn", "scikit", "sql"]),
        ('["k"]', ['["k"]']),
        (5, []),
        ({"a": "sql"}, []),
        (None, []),
    ]
    variants = [{"qualifications": value} for value, _ in cases]
    assert cleaned("skills", variants) == [skills for _, skills in cases]


def test_highlights_must_be_exactly_one_json_value():
    valid = '{"Qualifications": ["sql"]}'
    texts = [valid, valid[:-1], f"{valid} x", f"{valid}]", f"{valid},{valid}", ""]
    assert (
        cleaned("skills", [{"job_highlights": text} for text in texts])
        == [["sql"]] + [[]] * 5
    )


def test_skill_placeholder_can_be_disabled():
    rows = [
        make_delivery(1, "bare"),
        make_delivery(2, "skilled", qualifications=["go"]),
    ]
    postings_df = clean_deliveries(make_dataframe("fetched_postings", rows)).select(
        "job_id", "skills"
    )
    assert collect_sorted_rows(skill_rows(postings_df)) == [
        ("bare", "nan"),
        ("skilled", "go"),
    ]
    assert collect_sorted_rows(skill_rows(postings_df, placeholder=None)) == [
        ("skilled", "go")
    ]
