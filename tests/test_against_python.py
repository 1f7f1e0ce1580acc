"""Compare row-level logic with Python reference implementations on synthetic and corrupted inputs."""

import json
import random
import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from postingmill.operators.cleaning import clean_deliveries
from postingmill.operators.filter_sets import match_filters
from postingmill.operators.pages import parse_objects
from tests.builders import (
    make_archived_object,
    make_delivery,
    job,
    collect_sorted_rows,
    make_dataframe,
)


def test_unicode_trimming_and_lowercasing_match_python():
    categories = ("Lu", "Lt", "Zs", "Zl", "Zp", "Cf")
    chars = [
        chr(code)
        for code in range(0x3100)
        if unicodedata.category(chr(code)) in categories
    ]
    bullets = [f"{char}A{char}" for char in [*chars, *"\t\n\v\f\r\x85"]]
    rows = [
        make_delivery(n, "id", qualifications=[bullet])
        for n, bullet in enumerate(bullets)
    ]
    actual = collect_sorted_rows(
        clean_deliveries(make_dataframe("fetched_postings", rows)),
        "delivery_id",
        "skills",
    )
    assert [skills for _, skills in actual] == [
        [bullet.strip().lower()] for bullet in bullets
    ]


def is_array_of_objects(text: str) -> bool:
    try:
        value = json.loads(text)
    except ValueError:
        return False
    return isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )


def test_json_validation_matches_python_for_single_character_edits():
    page = r'[{"job_id": "a\n", "x": [1, {"y": -2.5e3}], "job_highlights": {"Q": [null]}}, {}]'
    bodies = {
        page[:offset] + inserted + page[offset + num_removed :]
        for offset in range(len(page) + 1)
        for num_removed in (0, 1)
        for inserted in ["", *'[]{}",:\\ 0.e+-/\n\f\0']
    }
    parsed_df = parse_objects(
        make_dataframe(
            "raw_pages", [make_archived_object(body, body) for body in bodies]
        )
    )
    readable_by_key = dict(collect_sorted_rows(parsed_df, "object_key", "readable"))
    assert readable_by_key == {body: is_array_of_objects(body) for body in bodies}


def test_salaries_round_to_cents_without_floating_point_error():
    rng = random.Random(1)
    suffixes = ["", "4", "5", "49999999999999999", "50000000000000001"]
    amounts = [
        f"{rng.randrange(-(10**8), 10**8)}.{rng.randrange(100):02}{rng.choice(suffixes)}"
        for _ in range(2000)
    ]
    body = "[" + ",".join(f'{{"job_min_salary": {amount}}}' for amount in amounts) + "]"
    parsed_df = parse_objects(
        make_dataframe("raw_pages", [make_archived_object("page", body)])
    )
    assert [
        salary for _, salary in collect_sorted_rows(parsed_df, "pos", "job_min_salary")
    ] == [
        Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts
    ]


def matches_keyword(text: str, keyword: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    parts = re.findall(r"(?s)\\.|.", f"%{keyword.lower()}%")
    pattern = "".join(wildcards.get(part) or re.escape(part[-1]) for part in parts)
    return re.fullmatch(pattern, text.lower(), re.DOTALL) is not None


def test_keyword_filter_matches_regex_reference():
    rng = random.Random(2)
    texts = sorted(
        {"".join(rng.choices("aB%_\\\n.🚀É", k=size)) for size in [1, 2, 3, 5] * 70}
    )
    day = date(2025, 7, 15)
    ranges = {"start_d": day, "end_d": day, "smin": 0, "smax": 100_000}
    filter_rows = [
        {"filter_id": n, "keyword": keyword, **ranges}
        for n, keyword in enumerate(texts)
    ]
    jobs_df = make_dataframe(
        "jobs", [job(text, title=None, company=None, location=text) for text in texts]
    )
    matches_df = match_filters(jobs_df, make_dataframe("report_filters", filter_rows))
    assert collect_sorted_rows(matches_df, "filter_id", "job_id") == [
        (n, text)
        for n, keyword in enumerate(texts)
        for text in texts
        if matches_keyword(text, keyword)
    ]
