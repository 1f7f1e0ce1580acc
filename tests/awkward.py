"""Generate a small edge-case dataset with frequent ties, duplicates and hot keys.

All data is synthetic, including the malformed JSON.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import (
    RULE_ROWS,
    make_archived_object,
    make_event,
    july,
    to_decimal,
    write_dataset,
)

TITLES = ["Data Analyst"] * 6 + [
    " data  analyst",
    "DATA ANALYST ",
    "100% d_ta",
    "a\\b",
    "",
    None,
]
COMPANIES = ["Acme Holdings"] * 4 + [
    "ACME holdings.",
    "Acme Holding",
    "Acme Molding",
    "Acme",
]
COMPANIES += ["Acne", "データ", "機械", "Metadata 'Ü'", "", " ", None]
LOCATIONS = ["Springfield"] * 4 + [
    "springfield ",
    "Data\nCity",
    "Zoë 🚀",
    "ｚ",
    "",
    None,
]
AMOUNTS = [
    0,
    21.55,
    -5,
    12_500,
    49_999.99,
    50_000,
    88_000,
    90_000,
    93_000,
    250_000,
    9e12,
    None,
]
SKILLS = ["python"] * 8 + ["sql", "aws", "go", "r"] * 3
SKILLS += [
    "Python",
    "sql!",
    "power bi",
    "power  bi",
    "power\tbi",
    "powerbi",
    "deep, learning",
]
SKILLS += [
    "bachelor's degree",
    "a b c d e",
    "x" * 51,
    "résumé",
    "🚀",
    "ｚ",
    "",
    "nan",
    None,
]
DATE_TEXTS = [
    "2025-07-30T23:30:00-05:00",
    "2025-06-30",
    "2025-07-15T09:00:00.000Z",
    "2025-05-01",
]
DATE_TEXTS += [
    "2025-02-30",
    "2025-7-1",
    " 2025-07-01",
    "2025-07-011",
    "yesterday",
    "",
    None,
]
QUALIFICATIONS = [
    ["\xa0Python\n", "python", "SQL", "", 7, None, ["x"], "scikit-learn"],
    [],
    5,
]
QUALIFICATIONS += [
    "AWS - Power BI--É",
    '["k"]',
    " - ",
    {"note": "sql"},
    True,
    None,
    ["a|b", "🚀"],
]
KEYWORDS = [
    "data",
    "DATA",
    "d_ta",
    "d\\_ta",
    "100\\%",
    "0%a",
    "a\\\\b",
    "\\d\\ata",
    "100\\",
    "ë _",
]
KEYWORDS += ["a_c", "'ü'", " ", "%", "", None]
MALFORMED_BODIES = [
    '[{"job_id": "cut", "job_min_salary": 1}, {"job_',
    '[{"job_id": "x"}] trailing',
]
MALFORMED_BODIES += [
    '[{"job_id": "y", "job_min_salary": 1}, 7]',
    "[null]",
    "{}",
    "null",
    "",
    None,
]
NONSTANDARD_KEYS = [
    "raw/2025-07-03/page_01.json",
    "raw/2025-02-30/page_1.json",
    "raw/loose.json",
]
NONSTANDARD_KEYS += [
    "raw/2025-07-04/_a b%20:*.json",
    "raw/2025-07-04/deep/er.gz",
    "raw//page_1.json",
]
NONSTANDARD_KEYS += [
    "RAW/2025-07-09/page_1.json",
    "old/raw/2025-07-09/page_1.json",
    "raw/2025-07-04/",
]


def _generate_jobs(rng: random.Random) -> list[dict]:
    pick = rng.choice
    dates = [
        date(2025, 7, 30) - timedelta(days_ago)
        for days_ago in (-1, 0, 1, 7, 29, 30, 31, 60, 900)
    ]
    return [
        {
            "job_id": job_id,
            "title": pick(TITLES),
            "company": pick(COMPANIES),
            "location": pick(LOCATIONS),
            "salary_min": to_decimal(pick(AMOUNTS)),
            "salary_max": to_decimal(pick(AMOUNTS)),
            "avg_salary": to_decimal(pick([*AMOUNTS, Decimal("12499.999")])),
            "date_posted": pick([*dates, None]),
        }
        for job_id in ["", "J1", "j1 ", *(f"j{i}" for i in range(150))]
    ]


def _generate_job_skills(rng: random.Random) -> list[dict]:
    job_ids = [None, "", "J1", "j1 ", *(f"j{i}" for i in range(130))] + ["j7"] * 50
    return [
        {"job_id": rng.choice(job_ids), "skill": rng.choice(SKILLS)}
        for _ in range(1200)
    ]


def _generate_posting(rng: random.Random) -> dict:
    pick = rng.choice
    return {
        "job_id": pick(
            ["hot", "hot", None, f"j{pick(range(9))}", *[f"n{pick(range(40))}"] * 3]
        ),
        "job_title": pick(TITLES),
        "employer_name": pick(COMPANIES),
        "job_location": pick(LOCATIONS),
        "job_min_salary": pick([*AMOUNTS, *[None] * 5]),
        "job_max_salary": pick([*AMOUNTS, *[None] * 5]),
        "job_posted_at_datetime_utc": pick(DATE_TEXTS),
        "job_highlights": {"Qualifications": pick(QUALIFICATIONS)},
        "job_salary_period": pick(["YEAR", "HOUR", "WEEK", "MONTH", "year", None]),
        "job_apply_link": pick(["", None, f"https://jobs.example/{pick(range(200))}"]),
        "job_description": pick(['two\nlines, "quoted" \\ 🚀', "", None]),
    }


def _generate_deliveries(rng: random.Random) -> list[dict]:
    pick = rng.choice
    timestamps = [
        july(day, micros=micros) for day in (1, 4, 11, 16, 21, 24) for micros in (0, 1)
    ]
    rows = []
    for delivery_id in range(160):
        posting = _generate_posting(rng)
        json_text = json.dumps(posting["job_highlights"])
        posting |= {
            "delivery_id": delivery_id,
            "fetched_at": pick(timestamps),
            "page": pick([1, 2, 10]),
            "pos": pick(range(3)),
            "job_min_salary": to_decimal(posting["job_min_salary"]),
            "job_max_salary": to_decimal(posting["job_max_salary"]),
            "job_highlights": pick(
                [*[json_text] * 8, json_text[:-1], f"{json_text}]", "[1]", "", None]
            ),
        }
        rows += [posting] * pick([1, 1, 2])
    return rows


def _generate_record(rng: random.Random) -> dict:
    profile = {
        "size_band": rng.choice(["S", 3]),
        "rating": {"stars": rng.choice([4, "4"])},
    }
    overrides = [
        {"job_id": 7},
        {"job_min_salary": "1"},
        {"job_max_salary": 10.255},
        {"job_title": []},
    ]
    overrides += [{"employer_profile": profile}] * 3 + [
        {"employer_profile": {}},
        {"job_highlights": 1},
    ]
    overrides += [
        {"Job_Title": "x", "pos": 1.5},
        {"a": {"b": {"c": {"d": {"e`": [1]}}}}},
        {},
        {},
    ]
    return _generate_posting(rng) | rng.choice(overrides)


def _generate_objects(rng: random.Random) -> list[dict]:
    page_keys = [
        f"raw/2025-07-0{day}/page_{page}.json"
        for day in (1, 3, 4)
        for page in (1, 2, 10)
    ]
    bodies = {
        key: [_generate_record(rng) for _ in range(8)]
        for key in page_keys + NONSTANDARD_KEYS
    }
    bodies |= {
        f"raw/2025-07-04/page_{20 + n}.json": body
        for n, body in enumerate(MALFORMED_BODIES)
    }
    bodies |= {
        "raw/2025-07-02/page_1.json": [{}],
        "raw/2025-06-30/page_1.json": " [\n] ",
    }
    timestamps = [july(5, hour, micros=micros) for hour in (1, 2) for micros in (0, 1)]
    return [
        make_archived_object(key, body, rng.choice(timestamps))
        for key, body in bodies.items()
    ]


def _generate_events(rng: random.Random, keys: list[str]) -> list[dict]:
    pick = rng.choice
    key_pool = [
        *keys,
        *keys[:9] * 3,
        None,
        "raw/gone.json",
        "raw/2025-07-01",
        "../outside",
    ]
    timestamps = [
        july(5, hour, micros=micros) for hour in (0, 1, 2, 3) for micros in (0, 1)
    ]
    rows = [make_event(0, july(9), None), make_event(1, july(9), [])]
    for event_id in range(2, 40):
        rows += [
            make_event(event_id, pick(timestamps), rng.choices(key_pool, k=3))
        ] * pick([1, 2])
    return rows


def _generate_filters() -> list[dict]:
    defaults = {
        "start_d": date(2020, 1, 31),
        "end_d": date(2025, 7, 30),
        "smin": 0,
        "smax": 250_000,
    }
    ranges = [{"smin": 50_000, "smax": 50_000}, {"smin": -(2**31), "smax": 2**31 - 1}]
    ranges += [{"smin": 9, "smax": 1}, {"start_d": date(2025, 7, 31)}]
    cases = [{"keyword": keyword} for keyword in KEYWORDS] + ranges
    return [
        {"filter_id": i, **defaults, **overrides} for i, overrides in enumerate(cases)
    ]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write the dataset and return its folder."""
    rng = random.Random(seed)
    objects = _generate_objects(rng)
    return write_dataset(
        folder,
        jobs=_generate_jobs(rng),
        job_skills=_generate_job_skills(rng),
        fetched_postings=_generate_deliveries(rng),
        raw_pages=objects,
        arrival_events=_generate_events(rng, [row["object_key"] for row in objects]),
        report_filters=_generate_filters(),
        skill_rules=reversed(RULE_ROWS),
        skill_categories=[{"category": "Programming", "description": "Code"}],
    )
