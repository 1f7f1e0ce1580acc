"""Compare operators that split large groups with Python reference results over each full group."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from postingmill.operators.grouping import is_hot_key, with_previous_value
from postingmill.operators.history import build_version_history
from postingmill.operators.quantiles import compute_percentiles
from tests.builders import make_delivery, job, july, collect_sorted_rows, make_dataframe


def exact_percentile(values: list, percent: int) -> Fraction:
    ordered = sorted(map(Fraction, values))
    rank, weight = divmod(Fraction((len(ordered) - 1) * percent, 100), 1)
    return ordered[rank] + (weight and weight * (ordered[rank + 1] - ordered[rank]))


def test_percentiles_are_exact():
    rng = random.Random(1)
    cents_by_location = {
        "one band": [rng.randrange(9_000_000, 9_000_900) for _ in range(500)],
        "spread": [
            rng.randrange(-999, 999) * 10 ** rng.randrange(9) for _ in range(301)
        ],
        "tied": [5, 5, 5, 700],
        None: [0],
    }
    rows = [
        job("id", cents / 100, location=location)
        for location, amounts in cents_by_location.items()
        for cents in amounts
    ]
    percentiles = {f"p{percent}": percent for percent in (0, 33, 50, 90, 100)}
    jobs_df = make_dataframe("jobs", [*rows, job("unpaid", None)])
    result = compute_percentiles(
        jobs_df, ["location"], "avg_salary", percentiles
    ).collect()
    assert {row.location for row in result} == set(cents_by_location)
    for location, count, *actual in result:
        values = [row["avg_salary"] for row in rows if row["location"] == location]
        assert count == len(values)
        assert actual == [
            exact_percentile(values, percent) for percent in percentiles.values()
        ]


def test_previous_value_crosses_bucket_boundaries(spark):
    numbers = sorted(random.Random(2).sample(range(400), 120))
    df = spark.createDataFrame([(n % 2, n) for n in numbers], "parity int, n int")
    lagged_df = with_previous_value(
        df, ["parity"], ["n"], F.floor(F.col("n") / 20), F.col("n")
    )
    expected = {
        n: previous
        for parity in (0, 1)
        for previous, n in pairwise([None, *(n for n in numbers if n % 2 == parity)])
    }
    assert dict(collect_sorted_rows(lagged_df, "n", "previous")) == expected


def test_version_history_handles_multiple_changes_per_minute():
    rng = random.Random(3)
    rows = [
        make_delivery(
            delivery_id,
            "hot",
            fetched_at=july(1) + timedelta(seconds=20 * rng.randrange(300)),
            job_title=rng.choice(["a", "a", "a", "b", None]),
        )
        for delivery_id in range(400)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row["fetched_at"], row["delivery_id"]))
    runs = [list(run) for _, run in groupby(sorted_rows, lambda row: row["job_title"])]
    start_times = [*(run[0]["fetched_at"] for run in runs), None]
    expected = [
        (
            index + 1,
            run[0]["job_title"],
            len(run),
            start_times[index],
            start_times[index + 1],
        )
        for index, run in enumerate(runs)
    ]
    history_df = build_version_history(
        make_dataframe("fetched_postings", rows + rows[:50])
    )
    actual = collect_sorted_rows(
        history_df, "version", "job_title", "deliveries", "valid_from", "valid_to"
    )
    assert actual == expected


@pytest.mark.parametrize(
    "max_rows, max_keys, expected",
    [(3, 2, ""), (2, 2, "a"), (1, 2, "ab"), (1, 1, "abc")],
)
def test_detects_hot_keys_and_flags_all_keys_above_max_keys(
    spark, max_rows, max_keys, expected
):
    df = spark.createDataFrame(
        [(key,) for key in [*"aaabbc", *[None] * 4]], "key string"
    )
    hot_key_df = df.dropna().filter(is_hot_key(df, "key", max_rows, max_keys))
    assert {row.key for row in hot_key_df.collect()} == set(expected)
