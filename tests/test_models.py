"""Tests for the ML models, evaluated on held-out data."""

import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from postingmill.functions.skills import TYPICAL_SKILL_COUNT
from postingmill.functions.taxonomy import Taxonomy
from postingmill.models import salary
from postingmill.models.category_suggestions import suggest_categories
from postingmill.models.forecast import forecast_daily_postings
from postingmill.models.pay_periods import infer_pay_periods
from postingmill.models.salary import (
    SalaryModel,
    TokenVectorizer,
    estimate_missing_salaries,
)
from postingmill.models.segments import job_segments
from postingmill.operators.pay import annualize_salaries
from postingmill.plans import market
from tests.builders import (
    make_delivery,
    job,
    july,
    collect_sorted_rows,
    skill_rows,
    make_dataframe,
)

TEST_START_DATE = date(2025, 7, 23)
TRAINING_DAYS = date(2025, 3, 3), date(2025, 7, 16)


def test_salary_estimates_beat_constant_baseline(spark, medium):
    estimates = market.estimate_missing_salaries(spark, medium.folder).toPandas()
    held_out = estimates[estimates.split == "test"]
    mae = (held_out.predicted_salary - held_out.actual_salary).abs().mean()
    assert (
        mae
        < 0.7 * (held_out.actual_salary - held_out.actual_salary.median()).abs().mean()
    )
    assert estimates.job_id.is_unique
    assert estimates.predicted_salary.between(10_000, 1_000_000).all()


def test_salary_splits_do_not_leak_test_labels():
    def collect_estimates(test_salary: int) -> list[tuple]:
        yearly = {"job_salary_period": "YEAR"}
        rows = [
            make_delivery(1, "low", 40_000, job_title="Clerk", **yearly),
            make_delivery(2, "high", 160_000, job_title="Chief", **yearly),
            make_delivery(
                3, "hourly", 50_000, job_salary_period="HOUR", fetched_at=july(23)
            ),
            make_delivery(
                4,
                "held out",
                test_salary,
                job_title="Chief",
                fetched_at=july(23),
                **yearly,
            ),
            make_delivery(5, "blank", None, job_title=None, job_highlights=None),
            make_delivery(6, "blank", 99_000, **yearly),
        ]
        result = estimate_missing_salaries(
            make_dataframe("fetched_postings", rows), TEST_START_DATE
        )
        return collect_sorted_rows(result, "job_id", "split", "predicted_salary")

    blank, held_out = collect_estimates(20_000)
    assert (blank[:2], held_out[:2]) == (("blank", "missing"), ("held out", "test"))
    assert 40_000 < blank[2] < held_out[2] < 160_000
    assert collect_estimates(900_000) == [blank, held_out]


@pytest.mark.parametrize("known_pay", [[], [50_000], [50_000, 50_000, 50_000]])
def test_salary_estimate_with_little_or_no_training_data(known_pay):
    rows = [
        make_delivery(n, str(n), pay, job_salary_period="YEAR")
        for n, pay in enumerate(known_pay)
    ]
    deliveries = make_dataframe(
        "fetched_postings", [*rows, make_delivery(9, "unpaid", None)]
    )
    (estimate,) = estimate_missing_salaries(deliveries, TEST_START_DATE).collect()
    assert estimate.predicted_salary == (pytest.approx(50_000) if known_pay else None)


def test_salary_model_learns_rare_employer_effect(spark):
    schema = "title string, company string, location string, skills array<string>, avg_salary int"
    typical_rows = [("Clerk", f"firm {n}", None, None, 50_000) for n in range(1200)] * 5
    rare_row = ("Clerk", "generous", None, None, 200_000)
    model = SalaryModel.fit(
        spark.createDataFrame([*typical_rows, *[rare_row] * 4], schema)
    )
    estimates = model.predict(
        spark.createDataFrame([typical_rows[0], rare_row], schema)
    )
    (low,), (high,) = collect_sorted_rows(estimates, "predicted_salary")
    assert low < 51_000 and high > 90_000


@pytest.fixture
def regressions(monkeypatch) -> list:
    """Capture the models returned by LinearRegression.fit during the test."""
    original_fit, models = LinearRegression.fit, []

    def fit_spy(*args):
        models.append(original_fit(*args))
        return models[-1]

    monkeypatch.setattr(LinearRegression, "fit", fit_spy)
    return models


def test_pruning_unused_features_preserves_estimates(medium, monkeypatch, regressions):
    def collect_estimates() -> dict[str, float]:
        result = estimate_missing_salaries(medium.deliveries(), TEST_START_DATE)
        return dict(collect_sorted_rows(result, "job_id", "predicted_salary"))

    pruned_estimates = collect_estimates()
    monkeypatch.setattr(
        TokenVectorizer, "transform", lambda self, df: self.hashing.transform(df)
    )
    assert pruned_estimates == pytest.approx(collect_estimates())
    assert regressions[0].numFeatures < regressions[1].numFeatures / 3


def test_high_cardinality_skills_use_sharded_solver_with_same_estimates(
    spark, monkeypatch, regressions
):
    postings = spark.range(10_000).selectExpr(
        "id",
        "concat('Clerk ', id % 7) AS title",
        "concat('firm ', id % 301) AS company",
        "nullif(concat('town ', id % 11), 'town 0') AS location",
        "transform(sequence(1, 15), n -> concat('skill ', id * 12 + n)) AS skills",
        "40000 + id % 7 * 9000 + id % 301 * 100 + pmod(hash(id), 5000) AS avg_salary",
    )

    def collect_estimates() -> dict[int, float]:
        model = SalaryModel.fit(postings.where("id < 9000"))
        return dict(
            collect_sorted_rows(model.predict(postings), "id", "predicted_salary")
        )

    sharded_estimates = collect_estimates()
    assert [model.numFeatures for model in regressions] == []
    monkeypatch.setattr(salary, "MAX_GATHERED_PLACES", 1 << 22)
    assert sharded_estimates == pytest.approx(collect_estimates())
    assert regressions[0].numFeatures > 70_000


def test_infers_pay_periods_of_held_out_postings(medium):
    is_held_out = F.xxhash64("job_id") > 0
    ground_truth = annualize_salaries(
        medium.deliveries().where(is_held_out), keep=["title", "company", "location"]
    )
    ground_truth = ground_truth.where("yearly_salary > 0")
    inferred = infer_pay_periods(ground_truth, medium.deliveries().where(~is_held_out))
    is_correct = (F.col("truth.period") == F.col("inferred.period")).cast("int")
    joined = ground_truth.alias("truth").join(inferred.alias("inferred"), "job_id")
    recall = dict(
        collect_sorted_rows(joined.groupBy("truth.period").agg(F.avg(is_correct)))
    )
    assert recall.keys() == {"HOUR", "WEEK", "MONTH", "YEAR"}
    assert min(recall.values()) > 0.8


def test_pay_period_inference_requires_positive_salary_and_training_data():
    jobs = make_dataframe(
        "jobs", [job("hourly", 45), job("unpaid", None), job("zero", 0)]
    )
    training_df = make_dataframe(
        "fetched_postings", [make_delivery(1, "a", 90_000, job_salary_period="YEAR")]
    )
    assert collect_sorted_rows(
        infer_pay_periods(jobs, training_df), "job_id", "period", "yearly_salary"
    ) == [
        ("hourly", "HOUR", 93_600),
        ("unpaid", None, None),
        ("zero", None, None),
    ]
    assert (
        collect_sorted_rows(infer_pay_periods(jobs, training_df.limit(0)), "period")
        == [(None,)] * 3
    )


def test_feature_count_scales_with_distinct_tokens_not_postings(regressions):
    shared_fields = {
        "job_title": "Clerk",
        "employer_name": "Firm",
        "job_salary_period": "YEAR",
    }
    deliveries = make_dataframe(
        "fetched_postings",
        [make_delivery(n, str(n), 50_000, **shared_fields) for n in range(2000)],
    )
    assert collect_sorted_rows(
        infer_pay_periods(make_dataframe("jobs", [job("a", 24)]), deliveries), "period"
    ) == [("HOUR",)]
    assert [model.numFeatures for model in regressions] == [2]


def test_forecast_beats_mean_baseline_without_data_leakage(medium):
    jobs = medium.jobs()
    result = (
        forecast_daily_postings(jobs, *TRAINING_DAYS)
        .orderBy("location", "d")
        .toPandas()
    )
    training_df = jobs.where(F.col("date_posted").between(*TRAINING_DAYS))
    daily_mean = (
        training_df.where(F.col("location").isin(*set(result.location))).count() / 136
    )
    totals = result.groupby("d")[["actual", "forecast"]].sum()
    mae = (totals.forecast - totals.actual).abs().mean()
    assert mae < 0.5 * (totals.actual - daily_mean).abs().mean()
    assert (result.groupby("location").size() == 14).all()

    training_only_result = (
        forecast_daily_postings(training_df, *TRAINING_DAYS)
        .orderBy("location", "d")
        .toPandas()
    )
    assert np.allclose(training_only_result.forecast, result.forecast)


def test_forecast_is_robust_to_single_day_spike():
    days = [TRAINING_DAYS[0] + timedelta(offset) for offset in range(136)]
    baseline_rows = [
        job("id", location=location, date_posted=day)
        for day in days
        for location in "AB" * 10
    ]
    spike_rows = [job("id", location="A", date_posted=days[-2])] * 1400
    result = forecast_daily_postings(
        make_dataframe("jobs", baseline_rows + spike_rows), *TRAINING_DAYS
    ).toPandas()
    assert len(result) == 28
    assert result.forecast.between(9, 11).all()


def test_forecast_from_a_single_day_is_finite():
    rows = [
        job(str(n), location=location) for n in range(20) for location in ("Busy", None)
    ]
    jobs = make_dataframe("jobs", [*rows, job("x", location="Quiet")])
    result = forecast_daily_postings(jobs, *TRAINING_DAYS).toPandas()
    assert list(result.location) == ["Busy"] * 14
    assert result.forecast.between(0, 20).all()


def test_clustering_with_fewer_distinct_skill_sets_than_segments():
    skills_by_job = {"a": ["go"], "b": ["go", "go"], "c": ["r", "sql"], "d": ["nan"]}
    result = job_segments(
        make_dataframe("jobs", map(job, skills_by_job)),
        make_dataframe("job_skills", skill_rows(skills_by_job)),
    )
    segment_by_job = dict(collect_sorted_rows(result, "job_id", "segment"))
    assert segment_by_job.keys() == {"a", "b", "c"}
    assert segment_by_job["a"] == segment_by_job["b"] != segment_by_job["c"]


def test_suggestions_recover_categories_of_held_out_rules(medium):
    held_out = {
        "tableau": "BI and viz",
        "airflow": "Data platform",
        "numpy": "Programming",
    }
    held_out |= {"nlp": "ML and AI"}
    full_taxonomy = Taxonomy()
    reduced_taxonomy = replace(
        full_taxonomy,
        rules=tuple(rule for rule in full_taxonomy.rules if rule.term not in held_out),
    )
    suggestions = suggest_categories(medium.job_skills(), reduced_taxonomy)
    category_by_skill = dict(
        collect_sorted_rows(suggestions, "skill", "suggested_category")
    )
    assert {term: category_by_skill.get(term) for term in held_out} == held_out
    assert not category_by_skill.keys() & {"python", "teamwork", "drug screen", "nan"}


def test_suggestions_use_cooccurrence_and_exclude_generic_skills():
    role_skills = [
        ["aws", "azure", "gcp", "terraform"],
        ["tableau", "excel", "power bi", "qlik"],
    ]
    skills_by_job = {
        str(n): [*role_skills[n % 2], "teamwork", "teamwork", "", None]
        for n in range(40)
    }
    skills_by_job |= {None: ["qlik", "aws"], "bare": ["nan"], "rare": ["aws", "pulumi"]}
    skills_by_job["everything"] = [
        "qlik",
        "teamwork",
        *(f"aws service {n}" for n in range(500)),
    ]
    suggestions = suggest_categories(
        make_dataframe("job_skills", skill_rows(skills_by_job)), Taxonomy()
    )
    assert collect_sorted_rows(
        suggestions, "skill", "postings", "suggested_category"
    ) == [
        ("qlik", 21, "BI and viz"),
        ("terraform", 20, "Cloud"),
    ]


@pytest.mark.parametrize("postings", [50, 5000])
def test_ambiguous_skill_has_low_confidence_regardless_of_frequency(postings):
    role_skills = [
        ["aws", "azure", "gcp", "terraform"],
        ["tableau", "excel", "power bi", "qlik"],
    ]
    skills_by_job = {f"plain{n}": role_skills[n % 2] for n in range(4 * postings)}
    skills_by_job |= {
        f"mixed{n}": [*role_skills[n % 20 < 9], "mixed"] for n in range(postings)
    }
    skills = make_dataframe("job_skills", skill_rows(skills_by_job))
    suggestions = suggest_categories(skills, Taxonomy(), min_confidence=0.8)
    assert collect_sorted_rows(suggestions, "skill") == [("qlik",), ("terraform",)]


def compute_pairwise_similarities(
    postings: list[list[str]],
) -> dict[tuple[str, str], float]:
    vocabulary = sorted({skill for posting in postings for skill in posting})
    skill_index = {name: index for index, name in enumerate(vocabulary)}
    cooccurrence = np.zeros((len(vocabulary), len(vocabulary)))
    for posting in postings:
        indices = [skill_index[skill] for skill in posting]
        cooccurrence[np.ix_(indices, indices)] += min(
            1, TYPICAL_SKILL_COUNT / len(indices)
        )
    np.fill_diagonal(cooccurrence, 0)
    totals = cooccurrence.sum(axis=1)
    context_vectors = np.maximum(
        np.sqrt(cooccurrence / totals[:, None]) - np.sqrt(totals / totals.sum()), 0
    )
    unit_vectors = context_vectors / np.linalg.norm(
        context_vectors, axis=1, keepdims=True
    )
    scaled_counts = cooccurrence / np.sqrt(totals)
    scores = (
        unit_vectors
        @ unit_vectors.T
        * (1 - (cooccurrence + 5) / (scaled_counts @ scaled_counts.T + 5))
    )
    return {
        (a, b): scores[skill_index[a], skill_index[b]]
        for a in vocabulary
        for b in vocabulary
        if a != b
    }
