"""Category suggestions for skills that no rule matches, based on skill co-occurrence.

A skill's profile counts, per category, the rule-classified skills that appear in the same postings.
A multinomial naive Bayes model learns the co-occurrence distribution of each category. A skill
that fits no category better than the background distribution, such as a soft skill, gets no
suggestion.

Distributions vary between skills of the same category, so confidence must not keep growing with
the number of postings. Each profile's effective sample size is therefore capped. The cap
(``strength``) is chosen to give the best-calibrated confidences on held-out classified skills.
"""

import math
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postingmill.functions.evaluation import evaluated_once
from postingmill.functions.skills import clean_skill, posting_weight
from postingmill.functions.taxonomy import OTHER, Taxonomy
from postingmill.models.posterior import most_probable
from postingmill.operators.demand import real_skill_rows
from postingmill.operators.grouping import join_group_summary
from postingmill.scratch import materialize

_STRENGTHS = (2, 4, 8, 16, 32)
_FOLDS = 3

# Minimum odds of the best category relative to having no category.
_MIN_ODDS = 4


def _build_cooccurrence_profiles(
    job_skills: DataFrame, taxonomy: Taxonomy, category_cols: dict[str, str]
) -> DataFrame:
    """Return each skill's ``cat``, ``postings`` and weighted co-occurrence count per category."""
    category = taxonomy.detail_category(F.col("cleaned"))
    classified_skills = materialize(
        real_skill_rows(job_skills)
        .distinct()
        .withColumn("cleaned", clean_skill(F.col("skill")))
        .select("job_id", "skill", category.alias("cat")),
        "classified-skills",
    )
    job_stats = classified_skills.groupBy("job_id").agg(
        posting_weight(F.count("*")).alias("weight"),
        *(
            F.count_if(F.col("cat") == cat).alias(name)
            for cat, name in category_cols.items()
        ),
    )
    cooccurrences = {
        name: F.col(name) - (F.col("cat") == cat).cast("int")
        for cat, name in category_cols.items()
    }
    return materialize(
        join_group_summary(classified_skills, job_stats, ["job_id"])
        .groupBy("skill", "cat")
        .agg(
            F.count("*").alias("postings"),
            *(
                F.sum(count * F.col("weight")).alias(name)
                for name, count in cooccurrences.items()
            ),
        ),
        "skill-profiles",
    )


def _weights(totals: list[Row]) -> dict[str, list[float]]:
    """Compute feature log-likelihood ratios vs. the background for each category with examples."""

    def estimate_distribution(counts: list[list[float]]) -> np.ndarray:
        smoothed = np.sum(counts, axis=0) + 1.0
        return smoothed / smoothed.sum()

    background = estimate_distribution([row.plain for row in totals])
    return {
        cat: np.log(
            estimate_distribution([row.damped for row in totals if row.cat == cat])
            / background
        ).tolist()
        for cat in sorted({row.cat for row in totals} - {OTHER})
    }


def _predict_category(
    weights: dict[str, list[float]], count_cols: list[str], strength: Column
) -> Column:
    """Predict a profile's category, capping its effective sample size at ``strength``."""
    log_ratios = {
        cat: sum(map(mul, map(F.col, count_cols), feature_weights))
        for cat, feature_weights in weights.items()
    }
    fallback = most_probable({OTHER: F.lit(0.0)})
    if not log_ratios:
        return fallback
    # The prior gives equal probability to having a category and having none.
    exceeds_min_odds = F.array_max(F.array(*log_ratios.values())) > math.log(
        _MIN_ODDS * len(weights)
    )
    scale = strength / sum(map(F.col, count_cols), strength)
    best = most_probable({cat: value * scale for cat, value in log_ratios.items()})
    return F.when(exceeds_min_odds, best).otherwise(fallback)


def _calibrate_strength(
    labelled: DataFrame, totals: list[Row], count_cols: list[str]
) -> int:
    """Select the strength whose confidences have the lowest cross-validated Brier score."""
    prediction = F.when(F.lit(False), None)
    for fold in range(_FOLDS):
        weights = _weights([row for row in totals if row.fold != fold])
        prediction = prediction.when(
            F.col("fold") == fold,
            _predict_category(weights, count_cols, F.col("strength")),
        )
    is_correct = (F.col("guess.label") == F.col("cat")).cast("double")
    errors = (
        labelled.withColumn("strength", F.explode(F.lit(list(_STRENGTHS))))
        .withColumn("guess", evaluated_once(prediction))
        .filter(F.col("guess.label") != OTHER)
        .groupBy("strength")
        .agg(F.avg((F.col("guess.confidence") - is_correct) ** 2).alias("error"))
        .collect()
    )
    return min(
        ((row.error, row.strength) for row in errors), default=(0, _STRENGTHS[0])
    )[1]


def suggest_categories(
    job_skills: DataFrame,
    taxonomy: Taxonomy,
    min_postings: int = 3,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Return uncategorized skills with a ``suggested_category`` and its ``confidence``.

    When an occupation spans several categories, co-occurrence cannot distinguish them and even the
    top prediction has low confidence. Such suggestions are candidates for manual review.
    """
    category_cols = {
        cat: f"with_{index}" for index, cat in enumerate(taxonomy.categories)
    }
    count_cols = [name for cat, name in category_cols.items() if cat != OTHER]
    fold = F.pmod(F.xxhash64("skill"), F.lit(_FOLDS))
    profiles = _build_cooccurrence_profiles(
        job_skills, taxonomy, category_cols
    ).withColumn("fold", fold)
    # Divide by sqrt(postings) so that one very common skill does not dominate its category.
    damped = F.array(*(F.sum(F.col(name) / F.sqrt("postings")) for name in count_cols))
    sums = F.array(*map(F.sum, count_cols)).alias("plain"), damped.alias("damped")
    totals = profiles.groupBy("cat", "fold").agg(*sums).collect()

    eligible = profiles.filter(F.col("postings") >= min_postings)
    is_other = F.col("cat") == OTHER
    # Long bullet points are categorized by a keyword match, so their labels are unreliable.
    labelled = eligible.filter(
        ~is_other & taxonomy.in_detail(clean_skill(F.col("skill")))
    )
    strength = _calibrate_strength(labelled, totals, count_cols)
    return (
        eligible.filter(is_other)
        .withColumn(
            "guess",
            evaluated_once(
                _predict_category(_weights(totals), count_cols, F.lit(strength))
            ),
        )
        .select("skill", "postings", "guess.*")
        .withColumnRenamed("label", "suggested_category")
        .filter(
            (F.col("suggested_category") != OTHER)
            & (F.col("confidence") >= min_confidence)
        )
    )
