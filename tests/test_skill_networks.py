"""Test itemset mining, similarity search and connected components against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from postingmill.operators import similarity
from postingmill.operators.baskets import Baskets, frequent_skill_sets, skill_pairs
from postingmill.operators.centrality import page_rank
from postingmill.operators.components import connected_components
from postingmill.operators.matching import cluster_company_names
from postingmill.operators.similarity import find_similar_jobs
from tests.builders import job, collect_sorted_rows, skill_rows, make_dataframe

SKILLS = [f"s{number}" for number in range(200)]


def make_job_and_skill_tables(skills_by_job: dict[str, set[str]]):
    """Build the jobs and job_skills DataFrames, adding duplicate, invalid and orphaned skill rows."""
    rows = skill_rows(skills_by_job)
    invalid_rows = skill_rows({job_id: ["nan", "", None] for job_id in skills_by_job})
    invalid_rows += skill_rows({None: SKILLS[:99], "not a job": SKILLS[:99]})
    return make_dataframe("jobs", map(job, skills_by_job)), make_dataframe(
        "job_skills", rows + rows[::7] + invalid_rows
    )


def test_skill_pairs_counts_all_pairs_in_large_baskets():
    rng = random.Random(1)
    basket_sizes = [200, 190, 150, 140, 130, 129, 128, 66, 65, 64, 2, 1] + [6] * 40
    baskets = {
        f"j{n}": set(rng.sample(SKILLS, size)) for n, size in enumerate(basket_sizes)
    }
    pair_counts = Counter(
        pair for skills in baskets.values() for pair in combinations(sorted(skills), 2)
    )
    skill_counts = Counter(skill for skills in baskets.values() for skill in skills)
    assert collect_sorted_rows(
        skill_pairs(*make_job_and_skill_tables(baskets))
    ) == sorted(
        (
            a,
            b,
            count,
            skill_counts[a],
            skill_counts[b],
            count * len(baskets) / (skill_counts[a] * skill_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 5
    )


def test_finds_frequent_itemsets_of_up_to_four_skills():
    rng = random.Random(2)
    baskets = {
        f"j{n}": set(rng.sample(SKILLS[:12], rng.randint(1, 8))) for n in range(150)
    }
    baskets["wide"] = set(SKILLS[:100])
    itemset_counts = Counter(
        "|".join(itemset)
        for skills in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(skills & set(SKILLS[:12])), size)
    )
    itemsets_df = frequent_skill_sets(
        *make_job_and_skill_tables(baskets), min_share=Fraction(1, 20)
    )
    assert collect_sorted_rows(itemsets_df, "skills", "jobs", "support") == sorted(
        (itemset, count, count / 151)
        for itemset, count in itemset_counts.items()
        if count >= 151 / 20
    )


def test_page_rank_with_a_sharded_hub_equals_power_iteration(spark):
    edges = [(0, node, node) for node in range(1, 12)] + [(1, 2, 7), (12, 13, 1)]
    weights = np.zeros((14, 14))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(14, 1 / 14)
    for _ in range(6):
        expected = 0.15 / 14 + 0.85 * weights @ (expected / weights.sum(axis=0))
    edges_df = spark.createDataFrame(edges, ["a", "b", "weight"])
    _, degrees, scores = zip(
        *collect_sorted_rows(page_rank(edges_df, iterations=6, links_per_shard=3))
    )
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert np.allclose(scores, expected, rtol=1e-12)


def generate_similar_skill_sets(rng: random.Random) -> dict[str, set[str]]:
    """Generate clusters of variously sized skill sets with Jaccard similarities near the threshold."""
    skill_sets = {"giant": set(SKILLS)}
    for cluster in range(90):
        base_skills = rng.sample(
            SKILLS[:60], rng.choice([4, 5, 7, 10, 12, 13, 14, 17, 30])
        )
        for member in range(3):
            sampled_skills = rng.sample(
                base_skills, len(base_skills) - rng.randint(0, len(base_skills) // 4)
            )
            extra_skills = [*rng.sample(SKILLS[:60], 2), f"only {cluster} {member}"]
            skill_sets[f"j{cluster}.{member}"] = {
                *sampled_skills,
                *rng.sample(extra_skills, rng.randint(0, 3)),
            }
    return skill_sets


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(9, 10)])
def test_similar_jobs_match_brute_force_jaccard(threshold):
    skill_sets = generate_similar_skill_sets(random.Random(3))
    eligible_job_ids = [
        job_id for job_id, skills in skill_sets.items() if len(skills) >= 5
    ]
    similarities = {
        (a, b): Fraction(
            len(skill_sets[a] & skill_sets[b]), len(skill_sets[a] | skill_sets[b])
        )
        for a, b in permutations(eligible_job_ids, 2)
    }
    similar_pairs = {
        pair: score for pair, score in similarities.items() if score >= threshold
    }
    matches = collect_sorted_rows(
        find_similar_jobs(*make_job_and_skill_tables(skill_sets), threshold)
    )
    assert [job_id for job_id, *_ in matches] == sorted(
        {job_id for job_id, _ in similar_pairs}
    )
    assert all(
        score == float(similar_pairs[job_id, match_id])
        for job_id, match_id, score in matches
    )


def test_large_near_duplicate_sets_match_without_all_pairs_comparison(monkeypatch):
    original_search = similarity._candidates_by_bands
    query_counts = []

    def search_spy(queries_df, *args):
        query_counts.append(queries_df.count())
        return original_search(queries_df, *args)

    monkeypatch.setattr(similarity, "_candidates_by_bands", search_spy)
    rng = random.Random(4)
    near_duplicates = {
        f"j{number}": set(rng.sample(SKILLS[:100], 90)) for number in range(200)
    }
    assert find_similar_jobs(*make_job_and_skill_tables(near_duplicates)).count() == 200
    assert query_counts == [0]


@pytest.mark.parametrize("count", [1000, 4000])
def test_long_lists_of_common_skills_give_fewer_candidates_than_jobs(
    monkeypatch, count
):
    original_search = similarity._candidates_by_bands
    candidate_dfs = []

    def search_spy(*args):
        candidate_dfs.append(original_search(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_candidates_by_bands", search_spy)
    rng = random.Random(5)
    skills_by_job = {
        f"j{number}": rng.sample(SKILLS[:150], 15) for number in range(count)
    }
    skills_by_job |= {
        f"near{n}": [*skills_by_job[f"j{n}"][2:], *SKILLS[150:152]] for n in range(100)
    }
    matches = dict(
        collect_sorted_rows(
            find_similar_jobs(*make_job_and_skill_tables(skills_by_job)),
            "job_id",
            "similar_job_id",
        )
    )
    assert sum(matches.get(f"near{n}") == f"j{n}" for n in range(100)) >= 98
    assert candidate_dfs[0].count() < count


def test_unmatchable_cores_and_bands_are_not_materialized(monkeypatch):
    original_materialize = similarity.materialize
    materialized_dfs = {}

    def materialize_spy(df, purpose):
        materialized_dfs[purpose] = original_materialize(df, purpose)
        return materialized_dfs[purpose]

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    rng = random.Random(6)
    skills_by_job = {
        f"j{n}": [*rng.sample(SKILLS[:60], 9), f"only {n}"] for n in range(100)
    }
    skills_by_job["part"] = skills_by_job["j0"][:7]
    tables = make_dataframe("jobs", map(job, skills_by_job)), make_dataframe(
        "job_skills", skill_rows(skills_by_job)
    )
    assert collect_sorted_rows(find_similar_jobs(*tables)) == [
        ("j0", "part", 0.7),
        ("part", "j0", 0.7),
    ]
    assert materialized_dfs["bands"].isEmpty()
    assert materialized_dfs["smallest-holders"].count() < 2 * len(skills_by_job)


def test_duplicate_rows_do_not_make_a_skill_frequent():
    skills_by_job = {
        f"j{n}": [f"{n} {skill}" for skill in SKILLS] * 5 for n in range(8)
    }
    assert Baskets.build(
        *make_job_and_skill_tables(skills_by_job), min_jobs=5
    ).vocabulary.isEmpty()


def test_duplicate_skill_rows_do_not_affect_similarity():
    skills_df = make_dataframe(
        "job_skills", skill_rows({"a": SKILLS[:5] * 100, "b": SKILLS[:5]})
    )
    matches_df = find_similar_jobs(make_dataframe("jobs", map(job, "ab")), skills_df)
    assert collect_sorted_rows(matches_df) == [("a", "b", 1.0), ("b", "a", 1.0)]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_long_chains_and_hubs(spark, edges_per_task):
    chain = [f"chain{number:03}" for number in range(400)]
    star = [f"star{number}" for number in range(100)]
    isolated_pairs = [(f"left{number}", f"right{number}") for number in range(20)]
    edges = [
        *pairwise(chain),
        *((star[50], node) for node in star),
        *isolated_pairs,
        *isolated_pairs,
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), edges_per_task
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, *isolated_pairs])
    )


def test_company_names_are_linked_by_single_edits_only():
    canonical_by_name = {
        "Northwind": "Northwind",
        "NORTH-WIND!": "Northwind",
        "Northwinds": "Northwind",
        "Xorthwinds": "Northwind",
        "Nortwind": "Northwind",
        "Notrhwind": "Notrhwind",
        "Nortwin": "Nortwin",
        "株式": "株式",
        "会社": "会社",
    }
    rows = [
        job(str(n), company=name)
        for n, name in enumerate([*canonical_by_name, "Northwind", None])
    ]
    clusters_df = cluster_company_names(make_dataframe("jobs", rows))
    assert (
        dict(collect_sorted_rows(clusters_df, "company", "canonical"))
        == canonical_by_name
    )
