"""Similarity search that matches each job to another with nearly the same skill set.

One match per job is enough, so most pairwise comparisons are avoided. Every reported pair is
verified. Exact duplicates and matches between small sets are always found; other pairs have a
false negative rate of 0.1% at the threshold, and less at higher similarity.

1. Subset signatures: two similar jobs share a subset (``core``) obtained by dropping a few skills
   from each. For each of its subsets, a job is compared only with the smallest set that shares it,
   which is the best candidate for that subset. Small sets emit all such subsets, which covers all
   pairs of small sets. A large set emits only itself, which covers exact duplicates.
2. Prefix filtering: matching jobs must share one of their rarest skills (Bayardo, Ma and Srikant,
   "Scaling up all pairs similarity search", 2007). For each of those skills, a large set is
   compared with one sampled job that also has it, which covers large clusters of near-duplicates.
3. MinHash LSH: only jobs that are still unmatched, and big enough to be in a pair with a large set,
   are compared with all jobs that share an LSH band. The number of hashes per band grows with the
   job count, which keeps random collisions proportional to that count.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.operators.demand import real_skill_rows
from postingmill.operators.grouping import join_group_summary
from postingmill.scratch import materialize
from postingmill.session import repartition_by_key_hash

# These limits keep each small set under 700 subset signatures.
_MAX_DROPPED_SKILLS = 3
_MAX_SMALL_SET_SIZE = 16

_FALSE_NEGATIVE_RATE = 0.001
# Assumed upper bound on the similarity of unrelated jobs.
_BASELINE_SIMILARITY = 0.2


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    union_size = size + other_size - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _build_skill_sets(
    jobs: DataFrame, job_skills: DataFrame, threshold: Fraction, min_skills: int
) -> DataFrame:
    """Return the set ``size`` and non-unique skills of each job that could have a match.

    ``tokens`` holds the skill hashes, rarest first. A match can lack at most ``spare`` of them.
    """
    job_tokens = real_skill_rows(job_skills).select(
        "job_id", F.xxhash64("skill").alias("token")
    )
    shared_tokens = job_tokens.groupBy("token").count().filter(F.col("count") > 1)
    is_unique = F.col("count").isNull()
    sorted_tokens = F.sort_array(
        F.collect_set(F.when(~is_unique, F.struct("count", "token")))
    )["token"]
    min_overlap = F.ceil(F.col("size") * threshold.numerator / threshold.denominator)
    return materialize(
        join_group_summary(job_tokens, shared_tokens, ["token"], "left")
        .groupBy("job_id")
        .agg(sorted_tokens.alias("tokens"), F.count_if(is_unique).alias("unique"))
        .withColumn("size", F.size("tokens") + F.col("unique"))
        .withColumn("spare", (F.size("tokens") - min_overlap).cast("int"))
        .filter((F.col("size") >= min_skills) & (F.col("spare") >= 0))
        .join(jobs.select("job_id"), "job_id"),
        "skill-sets",
    )


def _build_subset_signatures(sets: DataFrame) -> DataFrame:
    """Return (job_id, size, core, kept) per subset: ``core`` is its hash, ``kept`` its size."""
    # Skills are dropped from left to right; an index past the last skill drops nothing.
    subsets = sets.withColumn("place", F.lit(0))
    remaining_tokens = F.coalesce(
        F.array_remove("tokens", F.get("tokens", F.col("place"))), "tokens"
    )
    for num_dropped in range(_MAX_DROPPED_SKILLS):
        can_drop = ~F.col("is_long") & (F.col("spare") > num_dropped)
        drop_indices = F.when(can_drop, F.sequence("place", F.size("tokens")))
        subsets = subsets.withColumn("place", F.explode_outer(drop_indices)).withColumn(
            "tokens", remaining_tokens
        )
    return subsets.select(
        "job_id",
        "size",
        F.xxhash64("tokens").alias("core"),
        F.size("tokens").alias("kept"),
    )


def _match_by_subset(
    sets: DataFrame, threshold: Fraction, min_skills: int
) -> DataFrame:
    subset_size, size = F.col("kept"), F.col("size")
    signatures = _build_subset_signatures(sets).filter(
        _meets_threshold(
            subset_size, size, F.greatest(subset_size, F.lit(min_skills)), threshold
        )
    )
    # Most subsets meet the threshold only against a smaller set, so exclude them from the minimum.
    smallest_sets = materialize(
        signatures.filter(_meets_threshold(subset_size, size, size, threshold))
        .groupBy("core")
        .agg(F.min(F.struct("size", "job_id")).alias("smallest")),
        "smallest-holders",
    )
    job_id = F.col("job_id")
    other_id = F.col("smallest.job_id")
    # Emit each pair in both directions so the job with the smallest set also gets a match.
    symmetric_pairs = F.array(
        F.struct(job_id.alias("job_id"), other_id.alias("partner")),
        F.struct(other_id.alias("job_id"), job_id.alias("partner")),
    )
    # Force a sort-merge join: Spark sizes the subsets like the input sets and would broadcast them.
    return (
        signatures.join(smallest_sets.hint("merge"), "core")
        .filter(job_id != other_id)
        .filter(_meets_threshold(subset_size, size, F.col("smallest.size"), threshold))
        .select(F.inline(symmetric_pairs))
        .groupBy("job_id")
        .agg(F.min("partner").alias("partner"))
    )


def _sample_candidates(sets: DataFrame) -> DataFrame:
    prefix_token = F.explode(F.slice("tokens", 1, F.col("spare") + 1))
    prefixes = sets.filter("is_long").select("job_id", prefix_token.alias("token"))
    sampled_job = F.min_by("job_id", F.xxhash64("job_id", "token")).alias("partner")
    candidates = join_group_summary(
        prefixes, prefixes.groupBy("token").agg(sampled_job), ["token"]
    )
    return candidates.filter(F.col("job_id") != F.col("partner")).select(
        "job_id", "partner"
    )


def _build_lsh_bands(sets: DataFrame, job_count: int, threshold: Fraction) -> DataFrame:
    """Return one row per job and LSH ``band``, a hash of several MinHash values of its skills."""
    band_size = max(math.ceil(math.log(job_count + 1, 1 / _BASELINE_SIMILARITY)), 3)
    num_bands = math.ceil(-math.log(_FALSE_NEGATIVE_RATE) / threshold**band_size)
    placeholders = F.array_repeat("job_id", F.col("unique").cast("int"))
    unique_tokens = F.transform(
        placeholders, lambda job_id, index: F.xxhash64(job_id, index)
    )

    def compute_minhash(seed: Column) -> Column:
        return F.array_min(
            F.transform("skills", lambda skill: F.xxhash64(skill, "number", seed))
        )

    band = F.xxhash64(
        F.transform(F.sequence(F.lit(1), F.lit(band_size)), compute_minhash)
    ).alias("band")
    return materialize(
        repartition_by_key_hash(sets, "job_id")
        .withColumn("skills", F.concat("tokens", unique_tokens))
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .select(
            "job_id",
            "size",
            "is_long",
            "seeks",
            F.size("tokens").alias("shareable"),
            band,
        ),
        "bands",
    )


def _candidates_by_bands(
    seekers: DataFrame, sets: DataFrame, shortest_long: int, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs for ``seekers`` that share an LSH band and include a large set.

    Bands of small sets, which are the majority, are shuffled once and used for both directions.
    """
    can_match_large = _meets_threshold(
        F.size("tokens"), F.col("size"), F.lit(shortest_long), threshold
    )
    flagged_sets = (
        sets.filter(F.col("is_long") | can_match_large)
        .join(
            seekers.select("job_id", F.lit(True).alias("seeks")).distinct(),
            "job_id",
            "left",
        )
        .fillna({"seeks": False})
    )
    bands = _build_lsh_bands(flagged_sets, sets.count(), threshold)
    join_flags = F.when(F.col("seeks"), F.lit([True, False])).otherwise(F.lit([True]))
    large_set_bands = bands.filter("is_long").withColumns(
        {"sought": F.explode(join_flags)}
    )
    join_condition = [
        F.col("long.band") == F.col("other.band"),
        F.col("sought") == F.col("other.seeks"),
    ]
    max_overlap = F.least("long.shareable", "other.shareable")
    symmetric_pairs = (
        F.struct(
            f"{left}.job_id", F.col(f"{right}.job_id").alias("partner"), f"{left}.seeks"
        )
        for left, right in [("long", "other"), ("other", "long")]
    )
    return (
        large_set_bands.alias("long")
        .join(bands.alias("other"), join_condition)
        .filter(F.col("long.job_id") != F.col("other.job_id"))
        .filter(
            _meets_threshold(
                max_overlap, F.col("long.size"), F.col("other.size"), threshold
            )
        )
        .select(F.inline(F.array(*symmetric_pairs)))
        .filter("seeks")
        .drop("seeks")
        .distinct()
    )


def _select_best_matches(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each job's most similar candidate that meets the threshold."""
    overlap = F.size(F.array_intersect("own.tokens", "other.tokens"))
    size = F.col("own.size")
    other_size = F.col("other.size")
    scored_match = F.struct(
        (overlap / (size + other_size - overlap)).alias("similarity"),
        F.col("partner").alias("similar_job_id"),
    )
    return (
        candidates.join(
            sets.withColumnRenamed("job_id", "partner").alias("other"), "partner"
        )
        .join(sets.alias("own"), "job_id")
        .filter(_meets_threshold(overlap, size, other_size, threshold))
        .groupBy("job_id")
        .agg(F.max(scored_match).alias("best"))
        .select("job_id", "best.similar_job_id", "best.similarity")
    )


def find_similar_jobs(
    jobs: DataFrame,
    job_skills: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    min_skills: int = 5,
) -> DataFrame:
    """Match each job to one other whose skills have a Jaccard similarity of at least ``threshold``.

    Only jobs with at least ``min_skills`` skills are considered.
    """
    max_small_size = max(
        size
        for size in range(1, _MAX_SMALL_SET_SIZE + 1)
        if size - math.ceil(size * threshold) <= _MAX_DROPPED_SKILLS
    )
    sets = _build_skill_sets(jobs, job_skills, threshold, min_skills)
    sets = sets.withColumn("is_long", F.col("size") > max_small_size)

    initial_candidates = _match_by_subset(sets, threshold, min_skills).union(
        _sample_candidates(sets)
    )
    matched = materialize(
        _select_best_matches(initial_candidates, sets, threshold), "partners"
    )
    eligible_sets = sets.filter(
        F.col("size") >= math.ceil((max_small_size + 1) * threshold)
    )
    unmatched = eligible_sets.join(matched, "job_id", "left_anti")
    lsh_candidates = _candidates_by_bands(
        unmatched, eligible_sets, max_small_size + 1, threshold
    )
    return matched.union(_select_best_matches(lsh_candidates, eligible_sets, threshold))
