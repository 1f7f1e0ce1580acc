"""Frequent itemset mining over the skills of each job.

The number of combinations is at least quadratic in a job's skill count, so the following
optimizations are applied before generating candidates. All of them keep the counts exact:

* infrequent skills are pruned, as they cannot be part of a frequent itemset;
* jobs with the same remaining skills are deduplicated and expanded once, with a weight;
* only frequent itemsets are extended, with skills ordered by ascending frequency;
* large baskets are split into chunks that are expanded by separate tasks;
* the largest baskets are not expanded at all. There are fewer of them than the minimum support
  count, so every frequent itemset is found without them, and their contribution to its count is
  read from a bitmask.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.operators.demand import real_skill_rows
from postingmill.scratch import materialize

# Number of a job's skills that one task pairs with the skills that follow them.
_CHUNK_SIZE = 64

# The low bits of a skill's item ID record which unexpanded jobs contain that skill.
_MASK_BITS = 8

# Number of hash buckets. The largest basket in each is a candidate for skipping expansion.
_WIDTH_BUCKETS = 256


@dataclass(frozen=True)
class Baskets:
    """Per-job skill baskets, prepared for mining itemsets found in at least ``min_jobs`` jobs.

    ``vocabulary`` maps each potentially frequent ``skill`` to a numeric ``item`` ID. ``job_count``
    is the number of jobs with at least one skill.
    """

    vocabulary: DataFrame
    pieces: DataFrame
    job_count: int
    min_jobs: int

    @classmethod
    def build(
        cls,
        jobs: DataFrame,
        job_skills: DataFrame,
        min_jobs: int,
        min_share: Fraction = Fraction(),
    ) -> "Baskets":
        """Build baskets for itemsets in at least ``min_jobs`` jobs and ``min_share`` of jobs."""
        skills = materialize(real_skill_rows(job_skills).distinct(), "held-skills")
        basket_sizes = (
            skills.groupBy("job_id").count().join(jobs.select("job_id"), "job_id")
        )
        job_count, large_job_ids = _job_count_and_widest(basket_sizes)
        min_jobs = max(min_jobs, math.ceil(job_count * min_share), 1)

        job_bit = F.when(F.lit(False), 0)
        for index, job_id in enumerate(large_job_ids[: min(min_jobs - 1, _MASK_BITS)]):
            job_bit = job_bit.when(F.col("job_id") == job_id, 1 << index)
        skills = skills.withColumn("job_bit", job_bit.otherwise(0))

        item_id = F.shiftleft(F.monotonically_increasing_id(), _MASK_BITS) + F.col(
            "mask"
        )
        vocabulary = materialize(
            skills.groupBy("skill")
            .agg(F.count("*").alias("mentions"), F.bit_or("job_bit").alias("mask"))
            .filter(F.col("mentions") >= min_jobs)
            .select("skill", item_id.alias("item"), "mentions"),
            "vocabulary",
        )
        items_by_frequency = F.sort_array(F.collect_set(F.struct("mentions", "item")))[
            "item"
        ]
        baskets = (
            skills.filter(F.col("job_bit") == 0)
            .join(vocabulary, "skill")
            .groupBy("job_id")
            .agg(items_by_frequency.alias("items"))
            .join(jobs.select("job_id"), "job_id")
        )
        return cls(
            vocabulary,
            materialize(_chunk_baskets(baskets), "baskets"),
            job_count,
            min_jobs,
        )

    def frequent_sets(self, max_size: int) -> Iterator[DataFrame]:
        """Yield frequent itemsets (item_1, item_2, ..., jobs) of each size, 2 to ``max_size``."""
        prefixes = _extend_prefixes(self.pieces, _chunk_start_items(), "item_1")
        for size in range(2, max_size + 1):
            item_cols = _item_columns(size)
            frequent = self._frequent(
                prefixes.withColumn(item_cols[-1], F.explode("rest")), item_cols
            )
            if size < max_size:
                frequent = materialize(frequent, "frequent-sets")
                extended = _extend_prefixes(prefixes, F.col("rest"), item_cols[-1])
                prefixes = extended.join(frequent, item_cols, "left_semi")
            yield frequent

    def frequent_skills(self) -> DataFrame:
        """Return the frequent vocabulary entries with their exact job count in ``jobs``."""
        occurrences = self.pieces.withColumn("item", F.explode(_chunk_start_items()))
        return self._frequent(occurrences, ["item"]).join(self.vocabulary, "item")

    def _frequent(self, occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
        common_bits = reduce(lambda a, b: a.bitwiseAND(b), map(F.col, item_cols))
        unexpanded_count = F.bit_count(common_bits.bitwiseAND((1 << _MASK_BITS) - 1))
        counts = occurrences.groupBy(*item_cols).agg(
            (F.sum("weight") + unexpanded_count).alias("jobs")
        )
        return counts.filter(F.col("jobs") >= self.min_jobs)


def _job_count_and_widest(basket_sizes: DataFrame) -> tuple[int, list[str]]:
    """Return the job count and the job IDs of some of the largest baskets, largest first."""
    buckets = (
        basket_sizes.groupBy(F.pmod(F.xxhash64("job_id"), F.lit(_WIDTH_BUCKETS)))
        .agg(
            F.count("*").alias("jobs"),
            F.max(F.struct("count", "job_id")).alias("widest"),
        )
        .collect()
    )
    largest_baskets = sorted((bucket.widest for bucket in buckets), reverse=True)
    large_job_ids = [job_id for size, job_id in largest_baskets if size > _CHUNK_SIZE]
    return sum(bucket.jobs for bucket in buckets), large_job_ids


def _item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _chunk_baskets(baskets: DataFrame) -> DataFrame:
    """Emit a basket suffix (``rest``) every ``_CHUNK_SIZE`` items and merge duplicate suffixes."""
    chunk_starts = F.sequence(F.lit(1), F.size("items"), F.lit(_CHUNK_SIZE))
    return (
        baskets.withColumn("start", F.explode(chunk_starts))
        .groupBy(F.slice("items", F.col("start"), F.size("items")).alias("rest"))
        .agg(F.count("*").alias("weight"))
    )


def _chunk_start_items() -> Column:
    """Return the items that start itemsets in this chunk and in no other chunk of the job."""
    return F.slice("rest", 1, _CHUNK_SIZE)


def _extend_prefixes(
    prefixes: DataFrame, candidates: Column, item_col: str
) -> DataFrame:
    """Extend each prefix by each of the leading ``candidates``, keeping the suffix as ``rest``."""
    return (
        prefixes.select("*", F.posexplode(candidates).alias("taken", item_col))
        .filter(F.col("taken") + 1 < F.size("rest"))
        .withColumn("rest", F.slice("rest", F.col("taken") + 2, F.size("rest")))
        .drop("taken")
    )


def _with_members(itemsets: DataFrame, lookup: DataFrame, member: Column) -> DataFrame:
    """Replace item IDs with ``members``, the sorted ``member`` values from ``lookup``."""
    item_cols = _item_columns(len(itemsets.columns) - 1)
    for name in item_cols:
        itemsets = itemsets.join(
            lookup.select(F.col("item").alias(name), member.alias(f"of_{name}")), name
        )
    members = F.sort_array(F.array(*(f"of_{name}" for name in item_cols)))
    return itemsets.select(members.alias("members"), "jobs")


def skill_pairs(jobs: DataFrame, job_skills: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Return frequently co-occurring skill pairs with their job counts and ``lift``."""
    baskets = Baskets.build(jobs, job_skills, min_jobs)
    (pairs,) = baskets.frequent_sets(max_size=2)
    skills = materialize(baskets.frequent_skills(), "frequent-skills")
    first = F.col("members")[0]
    second = F.col("members")[1]
    count_product = first["jobs"].cast("double") * second["jobs"]
    return _with_members(pairs, skills, F.struct("skill", "jobs")).select(
        first["skill"].alias("skill_a"),
        second["skill"].alias("skill_b"),
        F.col("jobs").alias("together"),
        first["jobs"].alias("jobs_a"),
        second["jobs"].alias("jobs_b"),
        (F.col("jobs") * float(baskets.job_count) / count_product).alias("lift"),
    )


def frequent_skill_sets(
    jobs: DataFrame,
    job_skills: DataFrame,
    max_size: int = 4,
    min_jobs: int = 5,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return frequent itemsets of 2 to ``max_size`` skills with their job count and support.

    MLlib's FP-growth is not used because it has no itemset size limit: a few duplicates of one
    long posting would make it enumerate every subset of that posting's skills.
    """
    baskets = Baskets.build(jobs, job_skills, min_jobs, min_share)
    skill_sets = (
        _with_members(itemsets, baskets.vocabulary, F.col("skill"))
        for itemsets in baskets.frequent_sets(max_size)
    )
    return reduce(DataFrame.union, skill_sets).select(
        F.array_join("members", "|").alias("skills"),
        F.size("members").alias("size"),
        "jobs",
        (F.col("jobs") / baskets.job_count).alias("support"),
    )
