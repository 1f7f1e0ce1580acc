"""Reports on skill categories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.functions.evaluation import evaluated_once
from postingmill.functions.skills import (
    NO_SKILLS_PLACEHOLDER,
    SKILL_ALPHABET,
    clean_skill,
)
from postingmill.functions.taxonomy import OTHER, Taxonomy
from postingmill.functions.text import digest
from postingmill.operators.grouping import is_hot_key, with_position
from postingmill.scratch import materialize


def skills_for_jobs(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Filter skill rows to the given jobs, preserving duplicates."""
    return job_skills.join(jobs.select("job_id"), "job_id", "left_semi")


def category_bitmasks(job_skills: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Aggregate each job's overview categories into a ``category_bits`` bitmask.

    Skills are classified and aggregated map-side, so no skill text is shuffled and downstream
    steps can count distinct jobs with a plain row count.
    """
    category_index = evaluated_once(taxonomy.overview_index(F.col("skill")))
    bitmask = taxonomy.category_set(F.col("index")).alias("category_bits")
    return job_skills.withColumn("index", category_index).groupBy("job_id").agg(bitmask)


def count_per_category(
    job_bitmasks: DataFrame, taxonomy: Taxonomy, *keys: str
) -> DataFrame:
    """Count rows as ``c`` for each group and each category ``cat`` set in ``category_bits``."""
    return (
        job_bitmasks.groupBy(*keys, "category_bits")
        .count()
        .withColumn("cat", F.explode(taxonomy.categories_in(F.col("category_bits"))))
        .groupBy(*keys, "cat")
        .agg(F.sum("count").alias("c"))
    )


def overview(jobs: DataFrame, job_skills: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count the jobs that mention each category, ranked by descending count.

    A job is counted in every category in which it has a skill.
    """
    job_bitmasks = category_bitmasks(job_skills, taxonomy).join(
        jobs.select("job_id"), "job_id"
    )
    return with_position(count_per_category(job_bitmasks, taxonomy), F.desc("c"), "cat")


def cleaned_skills(job_skills: DataFrame) -> DataFrame:
    """Normalize the text in the ``skill`` column."""
    return job_skills.withColumn("skill", evaluated_once(clean_skill(F.col("skill"))))


def detail_mentions(job_skills: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the skill rows included in the detail view as (job_id, cleaned skill, cat)."""
    skill = F.col("skill")
    return (
        cleaned_skills(job_skills)
        .filter(taxonomy.in_detail(skill))
        .withColumn("cat", taxonomy.detail_category(skill))
    )


def skill_counts(mentions: DataFrame) -> DataFrame:
    """Count mentions (``c``) and distinct ``postings`` by category and cleaned skill."""
    # Casting the IDs to binary stops Spark from reusing the partitioning of an upstream join on
    # job_id, which would prevent it from splitting a skewed job across tasks.
    postings = F.count_distinct(F.col("job_id").cast("binary"))
    return mentions.groupBy("cat", "skill").agg(
        F.count("*").alias("c"), postings.alias("postings")
    )


def _format_skill_list() -> Column:
    return F.expr(
        "listagg(skill || ' (' || c || ')', ', ') WITHIN GROUP (ORDER BY c DESC, skill)"
    )


def breakdown(mentions: DataFrame) -> DataFrame:
    """Summarize each category: distinct postings, mentions, and a string of skills with counts.

    The string grows with the vocabulary. If it gets too large for a single value, use
    ``skill_counts``, which returns the same counts as rows.
    """
    # Count by skill and by job in one pass. Each grouping set leaves the other's column null.
    counts = mentions.groupingSets(
        [["cat", "skill"], ["cat", "job_id"]], "cat", "skill", "job_id"
    ).agg(F.count("*").alias("c"))
    category_stats = counts.groupBy("cat").agg(
        F.count("job_id").alias("postings"),
        F.sum(F.when(F.col("skill").isNotNull(), F.col("c"))).alias("occurrences"),
        _format_skill_list().alias("included_skills"),
    )
    return with_position(
        category_stats, F.desc("postings"), F.desc("occurrences"), "cat"
    )


def breakdown_and_overview(
    jobs: DataFrame, job_skills: DataFrame, taxonomy: Taxonomy
) -> tuple[DataFrame, DataFrame]:
    """Build the breakdown and the overview from a single scan of ``job_skills``."""
    skills = materialize(skills_for_jobs(jobs, job_skills), "matching-skills")
    counts = count_per_category(category_bitmasks(skills, taxonomy), taxonomy)
    return breakdown(detail_mentions(skills, taxonomy)), with_position(
        counts, F.desc("c"), "cat"
    )


def align_to_overview(breakdown_df: DataFrame, overview_df: DataFrame) -> DataFrame:
    """Align the breakdown to exactly the overview's categories and positions.

    Categories found only in the overview get null metrics. An empty breakdown stays empty.
    """
    joined = overview_df.select("position", "cat").join(
        breakdown_df.drop("position"), "cat", "full"
    )
    return (
        joined.withColumn("detailed", F.count("postings").over(Window.partitionBy()))
        .filter(F.col("position").isNotNull() & (F.col("detailed") > 0))
        .select(*breakdown_df.columns)
    )


def with_descriptions(
    breakdown_df: DataFrame, skill_categories: DataFrame
) -> DataFrame:
    """Add category descriptions to the breakdown and format it for display."""
    return (
        breakdown_df.withColumnRenamed("cat", "category")
        .join(skill_categories, "category", "left")
        .select(
            "position",
            "category",
            "postings",
            "occurrences",
            F.col("description").alias("category_includes"),
            "included_skills",
        )
    )


def category_report(
    breakdown_df: DataFrame, overview_df: DataFrame, skill_categories: DataFrame
) -> DataFrame:
    """Build the dashboard's category table: the breakdown with descriptions, in overview order."""
    aligned = align_to_overview(breakdown_df, overview_df)
    return with_descriptions(aligned, skill_categories).orderBy("position")


def classify_skills(job_skills: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return each distinct skill with its mention count, cleaned text and both categories.

    ``detail_cat`` is null for skills excluded from the detail view.
    """
    skill, cleaned = F.col("skill"), F.col("cleaned")
    return (
        job_skills.filter(skill.isNotNull())
        .groupBy("skill")
        .agg(F.count("*").alias("mentions"))
        .withColumn("cleaned", clean_skill(skill))
        .withColumns(
            {
                "overview_cat": taxonomy.overview_category(skill),
                "detail_cat": F.when(
                    taxonomy.in_detail(cleaned), taxonomy.detail_category(cleaned)
                ),
            }
        )
    )


def rule_impact(
    job_skills: DataFrame, old: Taxonomy, new: Taxonomy, skill_categories: DataFrame
) -> DataFrame:
    """Count skills, postings and skill rows for each ``old_cat`` to ``new_cat`` transition.

    ``description`` refers to the new category.
    """
    skill = F.col("skill")
    transition = F.struct(
        old.overview_category(skill).alias("old_cat"),
        new.overview_category(skill).alias("new_cat"),
    )
    return (
        job_skills.select("job_id", "skill", evaluated_once(transition).alias("move"))
        .select("move.*", "job_id", digest(skill).alias("digest"))
        .groupBy("old_cat", "new_cat")
        .agg(
            F.count_distinct("digest").alias("skills"),
            F.count_distinct("job_id").alias("postings"),
            F.count("*").alias("occurrences"),
        )
        .join(skill_categories, F.col("new_cat") == F.col("category"), "left")
        .select(
            "old_cat", "new_cat", "description", "skills", "postings", "occurrences"
        )
    )


def weekly_share(
    jobs: DataFrame, job_skills: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Compute each category's share of jobs per week, along with its previous week's share.

    Weeks start on Monday. Jobs without skill rows are included in the weekly total.
    """
    bitmask_counts = (
        jobs.filter(F.col("date_posted").isNotNull())
        .join(category_bitmasks(job_skills, taxonomy), "job_id", "left")
        .groupBy(F.trunc("date_posted", "week").alias("week"), "category_bits")
        .count()
    )
    shares = (
        bitmask_counts.withColumn(
            "week_jobs", F.sum("count").over(Window.partitionBy("week"))
        )
        .withColumn("cat", F.explode(taxonomy.categories_in(F.col("category_bits"))))
        .groupBy("week", "cat")
        .agg(
            F.sum("count").alias("postings"),
            (F.sum("count") / F.max("week_jobs")).alias("share"),
        )
    )
    previous_week = (
        Window.partitionBy("cat").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    return shares.withColumn("previous_share", F.max("share").over(previous_week))


def _explode_words(text: str) -> Column:
    words = F.regexp_extract_all(text, F.lit(f"[{SKILL_ALPHABET}]{{2,}}"), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def uncategorized_words(
    job_skills: DataFrame, taxonomy: Taxonomy, min_postings: int = 5
) -> DataFrame:
    """Find frequent words in skills that match no rule, as candidates for new rules.

    Skills are grouped by job, and deduplicated by text, before tokenization so that words are
    shuffled only as counts. Jobs that are hot keys are tokenized first, which distributes them
    across all tasks.
    """
    skill = F.col("skill")
    is_hot_job = is_hot_key(job_skills, "job_id")
    valid_skills = job_skills.filter(
        F.col("job_id").isNotNull() & (skill != NO_SKILLS_PLACEHOLDER)
    )
    unmatched = valid_skills.filter(taxonomy.overview_category(skill) == OTHER)
    # Both aggregations reuse this shuffle, so the rules are evaluated only once.
    regular_rows = unmatched.filter(~is_hot_job).repartition("job_id")
    hot_key_rows = unmatched.filter(is_hot_job)
    postings_per_word = (
        regular_rows.groupBy("job_id")
        .agg(F.concat_ws(" ", F.collect_list(skill)).alias("text"))
        .select("job_id", _explode_words("text"))
        .union(hot_key_rows.select("job_id", _explode_words("skill")).distinct())
        .groupBy("word")
        .agg(F.count("*").alias("postings"))
        .filter(F.col("postings") >= min_postings)
    )
    skills_per_word = (
        regular_rows.union(hot_key_rows)
        .withColumn("digest", digest(skill))
        .dropDuplicates(["digest"])
        .select(_explode_words("skill"))
        .groupBy("word")
        .agg(F.count("*").alias("skills"))
    )
    return postings_per_word.join(skills_per_word, "word")
