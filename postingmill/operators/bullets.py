"""Match known skills within the long bullet points that are excluded from the breakdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.evaluation import evaluated_once
from postingmill.functions.skills import NO_SKILLS_PLACEHOLDER, MAX_PHRASE_WORDS
from postingmill.functions.taxonomy import Taxonomy
from postingmill.operators.categories import cleaned_skills
from postingmill.scratch import materialize


def _split_words(cleaned_text: Column) -> Column:
    return F.transform(
        F.split(cleaned_text, " "), lambda word: F.rtrim(word, F.lit("."))
    )


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct n-grams of up to ``MAX_PHRASE_WORDS`` words."""

    def ngrams_at(_word: Column, index: Column) -> Column:
        sizes = F.sequence(
            F.lit(1), F.least(F.size(words) - index, F.lit(MAX_PHRASE_WORDS))
        )
        return F.transform(
            sizes, lambda size: F.array_join(F.slice(words, index + 1, size), " ")
        )

    return F.array_distinct(F.flatten(F.transform(words, ngrams_at)))


def skills_in_bullets(
    job_skills: DataFrame, taxonomy: Taxonomy = Taxonomy(), min_postings: int = 5
) -> DataFrame:
    """Count the postings in which each known skill is ``listed``, ``mentioned``, or either.

    A known skill is a short text listed by at least ``min_postings`` postings. Any other text
    mentions the skill if it contains it as a whole-word phrase, ignoring trailing periods. Texts
    are split into n-grams of up to four words, so matching is an equi-join that scales linearly
    with text length.
    """
    skill = F.col("skill")
    cleaned = cleaned_skills(job_skills.dropna()).filter(skill != "")
    skills = materialize(
        cleaned.withColumn("short", taxonomy.in_detail(skill)), "cleaned-skills"
    )
    listed = skills.filter(F.col("short") & (skill != NO_SKILLS_PLACEHOLDER))
    known_skills = materialize(
        listed.groupBy("skill")
        .agg(F.count_distinct("job_id").alias("postings"))
        .filter(F.col("postings") >= min_postings)
        .select("skill", F.array_join(_split_words(skill), " ").alias("phrase")),
        "known-skills",
    )
    mentioned = (
        skills.filter(~F.col("short"))
        .select("job_id", "short", evaluated_once(_split_words(skill)).alias("words"))
        .select(
            "job_id",
            "short",
            F.explode(_extract_ngrams(F.col("words"))).alias("phrase"),
        )
        .join(known_skills, "phrase")
    )
    return (
        listed.join(known_skills, "skill")
        .unionByName(mentioned)
        .groupBy("skill", "job_id")
        .agg(
            F.bool_or("short").alias("listed"),
            F.bool_or(~F.col("short")).alias("mentioned"),
        )
        .groupBy("skill")
        .agg(
            F.count_if("listed").alias("listed"),
            F.count_if("mentioned").alias("mentioned"),
            F.count("*").alias("postings"),
        )
    )
