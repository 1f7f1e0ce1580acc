"""Entity resolution for duplicate vacancies and company name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import to_lower_alphanumeric, digest, fold
from postingmill.operators.components import cluster_by_shared_keys
from postingmill.operators.grouping import join_group_summary
from postingmill.scratch import materialize
from postingmill.session import repartition_by_key_hash


def cluster_vacancies(deliveries: DataFrame) -> DataFrame:
    """Cluster job ids transitively by application link or by title, employer and location.

    The cluster id is the smallest job id in the cluster.
    """
    apply_link = F.col("job_apply_link")
    normalized_fields = F.array(
        *(fold(F.col(name)) for name in ("job_title", "employer_name", "job_location"))
    )
    match_keys = F.array(
        F.when(apply_link != "", F.concat(F.lit("link "), apply_link)),
        F.when(F.forall("texts", lambda text: text != ""), F.to_json("texts")),
    )
    valid_deliveries = deliveries.filter(F.col("job_id").isNotNull()).withColumnRenamed(
        "job_id", "node"
    )
    node_keys = materialize(
        valid_deliveries.withColumn("texts", normalized_fields)
        .select("node", F.explode(match_keys).alias("key"))
        .withColumn("key", digest("key"))
        .distinct(),
        "vacancy-keys",
    )
    members = cluster_by_shared_keys(node_keys.select("node").distinct(), node_keys)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_group_summary(members, clusters, ["component"]).select(
        F.col("node").alias("job_id"), "cluster_id", "cluster_size"
    )


def _build_single_edit_keys(names: DataFrame) -> DataFrame:
    """Build match keys that two distinct names share if and only if their edit distance is 1.

    A key is the name with a wildcard substituted or inserted at one position: "acme", "acne" and
    "ace" all produce "ac?e". Nearly all keys belong to a single name and are filtered out by
    counting short hashes.
    """
    name = F.col("node")
    replace_length = F.col("covered")
    patterns = (
        repartition_by_key_hash(names, "node")
        .withColumn("covered", F.explode(F.lit([0, 1])))
        .withColumn(
            "place",
            F.explode(F.sequence(F.lit(1), F.length(name) + 1 - replace_length)),
        )
        .withColumn(
            "pattern", F.overlay(name, F.lit("?"), F.col("place"), replace_length)
        )
        .withColumn("hash", F.xxhash64("pattern"))
    )
    shared_hashes = patterns.groupBy("hash").count().filter(F.col("count") > 1)
    keys = join_group_summary(patterns, shared_hashes, ["hash"]).select(
        "node", digest("pattern").alias("key")
    )
    return materialize(keys, "one-edit-keys")


def cluster_company_names(jobs: DataFrame, min_length_for_typos: int = 8) -> DataFrame:
    """Map each company name to a canonical name, the most frequent spelling in its cluster.

    Names are normalized to lowercase ASCII letters and digits. Two names match if their normalized
    forms are equal, or are one edit apart and both at least ``min_length_for_typos`` long.
    """
    normalized = to_lower_alphanumeric(F.col("company"))
    # A name without letters or digits matches no other; the space prefix prevents collisions.
    node = F.when(normalized != "", normalized).otherwise(
        F.concat(F.lit(" "), "company")
    )
    counts = jobs.filter(F.col("company").isNotNull()).groupBy("company").count()
    names = materialize(counts.withColumn("node", node), "company-names")
    fuzzy_candidates = (
        names.filter(F.length(normalized) >= min_length_for_typos)
        .select("node")
        .distinct()
    )
    members = cluster_by_shared_keys(names, _build_single_edit_keys(fuzzy_candidates))
    clusters = members.groupBy("component").agg(
        F.min(F.struct(-F.col("count"), "company"))["company"].alias("canonical"),
        F.count("*").alias("names"),
        F.sum("count").alias("cluster_jobs"),
    )
    return join_group_summary(members, clusters, ["component"]).select(
        "company", "canonical", "names", "cluster_jobs"
    )
