"""Allow and block rules for URLs, applied by a sort-merge range join.

Host labels are reversed, so the rule ``example.com/en/`` has the key ``com.example?/en/`` and
matches the interval of keys with that prefix. A URL is looked up by its own host and each parent
domain. Rules and lookups are range-partitioned and sorted together, then each partition is scanned
once with a stack of active nested rules. Neither side is broadcast, so both may be of any size.

Keys use ``?`` and ``#`` as separators because neither can be part of a host or a path.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postingmill.llm.documents import join_results, with_struct_fields
from postingmill.llm.sampling import random_rows
from postingmill.llm.tasks import map_texts
from postingmill.scratch import materialize, materialize_with_metrics
from postingmill.session import get_task_count

RULES_SCHEMA = "action string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_RANGE = 50
_MATCH_SCHEMA = pa.schema(
    [
        ("target", pa.struct([("host", pa.string()), ("path", pa.string())])),
        ("precedence", pa.int64()),
        ("rule", pa.string()),
        ("verdict", pa.string()),
    ]
)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def location(url: Column) -> Column:
    """Parse a URL into a (host, path) struct; both are empty if it is null or has no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _reversed_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sort_key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("?"), path)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row of (key, depth, precedence, rule, verdict) per distinct host and path."""
    host = F.col("host")
    path = F.col("path")
    action = F.col("action")
    error = F.raise_error(F.concat(F.lit("a rule must allow or block, not "), action))
    rule = F.concat(host, path)
    return (
        rules.withColumns(
            {"host": _ascii_lower(host), "path": F.coalesce(path, F.lit(""))}
        )
        .where(action.isNotNull() & (host != "") & ~rule.rlike("[?#]"))
        .groupBy("host", "path")
        .agg(
            F.max(F.when(action.isin(ALLOW, BLOCK), action).otherwise(error)).alias(
                "verdict"
            )
        )
        .select(
            _sort_key(_reversed_host_labels(host), path).alias("key"),
            F.size(_reversed_host_labels(host)).alias("depth"),
            (F.shiftleft(F.length(rule).cast("bigint"), 32) + F.length(host)).alias(
                "precedence"
            ),
            rule.alias("rule"),
            "verdict",
        )
    )


def _build_lookup_keys(targets: DataFrame, depths: list[int]) -> DataFrame:
    """Build a lookup key for each host or parent domain whose depth occurs in the rules.

    Appending the full host makes each key unique, so a partition boundary can fall anywhere.
    """
    host, depth = F.col("target.host"), F.col("depth")
    key = _sort_key(
        F.slice(_reversed_host_labels(host), 1, depth), F.col("target.path")
    )
    return (
        targets.withColumn("depth", F.explode(F.lit(sorted(depths)).cast("array<int>")))
        .where(depth <= F.size(_reversed_host_labels(host)))
        .select(F.concat(key, F.lit("#"), host).alias("key"), "target")
    )


def _range_partition(entries: DataFrame) -> DataFrame:
    """Sort entries into balanced range partitions, replicating a rule to each range it overlaps."""
    num_ranges = get_task_count(entries.sparkSession)
    sample = random_rows(
        entries.select("key"), "key", entries.count(), num_ranges * _SAMPLES_PER_RANGE
    )
    keys = sorted(row.key for row in sample.collect())
    bounds = [keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys]

    def get_range_ids(key: str) -> range:
        first = bisect_right(bounds, key)
        if "#" in key:
            return range(first, first + 1)
        return range(
            first, bisect_right(bounds, key, key=lambda bound: bound[: len(key)]) + 1
        )

    def assign_ranges(keys: pa.Array) -> pa.Array:
        return pa.array(
            [list(get_range_ids(key)) for key in keys.to_pylist()], pa.list_(pa.int32())
        )

    return (
        entries.withColumn(
            "range",
            F.explode_outer(map_texts(assign_ranges, "array<int>", F.col("key"))),
        )
        .repartitionById(num_ranges, "range")
        .drop("range")
        .sortWithinPartitions("key")
    )


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each lookup in a sorted partition to the rule with the longest matching key prefix."""
    active_rules = []
    for batch in batches:
        matches = []
        for entry in batch.to_pylist():
            while active_rules and not entry["key"].startswith(active_rules[-1]["key"]):
                active_rules.pop()
            if entry["target"] is None:
                active_rules.append(entry)
            elif active_rules:
                matches.append(active_rules[-1] | {"target": entry["target"]})
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` if any, and ``verdict`` to rows with a ``url``.

    A rule (action, host, path) matches its host and all subdomains if its path is a prefix of the
    URL's path. The match with the longest combined host and path takes precedence; ties go to the
    longer host, then to ``block``. Unmatched URLs, including nulls, get the ``default`` verdict. A
    null rule path is treated as empty; rules without an action or host are ignored. Each input row
    produces one output row, and result columns overwrite input columns of the same name.
    """
    intervals, metrics = materialize_with_metrics(
        _build_rule_intervals(rules), "url-rules", depths=F.collect_set("depth")
    )
    targets = materialize(
        pages.select(location(F.col("url")).alias("target")).distinct(), "urls"
    )
    entries = intervals.drop("depth").unionByName(
        _build_lookup_keys(targets, metrics["depths"]), allowMissingColumns=True
    )
    decisions = materialize(
        _range_partition(entries)
        .mapInArrow(_sweep, from_arrow_schema(_MATCH_SCHEMA))
        .groupBy("target")
        .agg(F.max(F.struct("precedence", "rule", "verdict")).alias("best"))
        .select("target", "best.rule", "best.verdict"),
        "url-decisions",
    )
    parsed = with_struct_fields(pages, location(F.col("url")))
    classified = join_results(parsed, F.struct("host", "path"), decisions)
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
