"""Profiling, flattening and schema drift detection for landed records of any schema."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.functions.json_values import (
    JSON_OBJECT_TYPE,
    is_filled,
    json_type,
    leaves,
)
from postingmill.operators.pages import (
    explode_records,
    filter_page_objects,
    extract_postings,
)
from postingmill.scratch import materialize

COLUMNS_PER_GROUP = 500

_LINEAGE_COLUMNS = ("object_key", "pos")

# A field gets the first type that can hold all its values. Keys use schema_of_variant type names.
_COLUMN_TYPES = {
    frozenset({"STRING"}): "string",
    frozenset({"BOOLEAN"}): "boolean",
    frozenset({"BIGINT"}): "bigint",
    frozenset({"BIGINT", "DECIMAL", "DOUBLE"}): "double",
}


def _parse_records(objects: DataFrame) -> DataFrame:
    """Parse every ``record`` of every readable page into a map."""
    return extract_postings(
        explode_records(filter_page_objects(objects), JSON_OBJECT_TYPE)
    )


def profile_fields(objects: DataFrame) -> DataFrame:
    """Return the record count, populated count and ingest date range of each dotted field path."""
    return (
        _parse_records(objects)
        .select("ingest_date", F.inline(leaves(F.col("record"))))
        .groupBy(F.col("key").alias("field"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_filled(F.col("value"))).alias("filled"),
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
        )
    )


def _infer_column_type(variant_types: Sequence[str]) -> str:
    compatible = (
        name for types, name in _COLUMN_TYPES.items() if types.issuperset(variant_types)
    )
    return next(compatible, "variant")


def _discover_columns(flattened: DataFrame) -> Iterator[tuple[str, str]]:
    """Yield the path and column type of every observed field, fetching one partition at a time."""
    variant_type = F.substring_index(
        F.substring(F.schema_of_variant("value"), 1, 7), "<", 1
    )
    field_types = (
        flattened.select(F.explode("fields"))
        .select("key", variant_type.alias("type"))
        .distinct()
        .groupBy("key")
        .agg(F.collect_list("type"))
        .orderBy(F.lower("key"), "key")
    )
    return (
        (path, _infer_column_type(types))
        for path, types in field_types.toLocalIterator()
    )


def _disambiguate_column_names(paths: Iterable[str]) -> Iterator[str]:
    """Yield a column name per path, appending ``#2``, ``#3``... on case-insensitive collisions."""
    used_names = set(_LINEAGE_COLUMNS)
    for path in paths:
        candidates = (
            path if suffix == 1 and path else f"{path}#{suffix}" for suffix in count(1)
        )
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        yield name


def flatten(objects: DataFrame) -> DataFrame:
    """Flatten each record into ``fields``, a map from each dotted path to its value or null."""
    fields = F.transform_values(
        F.map_from_entries(leaves(F.col("record"))),
        lambda _, value: F.when(is_filled(value), value),
    )
    return materialize(
        _parse_records(objects).select(*_LINEAGE_COLUMNS, fields.alias("fields")),
        "flat-records",
    )


def build_wide_tables(
    flattened: DataFrame, columns_per_group: int = COLUMNS_PER_GROUP
) -> Iterator[DataFrame]:
    """Yield wide tables with one column per path, split into groups of columns.

    Each table contains every record, keyed by (object_key, pos); most feeds need only one table.
    Fields with a consistent type are cast to it; arrays and mixed-type fields remain variants.
    Each column's metadata holds its exact ``path``.
    """
    for column_types in map(
        dict, batched(_discover_columns(flattened), columns_per_group)
    ):
        columns = (
            F.col("fields")[path]
            .cast(column_types[path])
            .alias(name, metadata={"path": path})
            for path, name in zip(
                column_types, _disambiguate_column_names(column_types)
            )
        )
        yield flattened.select(*_LINEAGE_COLUMNS, *columns)


def filled_fields(fields: Column) -> Column:
    """Return a flattened record's non-null paths as a sorted, comma-separated string."""
    populated = F.map_filter(fields, lambda _, value: value.isNotNull())
    return F.array_join(F.sort_array(F.map_keys(populated)), ",")


def detect_schema_drift(objects: DataFrame) -> DataFrame:
    """Detect top-level fields and types added or removed since the previous ingest date."""
    # An empty record explodes to a null field, so its ingest date is still included.
    daily_counts = materialize(
        _parse_records(objects)
        .select("ingest_date", F.explode_outer("record").alias("field", "value"))
        .groupBy("ingest_date", "field", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("records")),
        "fields-per-day",
    )
    date_window = Window.orderBy("ingest_date")
    ingest_dates = (
        daily_counts.select("ingest_date")
        .distinct()
        .withColumn("date_before", F.lag("ingest_date").over(date_window))
        .withColumn("date_after", F.lead("ingest_date").over(date_window))
    )
    field_window = date_window.partitionBy("field", "json_type")

    def detect_change(
        label: str, adjacent_col: str, nearest_seen: Column, date_col: str
    ) -> Column:
        is_absent = F.col(adjacent_col).isNotNull() & ~F.col(adjacent_col).eqNullSafe(
            nearest_seen
        )
        return F.when(
            is_absent,
            F.struct(F.col(date_col).alias("day"), F.lit(label).alias("change")),
        )

    changes = F.array(
        detect_change(
            "appeared",
            "date_before",
            F.lag("ingest_date").over(field_window),
            "ingest_date",
        ),
        detect_change(
            "vanished",
            "date_after",
            F.lead("ingest_date").over(field_window),
            "date_after",
        ),
    )
    return (
        daily_counts.filter(F.col("json_type").isNotNull())
        .join(ingest_dates, "ingest_date")
        .withColumn("changes", changes)
        .select("field", "json_type", "records", F.inline(F.array_compact("changes")))
        .select(
            F.col("day").alias("ingest_date"), "field", "json_type", "change", "records"
        )
    )
