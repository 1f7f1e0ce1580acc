"""Per-group operations that preserve parallelism on skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.scratch import materialize


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name != key]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("chosen")
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(selected_row)
        .select(key, "chosen.*")
    )


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row for each non-null key. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(df, key, order, F.min_by)


def last_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the last row for each non-null key. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def with_position(small_df: DataFrame, *order: Column | str) -> DataFrame:
    """Prepend a 1-based ``position`` column. Use only on DataFrames known to be small."""
    return small_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_n(df: DataFrame, limit: int, *order: Column | str) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``, without a full sort of the input."""
    return with_position(df.orderBy(*order).limit(limit), *order)


def top_n_per_group(
    df: DataFrame, key: str, limit: int, *order: Column | str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``position``.

    Spark also applies the limit in each task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def is_hot_key(
    df: DataFrame, key: str, max_rows: int = 10_000, max_keys: int = 1000
) -> Column:
    """Flag non-null keys that may have over ``max_rows`` rows, too many for a single task.

    Eagerly runs a count over the key column. If more than ``max_keys`` keys exceed the threshold,
    they are not enumerated and every key is treated as hot.
    """
    key_counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    hot_keys = (
        key_counts.filter(F.col("count") > max_rows).orderBy(key).take(max_keys + 1)
    )
    return (
        F.col(key).isin([row[key] for row in hot_keys])
        if len(hot_keys) <= max_keys
        else F.lit(True)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def drop_existing_keys(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Drop batch rows whose key already exists in a much larger target table.

    The target's keys are first semi-joined with the batch. As long as the batch is small enough
    to broadcast, the target is scanned but not shuffled.
    """
    existing_keys = target.select(key).join(batch.select(key), key, "left_semi")
    return batch.join(existing_keys, key, "left_anti").select(*batch.columns)


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary columns.

    A window would process an entire group in one task, as would a join that reuses the aggregate's
    partitioning. Materializing the summary first lets Spark broadcast it when it is small;
    otherwise both sides are reshuffled, which lets adaptive query execution split skewed groups.
    """
    return null_safe_join(df, materialize(summary, "group-summary"), keys, how)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    value: Column,
) -> DataFrame:
    """Add ``previous``: the non-null ``value`` of the preceding row in the group, if any.

    ``stretch`` splits each group into segments that are contiguous in ``order``. The lag is first
    computed within each segment; only each segment's first and last rows go through a window over
    the whole group.
    """
    segment_window = Window.partitionBy(*keys, "stretch").orderBy(*order)
    lagged = df.withColumn("stretch", stretch).withColumns(
        {
            "previous": F.lag(value).over(segment_window),
            "followed": F.lead(F.lit(True)).over(segment_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("followed")
    group_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("stretch"))
    ).orderBy(*order)
    previous = F.coalesce("previous", F.lag(value).over(group_window))
    return lagged.withColumn("previous", previous).drop("stretch", "followed")
