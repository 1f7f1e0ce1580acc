"""Schema conventions for document tables and helpers for adding result columns.

A document table has an integer ``doc_id`` and a ``text`` column; other columns are passed through.
Null text is treated as empty. IDs should be unique, but this is not required: rows with the same
ID and text are one document and get the same result, while rows that share only an ID are distinct
documents. A null ID is valid and sorts first. A result column overwrites an input column with the
same name.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a compact (``doc_id``, text hash) key that sorts by ``doc_id``."""
    # Match the stored key type exactly so downstream steps can reuse a join's partitioning.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(DOCUMENT_KEY_TYPE)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_expr)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(df: DataFrame, join_key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` where its first column equals ``join_key``, adding the others.

    Only columns used downstream are shuffled, even if the join key is derived from other columns.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    result_col = temp_column_name()
    key_col, *value_cols = results_df.columns
    right_df = results_df.select(
        F.col(key_col).alias(right_key), F.struct(*value_cols).alias(result_col)
    )
    joined_df = df.withColumn(left_key, join_key).join(
        right_df, F.col(left_key) == F.col(right_key), "left"
    )
    return with_struct_fields(joined_df, F.col(result_col)).drop(
        left_key, right_key, result_col
    )


def filter_by_document_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep one row per document whose ``document_key`` is in the single-column ``keys_df``."""
    key_col = temp_column_name()
    matched_df = docs.withColumn(key_col, document_key()).join(
        keys_df.toDF(key_col), key_col, "left_semi"
    )
    return matched_df.dropDuplicates([key_col]).drop(key_col)
