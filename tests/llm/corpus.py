"""Small synthetic corpora for tests."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an er in ö é".split()

# Irregular whitespace, non-Latin scripts, control characters and special token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and a tail  ",
    " " * 37 + "indented" + " " * 70,
    "tabs\tand\r\nline ends;\r\n}\r\n",
    "It's, isn't. WE'LL (see), e.g., 1,234.50...",
    "<s> </s> <unk> <0x41> <|endoftext|>, x<|startoftext|>y <|ENDOFTEXT|>",
    "▁literal ▁▁marks▁",
    "ΟΔΟΣ. İstanbul Straße café, K no break",
    "汉字没有空格" * 40,
    "🙂👩‍👩‍👧 \U000e0041 \x00\x01\x1c\x0b\x85 �",
    "ab" * 300 + "a" * 301,
]

# All column names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc member fingerprint component_id leader key slot name identity keep_id group_size kept "
    "score predicted label size token_ids decoded host path rule verdict target part offset "
    "version line lines place numbers lines_kept row rare n_tokens stream block position count "
    "rank leaves leaf query_id odd.name"
).split()


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def generate_text(rng: random.Random, words: int) -> str:
    return " ".join(word(rng) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_columns_preserved(rows: list, *output_cols: str) -> None:
    """Assert that columns from ``with_conflicting_columns`` are unchanged, except ``output_cols``."""
    assert rows
    for row in rows:
        assert len(set(row.__fields__)) == len(row)
        assert {
            name for name in CONFLICTING_COLUMN_NAMES if row[name] != "mine"
        } <= set(output_cols)
        assert not [name for name in row.__fields__ if name.startswith("_")]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
