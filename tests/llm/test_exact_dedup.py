import random
from collections import defaultdict

import pyarrow.compute as pc
from pyspark.sql import functions as F

from postingmill.llm import exact_dedup
from postingmill.llm.documents import document_key
from postingmill.session import with_default_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def test_duplicate_groups_match_in_memory_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abAÉé\0", k=rng.randint(0, 3))) * 9 for _ in range(300)
    ]
    texts += (
        ["x" * size for size in range(20)] * 2 + ["the same text again"] * 200 + [None]
    )
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = sorted(
        (n, ids[-1], len(ids), n == ids[-1])
        for ids in ids_by_text.values()
        for n in ids
    )

    with with_default_settings(spark, SMALL_PARTITION_SETTINGS):
        groups_df = exact_dedup.duplicate_groups(
            documents(spark, texts), pc.ascii_lower, 8
        )
    assert sorted(groups_df.drop("text").collect()) == expected


def test_rank_keys_assigns_dense_ranks_despite_hash_collisions(spark):
    rng = random.Random(2)
    texts = [str(rng.randrange(300)) for _ in range(400)] + ["77"] * 300
    keys_df = documents(spark, texts).select(
        document_key().alias("doc"),
        F.lit(1).alias("slots"),
        F.lit(0).alias("slot"),
        F.col("text").cast("binary").alias("key"),
    )
    with with_default_settings(spark, SMALL_PARTITION_SETTINGS):
        ranked_df, _ = exact_dedup.rank_keys(
            keys_df, F.col("key").cast("string").cast("bigint") % 50
        )
    sorted_keys = sorted(set(texts), key=lambda text: (int(text) % 50, text))
    assert [row.name for row in ranked_df.sort("doc").collect()] == list(
        map(sorted_keys.index, texts)
    )


def test_distinguishes_long_texts_differing_only_in_last_byte(spark):
    prefix = "0123456789" * 200_000
    texts = [prefix + "a", prefix + "b", prefix, prefix + "a", *EDGE_CASE_TEXTS]
    deduped_df = exact_dedup.drop_duplicates(
        documents(spark, texts), block_bytes=1 << 17
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        1,
        2,
        3,
        *range(5, len(texts)),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (None, "abcd"),
        (1, "abcd"),
        (2, "abcd"),
        (2, "abcd"),
        (2, "cdab"),
        (3, "abab"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    groups = (
        exact_dedup.duplicate_groups(docs, block_bytes=2)
        .sort("doc_id", "text")
        .collect()
    )
    assert [(row.keep_id, row.group_size, row.kept) for row in groups] == [
        (2, 3, False),
        (2, 3, False),
        (2, 3, True),
        (2, 3, True),
        (2, 1, True),
        (3, 1, True),
    ]
    assert_columns_preserved(groups, "keep_id", "group_size", "kept")
    assert exact_dedup.drop_duplicates(docs).count() == 3


def test_empty_table(spark):
    assert exact_dedup.duplicate_groups(documents(spark, [])).collect() == []
