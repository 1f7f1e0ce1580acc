import random
from collections import Counter
from fractions import Fraction

import pytest

from postingmill.llm import mixing
from tests.llm.corpus import (
    assert_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)


def make_source_documents(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(sources)), "doc_id bigint, source string"
    )


def compute_max_lag(order: list, weights: dict) -> Fraction:
    total = sum(weights.values())
    counts = Counter()
    max_lag = Fraction(0)
    for num_slots, source in enumerate(order, 1):
        counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(counts[s] - Fraction(w * num_slots, total))
                for s, w in weights.items()
            ),
        )
    return max_lag


@pytest.mark.parametrize("seed", range(3))
def test_schedule_period_lag_is_below_one_block(spark, seed):
    rng = random.Random(seed)
    parts = [0, 300, *(rng.randint(1, 25) for _ in range(20))]
    order = [
        row.stream
        for row in mixing.schedule_period(spark, parts).sort("first_slot").collect()
    ]
    assert [order.count(stream) for stream in range(len(parts))] == parts
    assert compute_max_lag(order, dict(enumerate(parts))) < 1


@pytest.mark.parametrize("block_size", [1, 4])
def test_mixture_respects_weights_until_a_source_is_exhausted(spark, block_size):
    sizes = {"hot": 900, "a": 101, "b": 150, "other": 40, None: 40, "banned": 30}
    weights = {"hot": 5, "a": 2, "b": 2, None: 1, "banned": 0, "absent": 9}
    docs = with_conflicting_columns(make_source_documents(spark, sizes))
    result = mixing.schedule_sources(docs, weights, block_size)
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    rows = result.collect()
    assert len(rows) == sum(sizes.values())
    assert all((row.slot is None) == (row.source == "banned") for row in rows)
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.slot is not None
    )
    assert_columns_preserved(rows, "block", "slot", "position")

    mixed_rows = sorted(
        (row for row in rows if row.position is not None), key=lambda r: r.position
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    order = [None if row.source == "other" else row.source for row in mixed_rows]
    assert order.count("a") == 101 // block_size * block_size
    assert compute_max_lag(order, {"hot": 5, "a": 2, "b": 2, None: 1}) < block_size

    repartitioned_rows = mixing.mix_sources(
        docs.repartition(3), weights, block_size
    ).collect()
    assert [row.doc_id for row in repartitioned_rows] == [
        row.doc_id for row in mixed_rows
    ]
    assert_columns_preserved(repartitioned_rows)


def test_smoothing_downweights_only_dominant_sources(spark):
    docs = make_source_documents(
        spark, {"hot": 900, "a": 100, "b": 100, "x": 9, "y": 9, None: 7}
    )
    weights = dict(mixing.smoothed_source_weights(docs).collect())
    assert weights == {"hot": 575, "a": 100, "b": 100, "x": 9, "y": 9, None: 7}


def test_converts_weights_to_integer_ratios():
    assert mixing.whole_parts([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert mixing.whole_parts([1000, 2001, 1e-9], resolution=30) == [10, 20, 1]


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (None, None)] * 2, "doc_id bigint, source string"
    )
    positions_df = mixing.schedule_sources(
        docs, mixing.smoothed_source_weights(docs)
    ).select("position")
    assert sorted(row.position for row in positions_df.collect()) == [0, 1, 2, 3]
    assert mixing.mix_sources(docs, {}).collect() == []
    empty_df = make_source_documents(spark, {})
    assert (
        mixing.schedule_sources(
            empty_df, mixing.smoothed_source_weights(empty_df)
        ).collect()
        == []
    )


def test_recovers_row_positions_from_written_mixture(spark, tmp_path):
    docs = make_source_documents(spark, {"a": 50})
    sorted_df = docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    sorted_df.write.option("maxRecordsPerFile", 5).parquet(f"{tmp_path}/mixture")
    rows = mixing.with_stored_position(
        spark.read.parquet(f"{tmp_path}/mixture")
    ).collect()
    assert len(rows) == 50 and all(row.position == row.doc_id for row in rows)
    assert mixing.with_stored_position(sorted_df).first().position is None


def test_mixture_with_duplicate_ids_is_independent_of_input_order(spark):
    rows = [(None if i % 2 else 7, f"text {i}", "ab"[i % 3 == 0]) for i in range(90)]

    def get_mixed_texts(input_rows: list) -> list[str]:
        docs = spark.createDataFrame(
            input_rows, "doc_id bigint, text string, source string"
        )
        return [
            row.text for row in mixing.mix_sources(docs, {"a": 1, "b": 1}).collect()
        ]

    baseline = get_mixed_texts(rows)
    assert len(set(baseline)) == 61 and get_mixed_texts(rows[::-1]) == baseline


def test_share_column_contains_normalized_source_weight(spark):
    docs = make_source_documents(spark, {"a": 6, "b": 6, "unwanted": 1})
    scheduled_df = mixing.schedule_sources(docs, {"a": 3, "b": 1, "absent": 4})
    assert set(scheduled_df["source", "share"].collect()) == {
        ("a", 0.75),
        ("b", 0.25),
        ("unwanted", None),
    }


def earliest_deadline_first(parts: list[int], num_slots: int) -> list[tuple[int, int]]:
    period = sum(parts)
    counts = [0] * len(parts)
    order = []
    for slot in range(num_slots):
        released = [
            s for s, part in enumerate(parts) if counts[s] * period < (slot + 1) * part
        ]
        stream = min(released, key=lambda s: -(-(counts[s] + 1) * period // parts[s]))
        order.append((stream, counts[stream]))
        counts[stream] += 1
    return order


@pytest.mark.parametrize(
    "parts",
    [
        [5003, 1, 1, 2, 3, 5, 8, 13, 0],
        [2500, 2500, 1250, *range(1, 40)],
        [10**20 + 1, 3 * 10**19, 10**17, 7],
    ],
)
def test_segmented_schedule_matches_sequential_reference(spark, parts):
    schedule_df = mixing.schedule_period(spark, parts, 5000).sort("first_slot")
    assert schedule_df["stream", "turn"].collect() == earliest_deadline_first(
        parts, 5000
    )


def test_small_source_does_not_truncate_mixture(spark):
    sizes = {f"large {n}": 1000 + n for n in range(10)} | {"tiny": 4}
    order = [
        row.source
        for row in mixing.mix_sources(
            make_source_documents(spark, sizes), sizes
        ).collect()
    ]
    assert Counter(order) == sizes
    assert compute_max_lag(order, sizes) < 1


def test_high_precision_weights_are_not_rounded(spark):
    weights = {"a": 2 / 3, "b": 1 / 7, "c": 1e-9 / 3}
    docs = make_source_documents(spark, {"a": 7000, "b": 2000, "c": 5})
    order = [row.source for row in mixing.mix_sources(docs, weights).collect()]
    assert order.count("a") == 7000
    assert (
        compute_max_lag(
            order, {source: Fraction(str(w)) for source, w in weights.items()}
        )
        < 1
    )


def test_single_document_source_is_retained_under_skew(spark):
    sizes = {"a": 3000, "b": 3000, "single": 1}
    docs = make_source_documents(spark, sizes)
    mixed_df = mixing.mix_sources(docs, mixing.smoothed_source_weights(docs))
    assert mixed_df.filter("source = 'single'").count() == 1


def test_respects_weight_of_each_long_tail_source(spark):
    tail_sizes = {f"rare {n}": 1 + n % 2 for n in range(3000)}
    docs = make_source_documents(
        spark, {f"large {n}": 250 for n in range(20)} | tail_sizes
    )
    weights_df = mixing.smoothed_source_weights(docs)
    scheduled_df = mixing.schedule_sources(docs, weights_df).filter(
        "position IS NOT NULL"
    )
    rows = sorted(scheduled_df.collect(), key=lambda row: row.position)
    assert tail_sizes.items() <= Counter(row.source for row in rows).items()

    weight_by_source = dict(weights_df.collect())
    total = sum(weight_by_source.values())
    counts = Counter()
    assert [row.position for row in rows] == list(range(len(rows))) and len(
        rows
    ) >= total
    for row in rows:
        share = Fraction(weight_by_source[row.source], total)
        assert (
            share * row.position - 1 < counts[row.source] < share * (row.position + 1)
        )
        counts[row.source] += 1


@pytest.mark.parametrize(
    "rows", [[("a", -1.0)], [("a", 0.5)], [("a", None)], [("a", 1.0)] * 2]
)
def test_rejects_invalid_weights_table(spark, rows):
    weights_df = spark.createDataFrame(rows, "source string, weight double")
    with pytest.raises(ValueError, match="one weight"):
        mixing.mix_sources(make_source_documents(spark, {"a": 1}), weights_df)
