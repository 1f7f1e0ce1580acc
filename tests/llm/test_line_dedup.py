import os
import random

import pytest

from postingmill.llm import line_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def within(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return any(
        within(*suffixes, max_edits - 1)
        for suffixes in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def plain(texts: list[str | None], max_edits: int) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        output_lines, num_kept, num_removed = [], 0, 0
        for line in (text or "").split("\n"):
            if line.strip(" \t\r\f\v"):
                is_duplicate = any(
                    within(line, seen_line, max_edits) for seen_line in seen
                )
                seen.add(line)
                num_kept = num_kept + (not is_duplicate)
                num_removed = num_removed + is_duplicate
                if is_duplicate:
                    continue
            output_lines.append(line)
        results.append((text and "\n".join(output_lines), num_kept, num_removed))
    return results


def run_line_dedup(spark, texts: list[str | None], max_edits: int = 1) -> list:
    result = line_dedup.deduplicate_lines(documents(spark, texts), max_edits)
    return result.sort("doc_id").drop("doc_id").collect()


def apply_random_edit(rng: random.Random, line: str) -> str:
    pos = rng.randrange(len(line) + 1)
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize("edits, words", [(0, 4), (1, 60), (2, 4)])
def test_near_duplicate_line_removal_matches_brute_force(spark, edits, words):
    rng = random.Random(edits)
    lines = [generate_text(rng, rng.randint(1, words)) for _ in range(80)] + [
        "a" * 24,
        "ab" * 8,
        "",
        " \r",
    ]
    for _ in range(600):
        edited = apply_random_edit(rng, rng.choice(lines))
        lines.append(
            rng.choice(
                [
                    edited,
                    apply_random_edit(rng, edited),
                    apply_random_edit(rng, apply_random_edit(rng, edited)),
                ]
            )
        )
    lines += ["a very common line"] * 300
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)
    ] + EDGE_CASE_TEXTS[:12]
    assert run_line_dedup(spark, texts, edits) == plain(texts, edits)


def test_detects_single_edit_at_every_position_across_line_lengths(spark):
    rng, texts = random.Random(4), []
    for length in [7, 8, 9, 15, 16, 17, 24, 47, 48, 49, 96, 201]:
        for pos in range(length):
            for inserted, num_deleted in [("", 1), ("#", 1), ("#", 0)]:
                line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=length))
                texts.append(
                    f"{line}\n{line[:pos]}{inserted}{line[pos + num_deleted :]}"
                )
    assert run_line_dedup(spark, texts) == [
        (text.split("\n")[0], 1, 1) for text in texts
    ]


def test_very_long_lines_and_texts(spark):
    rng = random.Random(5)
    line = generate_text(rng, 60_000)
    multiline_text = "\n".join(f"{n:05}{n:05}" for n in range(20_000))
    texts = [
        line,
        line[:200_000] + "#" + line[200_000:],
        f"#{line}#",
        multiline_text,
        multiline_text,
    ]
    assert run_line_dedup(spark, texts) == [
        (line, 1, 0),
        ("", 0, 1),
        (texts[2], 1, 0),
        (multiline_text, 20_000, 0),
        ("", 0, 20_000),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns_without_udfs(
    spark, monkeypatch
):
    plans, materialize = [], line_dedup.materialize

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    rows = [
        (None, "first"),
        (2, "second\nfirsts"),
        (2, "second\nfirsts"),
        (3, "first"),
        (4, None),
    ]
    result = line_dedup.drop_repeated_lines(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    )
    deduped_rows = result.sort("doc_id").collect()
    assert [row[:2] for row in deduped_rows] == [
        (None, "first"),
        (2, "second"),
        (2, "second"),
        (4, None),
    ]
    assert_columns_preserved(deduped_rows)
    for plan in [*plans, get_physical_plan(result)]:
        assert not any(
            node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian")
        )


def test_highly_compressible_near_duplicates_are_not_broadcast(spark, monkeypatch):
    plans, materialize = [], line_dedup.materialize

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    line = generate_text(random.Random(6), 200)
    result = line_dedup.deduplicate_lines(
        documents(spark, [f"{line}{n}" for n in range(10)])
    )
    assert sorted(row.lines_kept for row in result.collect()) == [0] * 9 + [1]
    assert "Broadcast" not in "".join([*plans, get_physical_plan(result)])


def test_empty_table(spark):
    assert run_line_dedup(spark, []) == []
