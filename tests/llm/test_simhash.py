import random
import re
from itertools import combinations

import pytest
import xxhash

from postingmill.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

UINT64_MASK = (1 << 64) - 1


def compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints: list[int], radius: int) -> list[int]:
    roots = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            roots[a] != roots[b]
            and ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
            <= radius
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def flip_random_bits(rng: random.Random, bits: int, count: int) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.choice([2, 4, 5, 60, 900])) for _ in range(60)]
    texts += [f"{text} {generate_text(rng, 1)}".upper() for text in texts[:30]] + texts[
        :5
    ]
    texts += (
        [f"{text} end" for text in texts[:30]]
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 70_000)]
    )
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    expected = compute_reference_components(fingerprints, 4)
    assert any(fingerprints[i] != fingerprints[root] for i, root in enumerate(expected))

    rows = (
        simhash.near_duplicate_groups(documents(spark, texts)).sort("doc_id").collect()
    )
    assert [row.fingerprint & UINT64_MASK for row in rows] == fingerprints
    assert [row.component_id for row in rows] == expected


@pytest.mark.parametrize("tile_size, bucket_load", [(8, 10**6), (3, 200), (4096, 1)])
def test_tiling_and_bucketing_preserve_connected_components(
    spark, tile_size, bucket_load
):
    rng = random.Random(2)
    fingerprints = [0, 0b1111, 0b111111111, UINT64_MASK, UINT64_MASK >> 4]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        fingerprints += [
            flip_random_bits(rng, fingerprints[-1], count) for count in (4, 5)
        ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 4))
    fingerprints += [flip_random_bits(rng, fingerprints[20], 2) for _ in range(150)]
    members_df = spark.createDataFrame(
        list(enumerate(map(to_signed_int64, fingerprints))),
        "member int, fingerprint bigint",
    )
    roots = dict(
        simhash.group_fingerprints(members_df, 4, tile_size, bucket_load).collect()
    )
    assert [
        roots[to_signed_int64(bits)] for bits in fingerprints
    ] == compute_reference_components(fingerprints, 4)


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    fingerprints_df = spark.createDataFrame(
        [((1 << popcount) - 1,) for popcount in (0, 4, 9)], "fingerprint bigint"
    )
    pairs = simhash.tile_pairs(fingerprints_df, [0], radius=4, tile_size=8).collect()
    popcount_pairs = sorted(
        (left[0].bit_count(), right[0].bit_count()) for left, right in pairs
    )
    assert popcount_pairs == [(0, 0), (0, 4), (4, 4), (9, 9)]


@pytest.mark.parametrize("count", [10**6, 10**9, 10**11, 10**13])
def test_bucket_masks_limit_load_and_cover_pairs_within_radius(count):
    masks = simhash.bucket_masks(count, 4, simhash.BUCKET_LOAD)
    assert sum(count / 2 ** mask.bit_count() for mask in masks) <= simhash.BUCKET_LOAD
    rng = random.Random(3)
    for diff_bits in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(not mask & diff_bits for mask in masks)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (5, "one two"),
        (5, "one two"),
        (6, "ONE two"),
        (6, "three"),
        (None, "four"),
        (8, None),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    groups = simhash.near_duplicate_groups(docs).sort("doc_id", "text").collect()
    assert [row.component_id for row in groups] == [None, 5, 5, 5, 6, 8]
    assert_columns_preserved(groups, "fingerprint", "component_id")
    deduped_rows = simhash.drop_near_duplicates(docs).sort("doc_id").collect()
    assert [row[:2] for row in deduped_rows] == [
        (None, "four"),
        (5, "one two"),
        (6, "three"),
        (8, None),
    ]
    assert_columns_preserved(deduped_rows)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
