import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postingmill.llm.kernels.vocabularies import WordEncoder, create_encoder
from postingmill.llm.kernels.wavelet import WaveletMatrix
from postingmill.llm.token_shards import Shard, write_token_shards
from postingmill.session import with_default_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = create_encoder(TOKENIZER_PATH, Path(TOKENIZER_PATH).read_bytes())


def get_reference_token_ids(
    text: str | None, library: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return [*library.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize(
    "size, limit", [(1, 1), (511, 2), (512, 7), (513, 256), (5000, 200_000)]
)
def test_wavelet_matrix_queries_match_numpy_array(size, limit):
    rng = np.random.default_rng(size)
    ids = rng.choice(rng.integers(limit, size=40), size)
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token_id in {-1, 0, 1, limit, 1 << 40, *ids.tolist()}:
        positions = np.flatnonzero(ids == token_id).tolist()
        assert matrix.occurrences(token_id).tolist() == positions
        assert matrix.count(token_id) == len(positions)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aSt'., \n\t)1é́"), min_size=1))
def test_word_encoder_matches_reference_tokenizer(texts):
    assert isinstance(ENCODER, WordEncoder)
    assert ENCODER.encode(pa.array(texts), 1).to_pylist() == list(
        map(get_reference_token_ids, texts)
    )


def test_word_encoder_matches_reference_tokenizer_on_european_scripts():
    rng = random.Random(2)
    characters = list(map(chr, range(0x600)))
    texts = [
        " ".join(f"{rng.choice(characters)}{suffix}" for suffix in characters)
        for _ in range(20)
    ]
    assert ENCODER.encode(pa.array(texts), 1).to_pylist() == list(
        map(get_reference_token_ids, texts)
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, 40) for _ in range(80)),
        generate_text(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts)).repartition(5)
    output_dir = str(tmp_path_factory.mktemp("tokens") / "shards")
    with with_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = write_token_shards(
            docs, output_dir, TOKENIZER_PATH, end_id=1, shard_tokens=300
        )
    return shards, list(map(get_reference_token_ids, texts))


def test_round_trip_preserves_document_tokens_and_order(written):
    shards, expected = written
    rows = shards.documents().sort("doc_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    sizes = list(map(len, expected))
    assert [row[1:3] for row in rows] == [
        (sum(sizes[:i]), size) for i, size in enumerate(sizes)
    ]


def test_range_occurrence_and_count_queries(written):
    shards, expected = written
    doc_tokens = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(expected)
        for offset, token in enumerate(ids)
    ]
    tokens = [(position, *doc_token) for position, doc_token in enumerate(doc_tokens)]
    target_id = expected[0][0]
    expected_occurrences = [token[:3] for token in tokens if token[3] == target_id]
    assert sorted(shards.tokens_between(250, 1900).collect()) == tokens[250:1900]
    assert sorted(shards.occurrences(target_id).collect()) == expected_occurrences
    counts = shards.counts([1, target_id, 10**6]).collect()
    assert dict(counts) == {
        1: len(expected),
        target_id: len(expected_occurrences),
        10**6: 0,
    }


def test_each_file_contains_one_shard_readable_without_spark(written):
    shards, expected = written
    files = list(Path(shards.folder).glob("*.parquet"))
    assert len(files) > 16
    for file in files:
        (row,) = pq.read_table(file).to_struct_array()
        shard = Shard.from_row(row)
        expected_ids = [
            token for doc_id in shard.doc_ids.to_pylist() for token in expected[doc_id]
        ]
        assert shard.ids.to_array().tolist() == expected_ids


def test_handles_duplicate_rows_and_null_ids_with_byte_level_tokenizer(spark, tmp_path):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(None, "No  id"), (-4, None), (7, "Twice"), (7, "Twice")]
    docs = spark.createDataFrame(rows[::-1], DOCUMENT_SCHEMA)
    shards = write_token_shards(docs, f"{tmp_path}/s", path, 1)
    result_rows = shards.documents().sort("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result_rows
    ] == [
        (doc_id, get_reference_token_ids(text, Tokenizer.from_file(path)))
        for doc_id, text in rows
    ]


def test_empty_table(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), f"{tmp_path}/s", TOKENIZER_PATH, 1
    )
    assert shards.documents().collect() == []
