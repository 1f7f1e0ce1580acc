import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from postingmill.llm import pieces
from postingmill.llm.kernels import vocabularies
from postingmill.llm.kernels.backtracking import Segmenter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
ENCODER = vocabularies.PieceEncoder(Path(MODEL_PATH).read_bytes())


def apply_bpe_merges(text: str, scores: dict[str, int]) -> list[str]:
    tokens = list(text)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(tokens))
        if a + b in scores
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("aaabbc", max_size=40),
)
def test_backtracking_matches_bpe_merges_for_any_vocabulary(scores, text):
    assert Segmenter(scores).segment(text) == apply_bpe_merges(text, scores)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\rthe=-"), min_size=1))
def test_encoding_matches_sentencepiece(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_encodes_concatenated_vocabulary_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(ENCODER, "remembered_pretokens", 500)
    ids = random.Random(1).sample(
        range(len(REFERENCE_TOKENIZER)), len(REFERENCE_TOKENIZER)
    )
    for start in range(0, len(ids), 4000):
        text = "".join(
            REFERENCE_TOKENIZER.id_to_piece(ids[start : start + 4000])
        ).replace("▁", " ")
        assert ENCODER.encode(pa.array([text])).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text)
        ]


def test_round_trip_handles_edge_cases_duplicates_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 100_000), "x" * 50_000]
    docs = with_conflicting_columns(documents(spark, texts))
    result = pieces.round_trip(docs.union(docs), MODEL_PATH)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        ids = REFERENCE_TOKENIZER.encode(row.text or "", add_eos=True)
        assert (row.token_ids, row.decoded) == (ids, REFERENCE_TOKENIZER.decode(ids))
    assert_columns_preserved(rows, "token_ids", "decoded")


def test_encode_and_decode_as_separate_steps(spark):
    encoded_df = pieces.encode(
        documents(spark, ["Hello  wörld", None]), MODEL_PATH, add_end=False
    )
    null_tokens_df = spark.createDataFrame(
        [(None,), ([None, 2],)], "token_ids array<int>"
    )
    rows = pieces.decode(
        encoded_df.select("token_ids").union(null_tokens_df), MODEL_PATH
    ).collect()
    assert [row.decoded for row in rows] == ["Hello  wörld", "", "", ""]
    assert rows[1].token_ids == []
    assert pieces.round_trip(documents(spark, []), MODEL_PATH).collect() == []


def test_rejects_non_bpe_model():
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="BPE"):
        vocabularies.PieceEncoder(model.SerializeToString())
