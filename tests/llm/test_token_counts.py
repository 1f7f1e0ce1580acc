import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postingmill.llm.token_counts import COMMON_BYTES, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)


def count_reference_tokens(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name, common_bytes",
    [
        ("piece_bpe_32k.model", 0),
        ("piece_bpe_32k.model", 3000),
        ("piece_bpe_32k.model", COMMON_BYTES),
        ("word_bpe_49k.json", 3000),
        ("byte_bpe_50k.json", 3000),
    ],
)
def test_counts_match_reference_tokenizer(spark, name, common_bytes):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 50) for _ in range(40)),
        generate_text(rng, 40_000),
    ]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (20, "same id"),
        (None, "no id"),
        (None, None),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    result_rows = count_tokens(docs, name, common_bytes).collect()
    assert len(result_rows) == len(rows)
    expected = count_reference_tokens(
        get_tokenizer_path(name), [row.text or "" for row in result_rows]
    )
    assert [row.n_tokens for row in result_rows] == expected
    assert_columns_preserved(result_rows, "n_tokens")


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), "piece_bpe_32k.model").collect() == []
