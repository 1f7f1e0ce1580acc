"""Test that pre-tokenization does not change token IDs. All texts are synthetic."""

from pathlib import Path

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postingmill.llm.kernels.vocabularies import create_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, get_tokenizer_path

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
ENCODER = create_encoder(TOKENIZER_PATH, Path(TOKENIZER_PATH).read_bytes())
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    *"  \n\t\r\x85\xa0\u2003\u3000\x1c.,'7éàя汉🙂",
    "'s",
    "word",
    "<|endoftext|>",
]


def test_byte_level_encoder_splits_text_into_pre_tokens():
    pre_tokens = ENCODER.split(pa.array(["Un café  noir,\nмир 7"])).to_pylist()
    assert pre_tokens == [["Un", " café", "  noir,", "\nмир", " 7"]]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_byte_level_ids_match_reference_tokenizer(texts):
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == expected
