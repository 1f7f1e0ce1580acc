"""Encoders that load tokenizer files and encode each distinct pre-token only once.

A *pre-token* is a span of text, usually a word, whose boundaries no token crosses. A text's token
IDs are therefore the concatenation of the IDs of its pre-tokens.
"""

import json
import re
import string
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer
from tokenizers.models import Model

from postingmill.llm.kernels.arrays import as_bytes, as_lists, cut
from postingmill.llm.kernels.backtracking import Segmenter

_ID_BYTES = 4

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

# Normalizer and pre-tokenizer config of tokenizers that lowercase words and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek and Cyrillic, where normalization never composes a letter with the preceding one.
_NON_COMBINING_CODE_POINTS = range(0x530)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class Encoder(ABC):
    """Base class for lazily initialized tokenizers that cache encoded pre-tokens."""

    remembered_pretokens = 500_000

    def __init__(self, content: bytes):
        self._content = content
        self._known: dict[str, bytes] = {}

    @abstractmethod
    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens."""

    @abstractmethod
    def _encode_pretoken(self, pretoken: str) -> bytes:
        """Encode one pre-token as packed token IDs."""

    def count(self, pretoken: str) -> int:
        """Count the tokens in one pre-token."""
        return len(self._encode_pretoken(pretoken)) // _ID_BYTES

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Encode each text as token IDs, appending ``end_id`` if provided."""
        pretokens = self.split(texts)
        dict_encoded = pretokens.values.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._look_up(distinct), pa.binary())
        data, offsets = as_bytes(packed_ids.take(dict_encoded.indices))
        ids = data.view(np.int32)
        offsets = offsets[pretokens.offsets.to_numpy()] // _ID_BYTES
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return as_lists(ids, offsets)

    def _look_up(self, pretokens: list[str]) -> list[bytes]:
        cache, encode = self._known, self._encode_pretoken
        if len(cache) > self.remembered_pretokens:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(len(cache) - self.remembered_pretokens * 3 // 4):
                cache.popitem()
        packed_ids = list(map(cache.get, pretokens))
        for idx in [idx for idx, ids in enumerate(packed_ids) if ids is None]:
            packed_ids[idx] = encode(pretoken := pretokens[idx])
            if len(pretoken) <= 32:
                cache[pretoken] = packed_ids[idx]
        return packed_ids


class PieceEncoder(Encoder):
    """Backtracking encoder for SentencePiece BPE models with byte fallback."""

    # Use a smaller cache, since the segmenter has its own lookup tables and cache.
    remembered_pretokens = 300_000

    def __init__(self, content: bytes):
        super().__init__(content)
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        trainer_spec = model.trainer_spec
        if (
            trainer_spec.model_type != trainer_spec.BPE
            or not trainer_spec.byte_fallback
        ):
            raise ValueError(
                "expected a SentencePiece model of type BPE with byte fallback"
            )
        if any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        ):
            raise ValueError("user-defined and unused pieces are not supported")
        if any(
            _SPACE_MARK in piece.piece.lstrip(_SPACE_MARK) for piece in model.pieces
        ):
            raise ValueError("pieces that span several words are not supported")
        self.end_id = trainer_spec.eos_id

    def split(self, texts: pa.Array) -> pa.ListArray:
        normalized = [self._library.normalize(text) for text in texts.to_pylist()]
        return cut(pa.array(normalized, pa.string()), self._word_starts)

    def count(self, pretoken: str) -> int:
        pieces = self._segmenter.segment(pretoken)
        return sum(
            1 if piece in self._piece_ids else len(piece.encode()) for piece in pieces
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. A null list decodes to an empty string."""
        rows = (row.values.to_numpy().tolist() if row.is_valid else [] for row in ids)
        return pa.array(
            [self._library.decode(row) if row else "" for row in rows], pa.string()
        )

    def _encode_pretoken(self, pretoken: str) -> bytes:
        piece_ids = self._piece_ids
        pieces = self._segmenter.segment(pretoken)
        return b"".join(
            [piece_ids.get(piece) or self._byte_ids(piece) for piece in pieces]
        )

    def _byte_ids(self, character: str) -> bytes:
        return _pack_ids(
            self._library.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()
        )

    @staticmethod
    def _word_starts(data: np.ndarray) -> np.ndarray:
        """Flag the start of each run of SentencePiece space symbols."""
        first, second, third = _SPACE_MARK.encode()
        is_space = np.zeros(len(data), bool)
        is_space[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_space[3:] &= ~is_space[:-3]
        return is_space

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def _ordinary_pieces(self) -> dict[str, int]:
        processor = self._library
        return {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if not (processor.is_byte(piece_id) or processor.is_control(piece_id))
            and not processor.is_unknown(piece_id)
        }

    @cached_property
    def _piece_ids(self) -> dict[str, bytes]:
        return {
            piece: _pack_ids([piece_id])
            for piece, piece_id in self._ordinary_pieces().items()
        }

    @cached_property
    def _segmenter(self) -> Segmenter:
        get_score = self._library.get_score
        return Segmenter(
            {
                piece: get_score(piece_id)
                for piece, piece_id in self._ordinary_pieces().items()
            }
        )


class JsonEncoder(Encoder):
    """Generic encoder for any ``tokenizers`` file. Treats each text as a single pre-token."""

    def split(self, texts: pa.Array) -> pa.ListArray:
        return as_lists(texts.cast(pa.string()), np.arange(len(texts) + 1))

    def _encode_pretoken(self, pretoken: str) -> bytes:
        return _pack_ids(self._library.encode(pretoken, add_special_tokens=False).ids)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class ByteLevelEncoder(JsonEncoder):
    """Encoder for byte-level ``tokenizers`` files that split tokens before whitespace."""

    @staticmethod
    def fits(content: bytes) -> bool:
        """Check that the file is supported and that splitting cannot break its special tokens."""
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        return (
            spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                re.fullmatch(r"\S+", token["content"]) and not token["rstrip"]
                for token in spec["added_tokens"]
            )
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        return cut(texts, self._word_starts)

    @staticmethod
    def _word_starts(data: np.ndarray) -> np.ndarray:
        """Flag spaces and newlines that follow a known non-whitespace character.

        Only visible ASCII and two-byte UTF-8 characters from U+00C0 onward qualify.
        """
        after_word = np.zeros(len(data), bool)
        after_word[1:] = (data[:-1] > ord(" ")) & (data[:-1] < 0x7F)
        after_word[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        return after_word & ((data == ord(" ")) | (data == ord("\n")))


class WordEncoder(JsonEncoder):
    """Encoder for ``tokenizers`` files that lowercase, drop whitespace and split on punctuation."""

    @staticmethod
    def fits(content: bytes) -> bool:
        """Check that the file is supported and that splitting cannot break its special tokens."""
        spec = json.loads(content)
        return (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (spec["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRETOKENIZERS
            and all(
                re.fullmatch(r"<[^\s.,]+>", token["content"])
                for token in spec["added_tokens"]
            )
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        return cut(texts, self._word_starts)

    def _encode_pretoken(self, pretoken: str) -> bytes:
        word = pretoken.lstrip(" \n")
        if word.isascii() and word.isalpha():
            normalized = word.lower()
        elif None not in (letters := list(map(self._spellings.get, word))):
            normalized = "".join(letters)
        else:
            return super()._encode_pretoken(word)
        return _pack_ids([token.id for token in self._model.tokenize(normalized)])

    @staticmethod
    def _word_starts(data: np.ndarray) -> np.ndarray:
        """Flag spaces, newlines, and any period or comma that follows an ASCII letter."""
        is_boundary = (data == ord(" ")) | (data == ord("\n"))
        punctuation_idx = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[punctuation_idx] = _IS_LETTER[data[punctuation_idx - 1]]
        return is_boundary

    @cached_property
    def _model(self) -> Model:
        return self._library.model

    @cached_property
    def _spellings(self) -> dict[str, str]:
        """The normalized, byte-level form of each letter that does not split a word."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        normalized_letters = {}
        for letter in filter(str.isalpha, map(chr, _NON_COMBINING_CODE_POINTS)):
            pretokens = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            if len(pretokens) == 1:
                normalized_letters[letter] = pretokens[0][0][1:-1]
        return normalized_letters


def create_encoder(filename: str, content: bytes) -> Encoder:
    """Create an encoder from a SentencePiece ``.model`` file or a ``tokenizers`` ``.json`` file."""
    if filename.endswith(".model"):
        return PieceEncoder(content)
    if filename.endswith(".json"):
        compatible_classes = (
            cls for cls in (WordEncoder, ByteLevelEncoder) if cls.fits(content)
        )
        return next(compatible_classes, JsonEncoder)(content)
    raise ValueError(f"expected a .model or .json tokenizer file, not {filename}")
