"""SentencePiece encoding and decoding.

A backtracking encoder (see ``kernels.backtracking``) produces exactly the same token ids as the
sentencepiece library, which is used only for normalization and decoding. Each row is processed
independently and in full, without a shuffle, so duplicate rows and null ids need no special
handling. Output columns overwrite input columns of the same name.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.llm.documents import with_struct_fields
from postingmill.llm.kernels.vocabularies import PieceEncoder
from postingmill.llm.tasks import map_texts, read_tokenizer_file, share


def _broadcast_encoder(
    df: DataFrame, model_path: str, add_end: bool = False
) -> tuple[Broadcast, int | None]:
    encoder = PieceEncoder(read_tokenizer_file(model_path))
    return share(df.sparkSession, encoder), encoder.end_id if add_end else None


def encode(docs: DataFrame, model_path: str, add_end: bool = True) -> DataFrame:
    """Add ``token_ids``. Null or empty text yields only the EOS id, or no ids without ``add_end``."""
    encoder, end_id = _broadcast_encoder(docs, model_path, add_end)
    token_ids = map_texts(
        lambda texts: encoder.value.encode(texts, end_id), "array<int>", F.col("text")
    )
    return docs.withColumn("token_ids", token_ids)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Control tokens and nulls produce no text."""
    encoder, _ = _broadcast_encoder(df, model_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(encoder.value.decode, batches)

    return df.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")(F.array_compact("token_ids"))
    )


def round_trip(docs: DataFrame, model_path: str, add_end: bool = True) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, equivalent to ``encode`` then ``decode``."""
    encoder, end_id = _broadcast_encoder(docs, model_path, add_end)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encoder.value.encode(texts, end_id)
        decoded = encoder.value.decode(token_ids)
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    result_type = "struct<token_ids: array<int>, decoded: string>"
    return with_struct_fields(
        docs, map_texts(encode_and_decode, result_type, F.col("text"))
    )
