"""Count tokens per document without materializing token ids.

The token count of each distinct pre-token in the corpus is computed once. This vocabulary is joined
to each document's pre-token frequencies, and the products are summed. The join is split to avoid
skew: the most frequent pre-tokens, which would be hot keys, are broadcast up to a size limit and
looked up map-side, while the rest use a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.llm.documents import join_results, document_key, text_or_empty
from postingmill.llm.kernels.arrays import as_lists, sizes_to_offsets, iter_slices
from postingmill.llm.kernels.vocabularies import create_encoder
from postingmill.llm.tasks import map_texts, read_tokenizer_file, share
from postingmill.scratch import materialize

COMMON_BYTES = 8 << 20

_ENTRY_OVERHEAD = 8
_FREQUENCIES_TYPE = (
    "struct<common_tokens: bigint, rare: array<struct<pretoken: string, times: int>>>"
)


def vocabulary(docs: DataFrame, encoder: Broadcast) -> DataFrame:
    """Return each distinct ``pretoken`` with its ``occurrences`` and token count (``pieces``)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                counts = encoder.value.split(
                    batch["text"][row_slice]
                ).values.value_counts()
                yield pa.record_batch(counts.flatten(), ["pretoken", "times"])

    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return pa.array(map(encoder.value.count, pretokens.to_pylist()), pa.int32())

    return (
        docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
        .mapInArrow(count_occurrences, "pretoken string, times bigint")
        .groupBy("pretoken")
        .agg(F.sum("times").alias("occurrences"))
        .withColumn("pieces", map_texts(count_pieces, "int", F.col("pretoken")))
    )


def _frequency_threshold(vocab: DataFrame, budget_bytes: int) -> int:
    """Return the smallest power-of-two frequency cutoff whose pre-tokens fit in ``budget_bytes``."""
    size_bytes = F.sum(F.octet_length("pretoken") + _ENTRY_OVERHEAD).alias("size")
    buckets = (
        vocab.groupBy(F.length(F.bin("occurrences")).alias("bits"))
        .agg(size_bytes)
        .collect()
    )
    for bucket in sorted(buckets, reverse=True):
        if (budget_bytes := budget_bytes - bucket.size) < 0:
            return 1 << bucket.bits
    return 1


def _count_pretokens(pretokens: pa.ListArray, common_vocab: pa.Table) -> pa.StructArray:
    """Return each text's token count for common pre-tokens and its rare pre-token frequencies."""
    encoded = pretokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = pretokens.value_parent_indices().to_numpy()
    pieces_by_code = common_vocab["pieces"].take(
        pc.index_in(encoded.dictionary, common_vocab["pretoken"])
    )
    piece_counts = pieces_by_code.fill_null(0).to_numpy()[codes]
    common_tokens = np.diff(
        sizes_to_offsets(piece_counts)[pretokens.offsets.to_numpy()]
    )

    is_rare = pieces_by_code.is_null().to_numpy()[codes]
    packed_keys, counts = np.unique(
        text_indices[is_rare] << 32 | codes[is_rare], return_counts=True
    )
    rare_counts = pa.StructArray.from_arrays(
        [encoded.dictionary.take(packed_keys & 0xFFFFFFFF), counts.astype(np.int32)],
        ["pretoken", "times"],
    )
    rare_per_text = as_lists(
        rare_counts, np.searchsorted(packed_keys >> 32, np.arange(len(pretokens) + 1))
    )
    return pa.StructArray.from_arrays(
        [common_tokens, rare_per_text], ["common_tokens", "rare"]
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int = COMMON_BYTES
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count without added special tokens.

    Null or empty text has zero tokens, and long text is not truncated. ``max_broadcast_bytes``
    limits the broadcast vocabulary and does not affect the counts. Every row gets its own count,
    even if its id is null or duplicated.
    """
    spark = docs.sparkSession
    encoder = share(
        spark, create_encoder(tokenizer_path, read_tokenizer_file(tokenizer_path))
    )
    vocab = materialize(vocabulary(docs, encoder), "pretokens")
    is_common = F.col("occurrences") >= _frequency_threshold(vocab, max_broadcast_bytes)
    common_vocab = share(
        spark, vocab.filter(is_common).select("pretoken", "pieces").toArrow()
    )

    def compute_frequencies(texts: pa.Array) -> pa.Array:
        return _count_pretokens(encoder.value.split(texts), common_vocab.value)

    frequencies_col = map_texts(compute_frequencies, _FREQUENCIES_TYPE, F.col("text"))
    frequencies = materialize(
        docs.select(document_key().alias("doc"), frequencies_col.alias("found")).select(
            "doc", "found.*", F.monotonically_increasing_id().alias("row")
        ),
        "pretoken-frequencies",
    )
    rare_tokens = (
        frequencies.select("row", F.inline("rare"))
        .join(vocab.filter(~is_common), "pretoken")
        .groupBy("row")
        .agg(
            F.sum(F.col("times").cast("bigint") * F.col("pieces")).alias("rare_tokens")
        )
    )
    total_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    doc_totals = (
        frequencies.join(rare_tokens, "row", "left")
        .groupBy("doc")
        .agg(F.max(total_tokens))
    )
    return join_results(docs, document_key(), doc_totals.toDF("doc", "n_tokens"))
