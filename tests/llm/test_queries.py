"""Tests for the corpus queries and pipeline on the smallest dataset."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from postingmill.llm import queries, queries_sql
from postingmill.llm.kernels.arrays import as_matrix
from tests.llm.corpus import get_tokenizer_path
from tests.llm.test_line_dedup import plain as plain_lines
from tests.llm.test_neighbours import find_exact_neighbours
from tests.llm.test_simhash import (
    compute_reference_components,
    compute_reference_fingerprint,
)
from tests.llm.test_token_shards import get_reference_token_ids

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=get_tokenizer_path(queries.PIECE_MODEL)
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL, "documents"),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL, "pages"),
    ],
    ids=["exact_duplicates", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        result = query(spark, small_dir)
        assert result.columns == expected.columns
        assert sorted(result.collect()) == sorted(expected.fetchall())


def test_simhash_groups(spark, small_dir, texts):
    ids = list(texts)
    fingerprints = list(map(compute_reference_fingerprint, texts.values()))
    roots = compute_reference_components(fingerprints, 4)
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[root]) for i, root in enumerate(roots)
    ]
    assert sorted(queries.simhash_groups(spark, small_dir).collect()) == expected


def test_piece_digests_and_token_counts(spark, small_dir, texts):
    token_ids_by_doc = {
        doc_id: REFERENCE_TOKENIZER.encode(text, add_eos=True)
        for doc_id, text in texts.items()
    }
    assert sorted(queries.piece_round_trip(spark, small_dir).collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(REFERENCE_TOKENIZER.decode(token_ids)),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert sorted(queries.document_token_counts(spark, small_dir).collect()) == [
        (
            doc_id,
            len(texts[doc_id].encode()),
            len(token_ids) - 1,
            len(token_ids) - 1 > 4096,
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]


def test_token_shard_checksums(spark, small_dir, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        token_ids = np.array(get_reference_token_ids(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(queries.token_shard_checksums(spark, small_dir).collect()) == expected


def test_nearest_embeddings(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    points = as_matrix(table["embedding"])
    query_indices = [i for i, vec_id in enumerate(ids) if vec_id % 100 == 0]
    ground_truth = {
        (ids[i], ids[neighbour])
        for i in query_indices
        for neighbour in find_exact_neighbours(points, i, 10)
    }
    rows = queries.nearest_embeddings(spark, small_dir).collect()
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)


def test_training_labels_exclude_holdout_set(spark, small_dir):
    labelled_ids = pq.read_table(f"{small_dir}/labels.parquet")["doc_id"].to_pylist()
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, small_dir).collect()
    }
    assert training_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_pipeline_applies_every_stage(spark, small_dir, texts, monkeypatch):
    outputs = []
    materialize = corpus_pipeline.materialize

    def materialize_spy(df, purpose):
        outputs.append(materialize(df, purpose))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    encoded_rows = corpus_pipeline.run(spark, small_dir).sort("position").collect()
    input_dtypes = queries.read_table(spark, small_dir, "documents").dtypes
    assert [output.dtypes for output in outputs[:-1]] == [input_dtypes] * 4
    filtered, line_deduped, doc_deduped, mixed = (
        dict(sorted(o["doc_id", "text"].collect())) for o in outputs[:4]
    )

    assert (
        0.7 * len(texts) < len(filtered) < len(texts)
        and filtered.items() <= texts.items()
    )
    reference_results = zip(
        filtered, plain_lines(list(filtered.values()), 1), strict=True
    )
    assert line_deduped == {
        doc_id: text
        for doc_id, (text, num_kept, num_removed) in reference_results
        if num_kept or not num_removed
    }
    assert outputs[1].filter("n_chars != length(text)").count() == 0
    roots = compute_reference_components(
        list(map(compute_reference_fingerprint, line_deduped.values())), 4
    )
    assert set(doc_deduped) == {list(line_deduped)[root] for root in roots}
    assert 0.8 * len(doc_deduped) < len(mixed) and mixed.items() <= doc_deduped.items()
    assert [row.position for row in encoded_rows] == list(range(len(mixed)))
    assert all(
        row.token_ids == REFERENCE_TOKENIZER.encode(mixed[row.doc_id], add_eos=True)
        for row in encoded_rows
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_pipeline_handles_empty_tables_nulls_and_duplicate_rows(
    spark, tmp_path, copies
):
    rows = [
        (1, "Some words", "a", "x"),
        (2, None, None, None),
        (None, "Other text", "a", "x"),
    ]
    schema = "doc_id long, text string, source string, row string"
    spark.createDataFrame(rows * copies, schema).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (2, None)] * copies, "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).sort("doc_id")
    expected = [(None, "Other text", "x"), (1, "Some words", "x"), (2, "", None)]
    assert result.select("doc_id", "decoded", "row").collect() == (
        expected if copies else []
    )


def test_write_corpus_returns_row_count_per_stage(spark, tmp_path):
    # Document 2 duplicates the line in document 1, and document 3 has the same shingles.
    rows = [
        (1, "One two three"),
        (2, "One two three"),
        (3, "ONE  TWO  THREE"),
        (4, "Other text"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.selectExpr("*", "'web' AS source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    counts = corpus_pipeline.write_corpus(spark, str(tmp_path), f"{tmp_path}/corpus")
    assert list(counts) == ["documents", *dict(corpus_pipeline.STAGES)]
    assert list(counts.values()) == [4, 4, 3, 2, 2, 2]
    corpus_df = spark.read.parquet(f"{tmp_path}/corpus")
    assert sorted(corpus_df["doc_id", "decoded"].collect()) == [rows[0], rows[3]]
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_corpus(spark, str(tmp_path), f"{tmp_path}/corpus")
