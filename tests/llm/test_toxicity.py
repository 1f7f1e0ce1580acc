import random

import numpy as np
import pyarrow as pa
import pytest

from postingmill.llm import toxicity
from postingmill.llm.kernels import recurrent
from postingmill.llm.kernels.classifier import NetworkSettings, WindowClassifier
from postingmill.llm.kernels.words import WordBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic word stems used as placeholders for toxic terms.
TOXIC_WORDS = ["blorx", "snarq", "drivk"]


def generate_toxic_text(rng: random.Random, words: int) -> str:
    tokens = generate_text(rng, words).split()
    for _ in range(2):
        tokens.insert(
            rng.randrange(len(tokens) + 1),
            rng.choice(TOXIC_WORDS) + rng.choice(SYLLABLES),
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    labels = [int(i % 4 == 0) for i in range(1000)]
    texts = [
        (generate_toxic_text if label else generate_text)(rng, rng.randint(3, 120))
        for label in labels
    ]
    return documents(spark, texts), labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs_df, labels = corpus
    label_rows = [*enumerate(labels[:700]), (1, None), (0, 1), (None, 1), (10**9, 1)]
    return toxicity.train(
        with_conflicting_columns(docs_df),
        spark.createDataFrame(label_rows, LABEL_SCHEMA),
    )


def test_classifies_held_out_documents(corpus, model):
    docs_df, labels = corpus
    rows = toxicity.score(docs_df.filter("doc_id >= 700"), model).collect()
    assert sum(row.predicted == labels[row.doc_id] for row in rows) >= 0.98 * 300


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    rng = random.Random(2)
    clean = generate_text(rng, 30_000)
    passage = "BLORXba, la snarqunseen!"
    texts = [
        clean,
        f"{passage} {clean}",
        f"{clean} {passage} {clean}",
        f"{clean} {passage}",
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, texts), model)
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_scores_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    rows = toxicity.score(docs_df.union(docs_df), model).sort("doc_id").collect()
    assert [row.score for row in rows[:8]] == [0] * 8
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert_columns_preserved(rows, "score", "predicted")
    assert toxicity.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks, predicted", [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, predicted):
    docs_df = documents(spark, ["one text", "another text"])
    model = toxicity.train(
        docs_df, spark.createDataFrame(list(enumerate(marks)), LABEL_SCHEMA)
    )
    assert [row.predicted for row in toxicity.score(docs_df, model).collect()] == [
        predicted
    ] * 2


def test_sample_is_bounded_and_independent_of_partitioning(spark, corpus, monkeypatch):
    docs_df, corpus_labels = corpus
    labels_df = spark.createDataFrame(list(enumerate(corpus_labels)), LABEL_SCHEMA)
    monkeypatch.setattr(
        WindowClassifier, "fit", lambda texts, labels, *_: (texts, labels)
    )
    texts, sampled_labels = toxicity.train(
        docs_df, labels_df, toxicity.SampleBounds(documents=20)
    )
    assert np.bincount(sampled_labels).tolist() == [20, 20]
    assert (
        toxicity.train(docs_df.repartition(3), labels_df, toxicity.SampleBounds(20))[0]
        == texts
    )
    texts, _ = toxicity.train(
        docs_df, labels_df, toxicity.SampleBounds(text_bytes=3000)
    )
    assert 4000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 6000


def test_windows_overlap_and_cover_every_word():
    sizes = [0, 1, 31, 32, 33, 56, 57, 0, 500]
    words = WordBatch.of(pa.array(["word, " * size for size in sizes]))
    windows = words.windows(32, 24)
    assert np.bincount(windows.text).tolist() == [0, 1, 1, 1, 2, 2, 3, 0, 21]
    spans = zip(windows.start, windows.start + windows.size, strict=True)
    assert {i for span in spans for i in range(*span)} == set(range(sum(sizes)))
    with pytest.raises(ValueError, match="stride"):
        NetworkSettings(window=8, stride=9)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    shapes = {
        name: value.shape
        for name, value in recurrent.initial_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = recurrent.forward(weights, inputs, mask)[1](d_outputs)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[k], gradients[k]) for k in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6):
                values[index] += step
                losses.append(d_outputs @ recurrent.forward(weights, inputs, mask)[0])
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
