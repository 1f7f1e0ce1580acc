"""Toxicity scoring with a recurrent network applied to overlapping windows of each text."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.llm.documents import document_key, text_or_empty
from postingmill.llm.kernels.classifier import NetworkSettings, WindowClassifier
from postingmill.llm.sampling import random_rows
from postingmill.llm.tasks import map_texts, share
from postingmill.scratch import materialize_with_metrics

THRESHOLD = 0.5


@dataclass(frozen=True)
class SampleBounds:
    """Per-class limits on the document count and total text size of the training sample."""

    documents: int = 2500
    text_bytes: int = 12 << 20


def _sample(
    class_docs: DataFrame, count: int, bounds: SampleBounds, seed: int
) -> DataFrame:
    """Randomly sample a class of ``count`` documents within ``bounds``, without truncating any."""
    eligible_docs = class_docs.filter(F.col("size").between(1, bounds.text_bytes))
    return (
        random_rows(eligible_docs, "doc", count, bounds.documents, seed)
        .withColumn(
            "total", F.sum("size").over(Window.orderBy(F.xxhash64("doc"), "doc"))
        )
        .filter(F.col("total") <= bounds.text_bytes)
        .select("doc", "label")
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    settings: NetworkSettings = NetworkSettings(),
) -> WindowClassifier:
    """Train the classifier on a bounded sample of the documents in ``labels`` (doc_id, toxic).

    Text is the only feature. Null labels and labels without a document are ignored, and a document
    with conflicting labels counts as toxic. If either class has no examples, every text with words
    is scored with the toxic class prior; if there are no labels, nothing is classified as toxic.
    Training is deterministic regardless of input partitioning.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("label"))
    )
    keyed_docs = docs.select(
        "doc_id", document_key().alias("doc"), text_or_empty().alias("text")
    )
    doc_sizes = keyed_docs.select("doc_id", "doc", F.octet_length("text").alias("size"))
    labelled, counts = materialize_with_metrics(
        doc_sizes.join(doc_labels, "doc_id").distinct(),
        "labelled-documents",
        toxic=F.count_if(F.col("label") == 1),
        clean=F.count_if(F.col("label") == 0),
    )
    clean_sample, toxic_sample = (
        _sample(
            labelled.filter(F.col("label") == label),
            counts[name],
            bounds,
            settings.seed,
        )
        for label, name in enumerate(["clean", "toxic"])
    )
    sample = (
        keyed_docs.join(F.broadcast(clean_sample.union(toxic_sample)), "doc")
        .dropDuplicates(["doc"])
        .select("doc.*", "label", F.make_valid_utf8("text").alias("text"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("version", "ascending")])
    )
    prior_logit = math.log((counts["toxic"] + 0.5) / (counts["clean"] + 1))
    texts = sample["text"].combine_chunks()
    return WindowClassifier.fit(
        texts, sample["label"].to_numpy(), prior_logit, settings
    )


def _score(docs: DataFrame, model: WindowClassifier) -> Column:
    model_bc = share(docs.sparkSession, model)
    return map_texts(
        lambda texts: pa.array(model_bc.value.score(texts)), "double", F.col("text")
    )


def score(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``: 1 if the score reaches the threshold, else 0.

    The score is the maximum over all windows, so a single toxic passage in a very long text is
    detected. Null texts and texts without words score 0. Scoring is row-wise and needs no shuffle.
    """
    scored = docs.withColumn("score", _score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below the threshold, without adding columns."""
    return docs.filter(_score(docs, model) < threshold)
