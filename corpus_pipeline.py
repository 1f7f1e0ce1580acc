"""Build a mixed, tokenized training corpus from raw documents in five stages.

Each stage is a function of (spark, docs, data_dir). Its output is checkpointed to Parquet and read
back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All
stages except the last preserve their input columns. To run as a job::

    spark-submit corpus_pipeline.py /data/corpus /data/training --progress /data/progress
"""

import argparse
import json
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.llm import line_dedup, mixing, pieces, simhash, toxicity
from postingmill.llm.queries import PIECE_MODEL, read_table, training_labels
from postingmill.scratch import materialize, new_folder_path, scratch_scope
from postingmill.session import build_session, spread
from postingmill.sources import files


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a classifier on the dataset's labels and drop the documents it flags as toxic."""
    return toxicity.drop_toxic(
        spread(docs), toxicity.train(docs, training_labels(spark, data_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, dropping documents that contain only previously seen lines."""
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave sources using smoothed weights that downsample the dominant ones."""
    return mixing.mix_sources(docs, mixing.smoothed_source_weights(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and the ``decoded`` text.

    ``position`` records the mixing order, since later scans do not preserve row order.
    """
    return pieces.round_trip(mixing.with_stored_position(docs), PIECE_MODEL).drop(
        "text"
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a dataset directory."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def _input_version(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten."""

    def fingerprint_table(table_name: str) -> str:
        df = read_table(spark, data_dir, table_name)
        metadata = df.metadataColumn("_metadata")
        file_hash = F.xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )
        hashes_df = df.select(file_hash.alias("stamp")).distinct()
        return hashes_df.agg(F.hex(F.bit_xor("stamp"))).first()[0] or "empty"

    return "-".join(map(fingerprint_table, ("documents", "labels")))


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from ``folder``, or compute and write a new attempt."""
    for attempt in count(1):
        attempt_path = f"{folder}/attempt-{attempt}"
        if files.exists(spark, f"{attempt_path}/_SUCCESS"):
            return spark.read.parquet(attempt_path)
        if not files.exists(spark, attempt_path):
            with scratch_scope(spark):
                return files.write_parquet(compute(), attempt_path)


def write_corpus(
    spark: SparkSession, data_dir: str, output: str, progress_dir: str | None = None
) -> dict[str, int]:
    """Write the pipeline output to a new directory and return the row count after each stage.

    If ``progress_dir`` is set, intermediate tables are checkpointed there, and a rerun on the same
    input files resumes after the last completed stage. Use a new progress directory if the stages
    change. Each stage's scratch tables are cleaned up as soon as it finishes.
    """
    if files.exists(spark, output):
        raise FileExistsError(output)
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    counts = {"documents": docs.count()}
    with scratch_scope(spark):
        checkpoint_dir = f"{progress_dir or new_folder_path(spark, 'stages')}/{_input_version(spark, data_dir)}"
        for name, stage in intermediate_stages:
            docs = _load_or_compute(
                spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, data_dir)
            )
            counts[name] = docs.count()
        counts[last_name] = files.write_parquet(
            last_stage(spark, docs, data_dir), output
        ).count()
    return counts


def main() -> None:
    """Run the pipeline in its own Spark session."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--progress", help="a folder that lets a stopped job resume by stage"
    )
    args = parser.parse_args()
    with build_session() as spark:
        print(json.dumps(write_corpus(spark, args.data, args.output, args.progress)))


if __name__ == "__main__":
    main()
