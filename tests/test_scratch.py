from types import SimpleNamespace

import pytest

from postingmill import scratch
from postingmill.session import with_default_settings
from postingmill.sources import files


def make_mock_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/scratch/"}
    )
    first_path, second_path = (
        scratch.new_folder_path(session, "edges") for _ in range(2)
    )
    assert first_path.startswith("hdfs://shared/scratch/postingmill-")
    assert first_path != second_path


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder_path(make_mock_cluster_session({}), "edges")


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    (existing_file,) = scratch.materialize(
        spark.range(3, numPartitions=1), "before"
    ).inputFiles()
    with scratch.scratch_scope(spark):
        df, count = scratch.materialize_with_count(
            spark.range(3, numPartitions=1), "within"
        )
        (scoped_file,) = df.inputFiles()
    assert count == 3
    assert files.exists(spark, existing_file) and not files.exists(spark, scoped_file)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with with_default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None
