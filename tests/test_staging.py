from types import SimpleNamespace

import pytest

from ledgerspark.runtime import run_concurrently
from ledgerspark.sources.files import HadoopFileSystem
from ledgerspark.staging import materialize, new_scratch_path, temporary_stages


def make_fake_cluster_session(conf):
    """Return a stub SparkSession that simulates running on a YARN cluster."""
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_under_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    paths = {new_scratch_path(session, "stage") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith("hdfs:///shared/ledgerspark-app-1/") for path in paths
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "stage")


def test_temporary_stages_deletes_only_stages_created_in_context(spark):
    def exists_on_disk(df):
        return HadoopFileSystem(spark, df.inputFiles()[0]).exists(df.inputFiles()[0])

    outer_df = materialize(spark.range(3))
    with temporary_stages(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert exists_on_disk(inner_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
