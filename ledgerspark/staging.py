"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgerspark.functions import exprs
from ledgerspark.sources.files import HadoopFileSystem

_created_stages: ContextVar[list[str]] = ContextVar("stages_made")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only local mode may leave that setting unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp())
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ledgerspark-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Stage ``rows`` as Parquet to truncate lineage. Unlike a checkpoint, this provides size statistics and pruning."""
    staging_path = new_scratch_path(rows.sparkSession, "stage")
    _created_stages.get([]).append(staging_path)
    rows.write.parquet(staging_path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows that match ``condition`` in the same pass."""
    observation = Observation()
    staged_df = materialize(
        rows.observe(observation, *exprs(f"count(IF({condition}, 1, NULL)) AS matches"))
    )
    return staged_df, observation.get["matches"]


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staging directories that :func:`materialize` created inside the block."""
    staging_paths: list[str] = []
    token = _created_stages.set(staging_paths)
    try:
        yield
    finally:
        _created_stages.reset(token)
        for path in staging_paths:
            HadoopFileSystem(spark, path).remove(path)
