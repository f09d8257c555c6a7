"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tollbook.session import is_local
from tollbook.sources.location import Location, NewFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[NewFolder] | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder scoped to the enclosing `scratch_scope`, or else to the session."""
    scoped_folders = _scope.get()
    if scoped_folders is None:
        return session_folder(spark, label)
    scoped_folders.append(folder := _new_folder(spark, label))
    return folder.path


def session_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that is deleted when the session ends."""
    folder = _new_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back.

    This truncates its lineage, avoids recomputation on reuse, and gives the optimizer accurate
    size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, as long-running services must."""
    scoped_folders: list[NewFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _new_folder(spark: SparkSession, label: str) -> NewFolder:
    return NewFolder(Location(spark, _shared_folder(spark)), f"tollbook-{label}")


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tollbook-"))
    return context.getCheckpointDir()
