"""Temporary storage in the cluster's shared folder, for results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postpulse.session import is_local
from postpulse.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# This process's working folders, keyed by application ID and shared folder path.
_app_folders: dict[tuple[str, str], Folder] = {}


def shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def _get_app_folder(spark: SparkSession) -> Folder:
    root = shared_folder(spark)
    return _app_folders.setdefault(
        (spark.sparkContext.applicationId, root.path), root.new_child("postpulse")
    )


def new_temp_folder(spark: SparkSession, name: str) -> Folder:
    """Return a uniquely named temp folder under this application's working folder."""
    return Folder(spark, _get_app_folder(spark).path).new_child(name)


def release_working_storage(spark: SparkSession) -> None:
    """Delete all of this application's temp folders. DataFrames that still read from them become unusable."""
    _get_app_folder(spark).discard()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a folder from ``new_temp_folder`` and delete it on exit."""
    folder = new_temp_folder(spark, "scratch")
    try:
        yield folder
    finally:
        folder.discard()


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Compute the DataFrame once, write it to a new folder as Parquet, and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics, so
    it broadcasts the result only if it is small.
    """
    spark = df.sparkSession
    folder = folder or new_temp_folder(spark, "step")
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_with_metrics(
    df: DataFrame, folder: Folder | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect global aggregates during the write, without an extra pass."""
    if not aggregates:
        return materialize(df, folder), {}
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs), folder), observation.get


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint once the next is safely written."""

    def __init__(self) -> None:
        self._folder: Folder | None = None

    def advance(
        self, state_df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and collect its metrics using ``materialize_with_metrics``."""
        previous_folder, self._folder = self._folder, new_temp_folder(
            state_df.sparkSession, "iteration"
        )
        result = materialize_with_metrics(state_df, self._folder, **aggregates)
        if previous_folder:
            previous_folder.discard()
        return result
