"""Base classes for streaming jobs: output folder, checkpointing, and processing-time or available-now triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse import session
from postpulse.operators.analysis import BATCH_SECONDS
from postpulse.sources.folders import Folder

LIVE_TRIGGER_INTERVAL = f"{BATCH_SECONDS} seconds"

# On a mounted file system, Spark's default checkpoint file manager spawns several processes for each small file.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Runnable(ABC):
    """One or more streaming queries over one input stream."""

    @abstractmethod
    def launch(self, stream: DataFrame, **trigger: object) -> Iterator[StreamingQuery]:
        """Start the queries one at a time in dependency order, upstream first."""

    def start(
        self, stream: DataFrame, interval: str = LIVE_TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        """Run in the background, triggering a micro-batch every ``interval``, until the queries are stopped."""
        queries = []
        with ExitStack() as cleanup_on_error:
            for query in self.launch(stream, processingTime=interval):
                cleanup_on_error.callback(query.stop)
                queries.append(query)
            cleanup_on_error.pop_all()
        return queries

    def run(self, stream: DataFrame) -> None:
        """Process all currently available input, then return."""
        for query in self.launch(stream, availableNow=True):
            query.awaitTermination()


class StreamJob(Runnable):
    """A job that stores its output and checkpoints in one folder and resumes from them on restart."""

    settings: Mapping[str, str] = {}

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by output name."""

    def _settings_in(self, spark: SparkSession) -> dict[str, str]:
        """Return the job's required Spark settings, plus defaults for those the session has not set."""
        defaults = dict(session.PARQUET_SETTINGS)
        if not session.is_local(spark):
            defaults |= session.ROCKSDB_STATE_STORE_SETTINGS
        if self.folder.is_mounted():
            defaults |= MOUNTED_FOLDER_SETTINGS
        partition_settings = {
            session.SHUFFLE_PARTITIONS_KEY: str(
                session.get_fixed_partition_count(spark)
            )
        }
        return {
            **session.filter_unset_settings(spark, defaults),
            **partition_settings,
            **self.settings,
        }

    def launch(self, stream: DataFrame, **trigger: object) -> Iterator[StreamingQuery]:
        settings = self._settings_in(stream.sparkSession)
        for name, writer in self._writers(stream).items():
            checkpoint_folder = self.folder / f"progress/{name}"
            with session.overridden(stream.sparkSession, settings):
                query = (
                    writer.option("checkpointLocation", checkpoint_folder.path)
                    .trigger(**trigger)
                    .start()
                )
            yield query
