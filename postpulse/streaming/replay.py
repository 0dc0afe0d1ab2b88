"""Replay a stored table through a streaming job in its original arrival order."""

import math
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import (
    SHUFFLE_PARTITIONS_KEY,
    batch_bytes,
    get_fixed_partition_count,
    overridden,
)
from postpulse.sources import feeds
from postpulse.sources.workspace import new_temp_folder
from postpulse.streaming.job import Runnable

MIN_MICRO_BATCHES = 3
MIN_FILE_BYTES = 256 * 1024
BYTES_PER_STATE_PARTITION = 2 * 1024 * 1024


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    sizes = [
        F.octet_length(name) if dtype in ("string", "binary") else F.lit(8)
        for name, dtype in rows.dtypes
    ]
    return sum(filter(None, rows.agg(*map(F.sum, sizes)).first()))


class Replay:
    """Range-partitions rows by the ``order`` columns into micro-batches (deliveries) of similar, bounded size.

    A boundary can fall between any two distinct rows, even if they tie on ``order``. Executors stage each batch as a
    folder with up to one file per core. Moving it into the input folder makes it the stream's next batch. With
    ``as_lines``, only the payloads are written, as JSON Lines files.
    """

    def __init__(
        self,
        rows: DataFrame,
        *order: str,
        min_deliveries: int = MIN_MICRO_BATCHES,
        as_lines: bool = False,
    ):
        self._spark = spark = rows.sparkSession
        folder = new_temp_folder(spark, "replay")
        self._held = folder / "held"
        self._inbox = (folder / "inbox").create()

        total_bytes = _estimate_size_in_bytes(rows)
        num_batches = max(min_deliveries, math.ceil(total_bytes / batch_bytes(spark)))
        files_per_batch = min(
            total_bytes // num_batches // MIN_FILE_BYTES + 1,
            spark.sparkContext.defaultParallelism,
        )
        partitioned_df = rows.repartitionByRange(
            num_batches * files_per_batch, *order, F.xxhash64(*rows.columns)
        )
        output_df = (
            feeds.normalize_payload_lines(partitioned_df).select("payload")
            if as_lines
            else partitioned_df
        )
        self._source = {
            "format": "text" if as_lines else "parquet",
            "schema": output_df.schema,
            **feeds.LINE_OPTIONS,
        }
        batched_df = output_df.withColumn(
            "delivery", F.expr(f"spark_partition_id() div {files_per_batch}")
        )
        batched_df.write.save(
            self._held.path, self._source["format"], partitionBy="delivery"
        )

        self.stream = spark.readStream.load(self._inbox.path, **self._source)
        self._waiting = deque(
            sorted(int(name.partition("=")[2]) for name in self._held.names())
        )
        # AQE cannot coalesce a stream's state partitions, so use fewer of them for small inputs.
        self._partitions = min(
            max(2, math.ceil(total_bytes / BYTES_PER_STATE_PARTITION)),
            get_fixed_partition_count(spark),
        )

    def after_next_delivery(self) -> DataFrame:
        """Return the rows that will still be pending after the next batch is delivered."""
        paths = [
            (self._held / f"delivery={delivery_id}").path
            for delivery_id in self._waiting
        ]
        return self._spark.read.load(paths[1:], **self._source)

    def _deliver(self) -> None:
        delivery_id = self._waiting.popleft()
        (self._held / f"delivery={delivery_id}").move_to(
            self._inbox / f"delivery-{delivery_id}"
        )

    def play(self, job: Runnable, deliveries: int | None = None) -> None:
        """Start the job, process the next ``deliveries`` batches (all by default) one at a time, and stop it."""
        with overridden(self._spark, {SHUFFLE_PARTITIONS_KEY: str(self._partitions)}):
            queries = job.start(self.stream, interval="0 seconds")

        def process_all_available() -> None:
            for query in queries:
                query.processAllAvailable()

        try:
            process_all_available()
            for _ in list(self._waiting)[:deliveries]:
                self._deliver()
                process_all_available()
        finally:
            for query in queries:
                query.stop()

    def play_with_restart(self, job: Runnable) -> None:
        """Replay the first batch, then restart the job and replay the rest."""
        self.play(job, deliveries=1)
        self.play(job)
