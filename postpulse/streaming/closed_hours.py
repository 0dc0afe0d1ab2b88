"""Final hourly label counts, emitted once after a grace period to keep streaming state bounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.labels import label_counts
from postpulse.functions.times import HOUR_MS, hour_key
from postpulse.operators.frames import union_all
from postpulse.operators.messages import decode_messages
from postpulse.operators.scoring import with_sentiment
from postpulse.operators.words import Lexicon
from postpulse.schemas import parse_column_types
from postpulse.sources.folders import Folder
from postpulse.streaming.job import StreamJob

# Longer than the span from the Unix epoch to the maximum message timestamp.
_UNBOUNDED_WATERMARK_DELAY = "365000 days"


class LiveClosedHours(StreamJob):
    """Counts the messages that arrive before their hour's deadline, and logs the others as late.

    Batches must be ordered by ``arrived_at``, which alone drives the watermark. On-time rows are unioned with the
    arrival times under a watermark that never advances, so a far-future event time cannot close a window.
    """

    settings = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
    _SCHEMAS = {
        "hours": "hour_ms bigint, n_negative bigint, n_neutral bigint, n_positive bigint",
        "late": "message_id bigint, arrived_at timestamp, status_time timestamp, status string",
    }

    def __init__(self, folder: Folder, lexicon: Lexicon, grace_period_hours: int = 2):
        super().__init__(folder)
        self._lexicon = lexicon
        self._wait_ms = grace_period_hours * HOUR_MS

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        last_open_hour = hour_key("status_time") + self._wait_ms
        is_late = hour_key("arrived_at") > last_open_hour
        decoded = decode_messages(stream)
        on_time = with_sentiment(
            decoded.filter(~is_late).select("status_time", "text"),
            "text",
            self._lexicon,
        )
        events = on_time.select(
            F.timestamp_millis(last_open_hour).alias("time"), "sentiment"
        )
        # Invalid messages also advance the watermark.
        arrivals = stream.selectExpr("arrived_at AS time")
        hourly_counts = (
            union_all(
                [
                    arrivals.withWatermark("time", "0 seconds"),
                    events.withWatermark("time", _UNBOUNDED_WATERMARK_DELAY),
                ]
            )
            .groupBy(F.window("time", "1 hour"))
            .agg(*label_counts())
            .filter("n_negative + n_neutral + n_positive > 0")
            .withColumn("hour_ms", F.unix_millis("window.start") - self._wait_ms)
        )
        return {
            "hours": self._sink("hours", hourly_counts),
            "late": self._sink("late", decoded.filter(is_late)),
        }

    def _sink(self, name: str, df: DataFrame) -> DataStreamWriter:
        writer = df.select(*parse_column_types(self._SCHEMAS[name])).writeStream
        return writer.format("parquet").option("path", (self.folder / name).path)

    def _read(self, name: str) -> DataFrame:
        return self.folder.spark.read.schema(self._SCHEMAS[name]).parquet(
            (self.folder / name).path
        )

    def closed(self) -> DataFrame:
        """Return one row per closed hour that has on-time messages."""
        return self._read("hours")

    def late(self) -> DataFrame:
        """Return the valid messages that arrived after their hour's deadline."""
        return self._read("late")
