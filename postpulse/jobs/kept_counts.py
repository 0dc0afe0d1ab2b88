"""Incrementally maintained hourly sentiment counts, so reports do not have to rescan history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import REPORT_LABELS, sums
from postpulse.functions.times import hour_key
from postpulse.operators.analysis import analyze
from postpulse.operators.frames import broadcast_if_small, conform_to_schema, union_all
from postpulse.operators.sentiment import hourly_sentiment
from postpulse.operators.words import Lexicon
from postpulse.sources.folders import Folder
from postpulse.sources.logs import VersionedFolders

# Each row holds either a count or the ID of a merged delivery, so a single write commits both atomically.
_SCHEMA = (
    "hour_ms bigint, sentiment string, n_before bigint, n_added bigint, delivery string"
)


class HourlyCountStore:
    """Versioned table of hourly counts for the three labels, plus the IDs of the deliveries already merged."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._versions = VersionedFolders(folder)

    def _write(self, df: DataFrame) -> None:
        self._versions.add(
            lambda staging_dir: conform_to_schema(df, _SCHEMA).write.parquet(
                staging_dir.path
            )
        )

    def _rows(self) -> DataFrame:
        latest_version = self._versions.newest()
        if latest_version is None:
            raise RuntimeError("the counts have not been started")
        return self._spark.read.schema(_SCHEMA).parquet(latest_version.path)

    def start_from(self, statuses: DataFrame) -> None:
        """Initialize the counts from historical statuses. Do nothing if the table already exists."""
        if self._versions.newest() is None:
            counts = hourly_sentiment(statuses).filter(
                F.col("sentiment").isin(*REPORT_LABELS)
            )
            self._write(
                counts.selectExpr(
                    "hour_ms", "sentiment", "n AS n_before", "0 AS n_added"
                )
            )

    def merge(self, messages: DataFrame, lexicon: Lexicon) -> None:
        """Merge complete deliveries of messages, keyed by ``delivery``. Previously merged deliveries are skipped."""
        existing = self._rows()
        merged_deliveries = broadcast_if_small(existing.select("delivery").dropna())
        incoming = messages.withColumn("delivery", F.col("delivery").cast("string"))
        new_messages = incoming.join(merged_deliveries, "delivery", "left_anti")
        increments = (
            analyze(new_messages, lexicon)
            .withColumn("hour_ms", hour_key("status_time"))
            .selectExpr(
                "stack(2, hour_ms, lower(sentiment), NULL, NULL, NULL, delivery) AS (hour_ms, sentiment, delivery)",
                "1 AS n_added",
            )
        )
        grouped = union_all([existing, increments]).groupBy(
            "hour_ms", "sentiment", "delivery"
        )
        self._write(grouped.agg(*sums("n_before", "n_added")))

    def read(self) -> DataFrame:
        """Return the initial count, the count added by deliveries, and their total for each hour and label."""
        return (
            self._rows()
            .filter("hour_ms IS NOT NULL")
            .selectExpr("* EXCEPT (delivery)", "n_before + n_added AS n")
        )
