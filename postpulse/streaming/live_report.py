"""The dashboard report, built from incremental counts to avoid a full history scan on each refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import normalize_stored_label
from postpulse.functions.text import normalize_key
from postpulse.functions.times import hour_key
from postpulse.operators.rankings import TOP_K
from postpulse.operators.report import report_from_counts
from postpulse.streaming.counts import LiveCounts


class LiveReport(LiveCounts):
    """Counts hourly labels, hashtags and terms from a streaming union of result tables, tagged by ``table_name``."""

    keys = "table_name string, hour_ms bigint, item string"
    values = "freq bigint"

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        is_status = F.col("table_name") == "statuses"
        item = F.when(is_status, normalize_stored_label()).otherwise(
            normalize_key(F.coalesce("hashtag", "term"))
        )
        return (
            stream.select(
                "table_name",
                F.when(is_status, hour_key("status_time")).alias("hour_ms"),
                item.alias("item"),
            )
            .filter("item != ''")
            .groupBy("table_name", "hour_ms", "item")
            .agg(F.count("*").alias("freq"))
        )

    def report(self, summary: DataFrame, k: int = TOP_K) -> DataFrame:
        """Build the nested report from the current counts. Batch statistics come from the small summary table."""
        counts = self.current()
        return report_from_counts(
            counts.filter("table_name = 'statuses'").selectExpr(
                "hour_ms", "item AS sentiment", "freq AS n"
            ),
            counts.filter("table_name = 'hashtags'").selectExpr(
                "item AS hashtag", "freq"
            ),
            counts.filter("table_name = 'terms'").selectExpr("item AS term", "freq"),
            summary,
            k,
        )
