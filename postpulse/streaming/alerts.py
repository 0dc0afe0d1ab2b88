"""Alerts that are raised when sentiment about a phrase turns negative and cleared when it recovers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.labels import NEGATIVE
from postpulse.operators.analysis import analyze
from postpulse.operators.frames import union_all
from postpulse.operators.ordering import BLOCK_COLUMN, assign_range_blocks
from postpulse.operators.topics import Topic
from postpulse.operators.words import Lexicon
from postpulse.sources.folders import Folder
from postpulse.sources.logs import SnapshotTable, UpsertTable
from postpulse.streaming.job import StreamJob

_EVENT_COLUMNS = ("phrase", "arrived_at", "message_id", "negative")
_ORDER_BY_ARRIVAL = "ORDER BY arrived_at, message_id"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class AlertRule:
    """Raise at >= ``raise_at`` negatives in a phrase's last ``span`` messages; clear at <= ``clear_at``."""

    span: int = 10
    raise_at: int = 4
    clear_at: int = 1

    def __post_init__(self) -> None:
        if self.span < 2 or not 0 <= self.clear_at < self.raise_at <= self.span:
            raise ValueError(
                f"{self} needs a span of at least 2, and 0 <= clear_at < raise_at <= span"
            )

    def signal(self, window: str) -> str:
        """Return SQL that is true when the rolling count raises an alert, false when it clears one, otherwise null."""
        over_clause = f"OVER ({window} ROWS {self.span - 1} PRECEDING)"
        return f"""CASE WHEN row_number() OVER ({window}) < {self.span} THEN NULL
            WHEN sum(negative) {over_clause} >= {self.raise_at} THEN true
            WHEN sum(negative) {over_clause} <= {self.clear_at} THEN false END"""

    def is_last(self, window: str) -> str:
        """Return a SQL predicate for the last ``span - 1`` rows, which the next message's rolling count needs."""
        return f"lead(negative, {self.span - 1}) OVER ({window}) IS NULL"


def _compact_events(events_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Split each phrase's messages into range blocks, keeping only each block's boundary rows and signal changes.

    Rows between two clear signals in a block are independent of other blocks and get their own window partition
    (``lane``). Only the few remaining rows are processed across blocks, which avoids skew from high-volume phrases.
    """
    by_block = f"PARTITION BY phrase, {BLOCK_COLUMN}"
    block_window = f"{by_block} {_ORDER_BY_ARRIVAL}"
    clear_position = "if(signal OR signal IS NULL OR is_tail, NULL, place)"
    is_enclosed = f"place > min({clear_position}) OVER ({by_block}) AND place <= max({clear_position}) OVER ({by_block})"
    return (
        assign_range_blocks(events_df, _EVENT_COLUMNS[:3])
        .selectExpr(
            "*",
            f"{rule.signal(block_window)} AS signal",
            f"row_number() OVER ({block_window}) AS place",
            f"{rule.is_last(block_window)} AS is_tail",
        )
        .selectExpr(
            "*",
            f"place < {rule.span} AS is_head",
            f"last(signal, true) OVER ({block_window} {_PRECEDING_ROWS_FRAME}) AS previous",
            f"if({is_enclosed}, {BLOCK_COLUMN}, NULL) AS lane",
        )
        .filter("is_head OR is_tail OR signal IS NOT NULL AND NOT signal <=> previous")
    )


def compute_alert_transitions(events_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the messages that raise or clear an alert, plus each phrase's trailing messages, with their alert state.

    The input may start with trailing messages from an earlier result, which carry ``is_open`` and their alert.
    Signals for a block's first messages are computed here, where they follow the previous block's last messages.
    """
    window = f"PARTITION BY phrase, lane {_ORDER_BY_ARRIVAL}"
    return (
        _compact_events(events_df, rule)
        .withColumn(
            "signal",
            F.expr(f"coalesce(is_open, if(is_head, {rule.signal(window)}, signal))"),
        )
        .withColumn(
            "was_open",
            F.expr(
                f"coalesce(last(signal, true) OVER ({window} {_PRECEDING_ROWS_FRAME}), false)"
            ),
        )
        .withColumn("turns", F.expr("is_open IS NULL AND signal <=> (NOT was_open)"))
        .selectExpr(
            *_EVENT_COLUMNS,
            f"last(if(turns AND signal, message_id, raised_id), true) OVER ({window}) AS raised_id",
            f"last(if(turns AND signal, arrived_at, raised_at), true) OVER ({window}) AS raised_at",
            "coalesce(signal, was_open) AS is_open",
            "turns",
            f"lane IS NULL AND {rule.is_last(window)} AS is_tail",
        )
        .filter("turns OR is_tail")
    )


class LiveNegativeAlerts(StreamJob):
    """Maintains a table of alerts for one topic's phrases. Batches must be in arrival order."""

    def __init__(
        self,
        folder: Folder,
        topic: Topic,
        lexicon: Lexicon,
        rule: AlertRule = AlertRule(),
    ):
        super().__init__(folder)
        self._topic = topic
        self._lexicon = lexicon
        self._rule = rule
        self._trace = SnapshotTable(
            folder / "trace",
            "phrase string, arrived_at timestamp, message_id bigint, negative int, "
            "raised_id bigint, raised_at timestamp, is_open boolean, turns boolean, is_tail boolean",
        )
        self._alerts = UpsertTable(
            folder / "alerts",
            "phrase string, raised_id bigint, raised_at timestamp, cleared_id bigint, cleared_at timestamp",
            ["phrase", "raised_id"],
        )

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": stream_df.writeStream.foreachBatch(self._advance)}

    def _events(self, messages_df: DataFrame) -> DataFrame:
        return (
            self._topic.with_phrases(analyze(messages_df, self._lexicon), "status")
            .withColumn("negative", (F.col("sentiment") == NEGATIVE).cast("int"))
            .withColumn("phrase", F.explode("phrases"))
            .select(*_EVENT_COLUMNS)
        )

    def _advance(self, messages_df: DataFrame, batch_id: int) -> None:
        state_df = (
            self._trace.before(batch_id).filter("is_tail").drop("turns", "is_tail")
        )
        events_df = self._events(messages_df).persist()
        try:
            self._trace.write(
                batch_id,
                compute_alert_transitions(union_all([events_df, state_df]), self._rule),
            )
        finally:
            events_df.unpersist()
        updates_df = (
            self._trace.before(batch_id + 1)
            .filter("turns")
            .groupBy("phrase", "raised_id", "raised_at")
            .agg(
                F.expr("max(message_id) FILTER (WHERE NOT is_open) AS cleared_id"),
                F.expr("max(arrived_at) FILTER (WHERE NOT is_open) AS cleared_at"),
            )
        )
        self._alerts.upsert(batch_id, updates_df)

    def current(self) -> DataFrame:
        """Return one row per alert raised so far. Open alerts have a null ``cleared_id``."""
        return self._alerts.read()

    def still_open(self) -> DataFrame:
        """Return the open alerts, at most one per phrase."""
        return (
            self.current().filter("cleared_id IS NULL").drop("cleared_id", "cleared_at")
        )
