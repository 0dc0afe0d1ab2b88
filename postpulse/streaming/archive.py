"""A deduplicated post archive, updated from the raw feed, that excludes posts deleted by the provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.operators.feed import extract_archive_events
from postpulse.schemas import POSTS
from postpulse.sources.folders import Folder
from postpulse.sources.logs import AppendLog, format_batch_name
from postpulse.sources.workspace import materialize_with_metrics, scratch_folder
from postpulse.streaming.job import StreamJob


class PostArchive(StreamJob):
    """Archives a stream of feed lines, which must have a ``line_id``. Deduplication keeps each post's earliest line.

    A batch never rewrites the archive. It appends new posts and records removals in a small tombstone log, which
    is applied on every read and also prevents deleted posts from being reinserted. Compaction permanently drops
    the tombstoned rows. The streaming query itself is stateless.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        # A tombstone applies to copies of a post after ``after_line``, or to all copies if that is null.
        self._removals = AppendLog(
            folder / "removals", "removed_id bigint, after_line bigint"
        )
        self._posts = AppendLog(
            folder / "posts", f"{POSTS}, line_id bigint", sift=self._without_removed
        )

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"posts": stream_df.writeStream.foreachBatch(self._write_batch)}

    def _without_removed(self, posts_df: DataFrame) -> DataFrame:
        is_removed = F.expr(
            "post_id = removed_id AND (after_line IS NULL OR line_id > after_line)"
        )
        return posts_df.join(self._removals.read(), is_removed, "left_anti")

    def _write_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        dedup_expr = F.expr(
            "min_by(struct(*), struct(NOT is_deleted, line_id)) AS event"
        )
        events_df = (
            extract_archive_events(lines_df.select("line_id", "payload"))
            .groupBy("post_id")
            .agg(dedup_expr)
            .select("event.*")
        )
        live_id = F.expr("if(is_deleted, NULL, post_id)")
        with scratch_folder(self.folder.spark) as scratch:
            events_df, id_range = materialize_with_metrics(
                events_df, scratch, least=F.min(live_id), greatest=F.max(live_id)
            )
            # IDs increase over time, so this reads only two columns of the latest archive files and skips the rest.
            existing_df = self._posts.read().filter(
                F.col("post_id").between(id_range["least"], id_range["greatest"])
            )
            first_lines_df = (
                existing_df.join(events_df, "post_id", "left_semi")
                .groupBy("post_id")
                .agg(F.min("line_id"))
            )
            joined_df = events_df.join(
                first_lines_df.toDF("post_id", "known_line"), "post_id", "left"
            )
            tombstones_df = joined_df.filter(
                "is_deleted OR line_id < known_line"
            ).selectExpr(
                "post_id AS removed_id", "if(is_deleted, NULL, line_id) AS after_line"
            )
            self._removals.append(format_batch_name(batch_id), tombstones_df)
            new_posts_df = joined_df.filter(
                "NOT is_deleted AND (known_line IS NULL OR line_id < known_line)"
            )
            self._posts.append(
                format_batch_name(batch_id), self._without_removed(new_posts_df)
            )

    def current(self) -> DataFrame:
        """Return the archive as of the last completed batch, with the ``posts`` table schema."""
        return self._without_removed(self._posts.read()).drop("line_id")
