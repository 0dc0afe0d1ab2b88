"""Parquet tables with idempotent micro-batch writes.

Each batch publishes one folder under its own name, and existing folders are never overwritten. A table only deletes
superseded folders written by the same instance. Those from earlier runs are left in place and listed by ``superseded``.
"""

import json
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.times import utc_day
from postpulse.operators.frames import empty_dataframe
from postpulse.schemas import parse_column_types
from postpulse.session import with_batch_size_limit
from postpulse.sources.folders import Folder

ROWS_PER_FILE = 10_000_000

# Number of batches between log compactions, equivalent to 100 seconds of live streaming.
FOLD_EVERY = 20

# Compacted parts of at least this size justify the cost of opening them and are never rewritten.
SETTLED_BYTES = 256 * 1024 * 1024

# Number of superseded parts to retain for in-flight readers.
GRACE_PARTS = 16


def _force_evaluation(rows: DataFrame) -> None:
    """Run an already written batch through the noop sink, since streaming state only advances when it is evaluated."""
    rows.write.format("noop").mode("append").save()


def format_batch_name(batch_id: int) -> str:
    """Return a zero-padded folder name that sorts in batch ID order."""
    return f"batch-{batch_id:012d}"


class _LogManifest(NamedTuple):
    """A log's contents after ``folds`` compactions: its active ``parts`` and its uncompacted ``recent`` batches."""

    folds: int
    parts: list[str]
    recent: list[str]
    folded: list[str]


class AppendLog:
    """An append-only table that uses compaction to keep reads cheap as batches accumulate.

    Files are stored under ``tier=<tier>/part=<name>/day=<date>``, allowing a single scan with partition pruning by day.
    The ``batch`` tier is a journal of appends that streaming readers consume. Recent batches and smaller compacted
    parts are periodically compacted into one new part in the ``folded`` tier, along with a manifest of all active
    parts. The number of parts a reader opens grows with data size rather than with the number of batches.

    ``timestamp_col`` determines each row's day partition. ``sift`` can filter out rows during compaction.
    """

    # Spark reads this partition value as null. It holds all rows of a small batch, regardless of day.
    _ANY_DAY = "day=__HIVE_DEFAULT_PARTITION__"
    _JOURNAL, _FOLDED = "tier=batch", "tier=folded"

    def __init__(
        self,
        folder: Folder,
        schema: str,
        timestamp_col: str | None = None,
        sift: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.folder = folder
        self.schema = schema
        self.journal = folder / self._JOURNAL
        self._dated_by = timestamp_col
        self._sift = sift
        self._rows_per_file = rows_per_file
        # Each batch has an empty marker in one of these two folders, which avoids listing the journal.
        self._recent = folder / "_recent"
        self._done = folder / "_folded"
        self._written: dict[str, Folder] = {}

    @staticmethod
    def _part_name(batch_name: str) -> str:
        return f"part={quote(batch_name, safe='')}"

    def has(self, batch_name: str) -> bool:
        return any(
            (folder / self._part_name(batch_name)).exists()
            for folder in (self.journal, self._done)
        )

    def batches(self) -> set[str]:
        """Return the names of all batches ever appended."""
        return {
            unquote(name.removeprefix("part="))
            for name in self.journal.names() + self._done.names()
        }

    def append(self, batch_name: str, rows: DataFrame, by_day: bool = False) -> None:
        """Append a batch. Set ``by_day`` for large batches: it costs a shuffle now but avoids a rewrite later."""
        if self.has(batch_name):
            _force_evaluation(rows)
            return
        (self._recent / self._part_name(batch_name)).create()
        (self.journal / self._part_name(batch_name)).publish(
            lambda staging_dir: self._write(rows, staging_dir, by_day)
        )
        if len(self._recent.names()) >= FOLD_EVERY:
            self.fold()

    def _write(self, rows: DataFrame, part: Folder, by_day: bool) -> None:
        rows = rows.selectExpr(*parse_column_types(self.schema))
        if by_day and self._dated_by:
            # Rebalancing writes one file for a low-volume day and splits a high-volume day across tasks.
            writer = (
                rows.withColumn("day", utc_day(self._dated_by))
                .hint("rebalance", "day")
                .write.partitionBy("day")
            )
        else:
            writer = (rows.hint("rebalance") if by_day else rows).write
            part = part / self._ANY_DAY
        writer.option("maxRecordsPerFile", self._rows_per_file).parquet(part.path)

    def _fold_name(self, number: int) -> str:
        return f"{self._FOLDED}/part={number:012d}"

    def _folds(self) -> int:
        return max(
            (
                int(name.removeprefix("part="))
                for name in (self.folder / self._FOLDED).names()
            ),
            default=0,
        )

    def _contents(self) -> _LogManifest:
        n_compactions = self._folds()
        markers = self._recent.names()
        if self._folds() != n_compactions:
            return self._contents()
        manifest = {"parts": [], "batches": []}
        if n_compactions:
            manifest = json.loads(
                (
                    self.folder / self._fold_name(n_compactions) / "_contents.json"
                ).read_text()
            )
        recent = [
            name
            for name in markers
            if name not in manifest["batches"] and (self.journal / name).exists()
        ]
        return _LogManifest(
            n_compactions,
            manifest["parts"],
            recent,
            [name for name in markers if name in manifest["batches"]],
        )

    def fold(self) -> None:
        """Compact recent batches by day. If two writers compact concurrently, one commits and no data is lost."""
        manifest = self._contents()
        if manifest.recent:
            name = self._fold_name(manifest.folds + 1)
            to_keep, to_rewrite = self._choose(manifest)
            manifest_json = json.dumps(
                {
                    "parts": [*to_keep, name],
                    "batches": manifest.folded + manifest.recent,
                }
            )

            def write_compacted_part(staging_dir: Folder) -> None:
                self._write(
                    self._sift(self._scan(to_rewrite).drop("day")),
                    staging_dir,
                    by_day=True,
                )
                (staging_dir / "_contents.json").write_text(manifest_json)

            if (part := self.folder / name).publish(write_compacted_part):
                self._written[name] = part
        latest_manifest = self._contents()
        for marker in latest_manifest.folded:
            (self._recent / marker).move_if_free(self._done.create() / marker)
        for name in [
            name for name in self._written if name not in latest_manifest.parts
        ][:-GRACE_PARTS]:
            self._written.pop(name).discard()

    def _choose(self, manifest: _LogManifest) -> tuple[list[str], list[str]]:
        """Return the parts to keep and the parts to rewrite.

        To limit write amplification, a compacted part is only rewritten when the new data exceeds half its size.
        """
        to_keep = list(manifest.parts)
        to_rewrite = []
        rewrite_bytes = 0
        for name in manifest.recent:
            size = (self.journal / name).size_in_bytes()
            if (
                size >= SETTLED_BYTES
                and not (self.journal / name / self._ANY_DAY).exists()
            ):
                to_keep.insert(0, f"{self._JOURNAL}/{name}")
            else:
                to_rewrite.append(f"{self._JOURNAL}/{name}")
                rewrite_bytes += size
        while to_keep and (size := (self.folder / to_keep[-1]).size_in_bytes()) < min(
            2 * rewrite_bytes, SETTLED_BYTES
        ):
            to_rewrite.append(to_keep.pop())
            rewrite_bytes += size
        return to_keep, to_rewrite

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, tier string, part string, day date"
        if not parts:
            return empty_dataframe(spark, schema).drop("tier", "part")
        paths = [(self.folder / part).path for part in parts]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .drop("tier", "part")
        )

    def read_with_days(self) -> DataFrame:
        """Return all rows with the ``day`` partition column, which is null for small, uncompacted batches."""
        manifest = self._contents()
        return self._scan(
            manifest.parts + [f"{self._JOURNAL}/{name}" for name in manifest.recent]
        )

    def read(self, streaming: bool = False) -> DataFrame:
        """Return all rows, or a streaming DataFrame of appended rows if ``streaming`` is set."""
        if not streaming:
            return self.read_with_days().drop("day")
        reader = self.folder.spark.readStream.schema(self.schema).options(
            **with_batch_size_limit(self.folder.spark)
        )
        return reader.parquet(self.journal.create().path, recursiveFileLookup=True)

    def superseded(self) -> list[Folder]:
        """Return the compacted parts replaced by a later compaction, which new readers will not open."""
        manifest = self._contents()
        names = [
            f"{self._FOLDED}/{name}" for name in (self.folder / self._FOLDED).names()
        ]
        latest_part = self._fold_name(manifest.folds)
        return [
            self.folder / name
            for name in names
            if name < latest_part and name not in manifest.parts
        ]


class VersionedFolders:
    """Numbered version folders, where the latest is current. An instance retains the last ``keep`` that it wrote."""

    def __init__(self, folder: Folder, keep: int = GRACE_PARTS):
        self._folder = folder
        self._keep = max(keep, 2)
        self._written: deque[Folder] = deque()

    def newest(self, before: int | None = None) -> Folder | None:
        # Batch IDs are almost always consecutive, so try the previous ID first to avoid listing the folder.
        if (
            before
            and (previous := self._folder / format_batch_name(before - 1)).exists()
        ):
            return previous
        names = [
            name
            for name in self._folder.names()
            if before is None or name < format_batch_name(before)
        ]
        return self._folder / names[-1] if names else None

    def add(
        self, write_fn: Callable[[Folder], object], number: int | None = None
    ) -> Folder | None:
        """Publish version ``number``, or the next version by default. Return None if it already exists."""
        if number is None:
            number = max(
                (int(name.rpartition("-")[2]) + 1 for name in self._folder.names()),
                default=0,
            )
        version = self._folder / format_batch_name(number)
        if not version.publish(write_fn):
            return None
        self._written.append(version)
        if len(self._written) > self._keep:
            self._written.popleft().discard()
        return version

    def superseded(self) -> list[Folder]:
        """Return all but the last ``keep`` versions, regardless of which instance wrote them."""
        return [self._folder / name for name in self._folder.names()[: -self._keep]]


class _ParquetDataset:
    """A folder of Parquet subfolders that share a declared schema."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def _writer(self, rows: DataFrame) -> Callable[[Folder], None]:
        return lambda staging_dir: rows.selectExpr(
            *parse_column_types(self.schema)
        ).write.parquet(staging_dir.path)

    def _read(self, parts: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not parts:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*[part.path for part in parts])


class SnapshotTable(_ParquetDataset):
    """A small table that each batch replaces with a full snapshot."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema)
        self._versions = VersionedFolders(folder)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        if not self._versions.add(self._writer(rows), batch_id):
            _force_evaluation(rows)

    def before(self, batch_id: int | None) -> DataFrame:
        """Return the latest snapshot before ``batch_id``, even when that batch is being replayed."""
        version = self._versions.newest(before=batch_id)
        return self._read([version] if version else [])

    def read(self) -> DataFrame:
        return self.before(None)

    def superseded(self) -> list[Folder]:
        return self._versions.superseded()


class UpsertTable(_ParquetDataset):
    """A merge-on-read table of any size. Batches write only changed rows, and reads return the latest row per key.

    After ``fold_every`` batches, the changes are compacted into a full snapshot to keep reads cheap.
    """

    _FULL = "-full"

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], fold_every: int = 100
    ):
        super().__init__(folder, schema)
        self._keys = list(keys)
        self._fold_every = fold_every
        self._written: dict[str, Folder] = {}

    def _current_parts(self) -> list[str]:
        names = self.folder.names()
        start = max(
            (i for i, name in enumerate(names) if name.endswith(self._FULL)), default=0
        )
        return names[start:]

    def _add(self, name: str, rows: DataFrame) -> None:
        part = self.folder / name
        if part.publish(self._writer(rows)):
            self._written[name] = part
        else:
            _force_evaluation(rows)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        self._add(format_batch_name(batch_id), rows)
        parts = self._current_parts()
        if len(parts) > self._fold_every:
            self._add(format_batch_name(batch_id) + self._FULL, self.read())
            # Retain the parts just compacted until the next compaction, as in-flight readers may still need them.
            for name in [name for name in self._written if name < parts[0]]:
                self._written.pop(name).discard()

    def read(self) -> DataFrame:
        parts = self._current_parts()
        df = self._read([self.folder / name for name in parts])
        if len(parts) < 2:
            return df
        batch_id = F.expr(
            "bigint(left(substring_index(_metadata.file_path, '/batch-', -1), 12))"
        )
        value_cols = [column for column in df.columns if column not in self._keys]
        latest_values = [
            F.max_by(column, "_batch").alias(column) for column in value_cols
        ]
        return (
            df.withColumn("_batch", batch_id)
            .groupBy(*self._keys)
            .agg(*latest_values)
            .select(*df.columns)
        )

    def superseded(self) -> list[Folder]:
        """Return the parts older than the latest full snapshot."""
        current_parts = self._current_parts()
        return [
            self.folder / name
            for name in self.folder.names()
            if current_parts and name < current_parts[0]
        ]
