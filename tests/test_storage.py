"""Tests for folders, logs, stores and their maintenance jobs, using synthetic rows."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from postpulse.jobs import maintenance
from postpulse.jobs.backfill import backfill
from postpulse.jobs.kept_counts import HourlyCountStore
from postpulse.operators.upkeep import filter_date_range
from postpulse.schemas import STATUSES, TERMS
from postpulse.sources import logs, workspace
from postpulse.sources.folders import Folder
from postpulse.sources.logs import (
    AppendLog,
    SnapshotTable,
    UpsertTable,
    VersionedFolders,
)
from postpulse.sources.store import ParquetStore
from postpulse.sources.word_lists import build_starter_lexicon
from postpulse.streaming.counts import LiveItemCounts
from tests.support import (
    HOUR,
    UNKNOWN_TIME,
    assert_rows_equal,
    at,
    make_df,
    make_messages_df,
    ms,
    payload,
    get_physical_plan,
    make_result_tables,
    rows,
)

EDGE_CASE_ROWS = {
    "statuses": [
        (at(5), at(0.000001), " Mixed CASE 😀\t\n\0 ", "Neutral"),
        (at(5), UNKNOWN_TIME, "x" * 100_000, ""),
        *[(at(5), at(-30 * HOUR), None, None)] * 2,
    ],
    "hashtags": [(at(5), at(0), "it's")],
    "terms": [(at(5), at(0), ""), (at(9 * HOUR), at(0), None)],
    "summary": [(at(5), None), (at(5), 2**40)],
}


def assert_tables_equal(tables, expected):
    for name, actual in tables.items():
        assert_rows_equal(actual, expected.get(name, []))


def test_publish_is_atomic_and_does_not_overwrite(folder, tmp_path):
    def fail_midway(staging_dir):
        (staging_dir / "part").write_text("half")
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        (folder / "table").publish(fail_midway)
    assert list(tmp_path.iterdir()) == []
    assert (folder / "table").publish(
        lambda staging_dir: (staging_dir / "part").write_text("first")
    )
    assert not (folder / "table").publish(
        lambda staging_dir: (staging_dir / "part").write_text("second")
    )
    assert (folder / "table/part").read_text() == "first"


def test_caller_provided_folder_cannot_be_deleted(folder):
    with pytest.raises(PermissionError):
        folder.discard()
    assert folder.exists()


def test_workspace_uses_shared_folder_and_requires_it_configured_on_cluster(
    spark, monkeypatch
):
    output_file = workspace.materialize(spark.range(1)).inputFiles()[0]
    assert workspace.shared_folder(spark).path.removeprefix("file:") in output_file
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "postpulse.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.shared_folder(spark)


def test_working_storage_retains_only_latest_checkpoint_and_can_be_released(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: folder)
    (folder / "other-job").create()
    checkpointer = workspace.IterationCheckpointer()
    state = spark.range(3)
    for _ in range(3):
        state, metrics = checkpointer.advance(
            state.selectExpr("id * 2 AS id"), total=F.sum("id")
        )
    assert metrics == {"total": 24} and len((folder / folder.names()[1]).names()) == 1
    workspace.release_working_storage(spark)
    assert folder.names() == ["other-job"]


def test_version_retention_deletes_only_versions_from_current_run(folder):
    VersionedFolders(folder).add(lambda staging_dir: staging_dir.create())
    versions = VersionedFolders(folder, keep=2)
    for _ in range(4):
        versions.add(lambda staging_dir: staging_dir.create())
    assert [int(name[-1]) for name in folder.names()] == [0, 3, 4]
    assert [version.path[-1] for version in versions.superseded()] == ["0"]


def make_term_df(spark, index):
    return make_df(
        spark, TERMS, (at(index), at(index % 2 * 24 * HOUR), f"t{index}")
    ).coalesce(1)


def test_append_log_bounds_file_count_and_reads_rows_once_across_compactions_and_restarts(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(logs, "FOLD_EVERY", 3)
    monkeypatch.setattr(logs, "GRACE_PARTS", 1)
    consumer = LiveItemCounts(folder / "follower", "term")
    for batch_ids in (range(7), range(19)):
        log = AppendLog(folder / "terms", TERMS, "status_time")
        for batch_id in batch_ids:
            log.append(f"batch [{batch_id}]", make_term_df(spark, batch_id))
        consumer.run(log.read(streaming=True))
        assert_rows_equal(
            consumer.current().select("term", "freq"),
            [(f"t{batch_id}", 1) for batch_id in batch_ids],
        )
        assert_rows_equal(
            log.read().select("term"), [(f"t{batch_id}",) for batch_id in batch_ids]
        )
    assert len(log.read().inputFiles()) <= 5 and log.batches() == {
        f"batch [{batch_id}]" for batch_id in batch_ids
    }
    assert_rows_equal(
        log.read_with_days().groupBy("day").count(),
        [(None, 1), (date(2024, 3, 4), 9), (date(2024, 3, 5), 9)],
    )
    assert len(log.superseded()) == 3


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, folder, monkeypatch
):
    log = AppendLog(folder, TERMS, "status_time")
    original_move = Folder.move_if_free

    def fail_on_markers(source, target):
        if "_recent" in source.path:
            raise OSError("disk full")
        return original_move(source, target)

    for batch_id in range(3):
        log.append(f"batch {batch_id}", make_term_df(spark, batch_id))
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(Folder, "move_if_free", fail_on_markers)
            log.fold()
        assert log.read().count() == batch_id + 1
    log.fold()
    assert log.read().count() == 3 and not (folder / "_recent").names()


def test_compaction_skips_large_batch_already_partitioned_by_day(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(logs, "SETTLED_BYTES", 1)
    log = AppendLog(folder, TERMS, "status_time")
    for batch_id in range(2):
        log.append(
            f"batch {batch_id}", make_term_df(spark, batch_id), by_day=batch_id == 0
        )
        log.fold()
    assert sorted("tier=batch" in file for file in log.read().inputFiles()) == [
        False,
        True,
    ]


def test_replayed_batch_reads_same_previous_snapshot(spark, folder):
    snapshots = SnapshotTable(folder, "id bigint")
    for batch_id, value in [(0, 10), (1, 11), (1, 99)]:
        snapshots.write(batch_id, make_df(spark, "id bigint", (value,)))
    assert [rows(snapshots.before(batch_id)) for batch_id in range(3)] == [
        [],
        [(10,)],
        [(11,)],
    ]


def test_upsert_keeps_latest_row_across_compactions_and_replays(spark, folder):
    schema = "key string, value bigint"
    table = UpsertTable(folder, schema, ["key"], fold_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": None}, {"c": 3}, {}, {"c": 2}, {"d": 5}]
    ):
        for _ in range(2):
            table.upsert(batch_id, make_df(spark, schema, *changes.items()))
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert "batch-000000000000" not in folder.names()


def test_create_tables_rejects_schema_mismatch(folder):
    (folder / "terms/_columns.sql").write_text("word string")
    with pytest.raises(ValueError, match="other columns"):
        ParquetStore(folder).create_tables()


def test_repair_adds_only_missing_rows_and_is_idempotent(spark, folder, stop_words):
    rows_by_table = {
        "statuses": [(at(5), at(0), "the #go go", "Neutral")] * 2
        + [(at(9), at(0), None, None)],
        "hashtags": [
            (at(5), at(0), "GO"),
            (at(5), at(0), "surplus"),
            (at(5), at(0), None),
        ],
        "summary": [(at(9), 7)],
    }
    repaired_store = ParquetStore(folder / "once")
    added = maintenance.repair(
        make_result_tables(spark, **rows_by_table), stop_words, repaired_store
    )
    assert_rows_equal(
        added, [("hashtags", at(5), at(0), "go", 1), ("terms", at(5), at(0), "go", 4)]
    )
    rows_by_table["hashtags"].append((at(5), at(0), "go"))
    rows_by_table["terms"] = [(at(5), at(0), "go")] * 4
    rows_by_table["summary"].append((at(5), 2))
    rerun_store = ParquetStore(folder / "twice")
    assert maintenance.repair(repaired_store.read(), stop_words, rerun_store).isEmpty()
    assert_tables_equal(rerun_store.read(), rows_by_table)


def test_compaction_preserves_rows_limits_file_size_and_allows_appends(spark, folder):
    tables = make_result_tables(spark, **EDGE_CASE_ROWS)
    for _ in range(2):
        compacted = maintenance.compact(tables, folder / "days", rows_per_file=1)
    assert_tables_equal(compacted.read(), EDGE_CASE_ROWS)
    files_per_day = Counter(
        file.split("/")[-2] for file in compacted.read_table("statuses").inputFiles()
    )
    assert files_per_day == {
        "day=1970-01-01": 1,
        "day=2024-03-02": 2,
        "day=2024-03-04": 1,
    }
    with pytest.raises(RuntimeError, match="its source holds"):
        maintenance.compact(make_result_tables(spark), folder / "days")
    compacted.append_all("live", tables)
    filtered = filter_date_range(
        compacted.read_with_days(), date(2024, 3, 2), date(2024, 3, 2)
    ).statuses
    assert filtered.count() == 4 and "PartitionFilters: [(((day" in get_physical_plan(
        filtered
    )


def test_relabel_history_preserves_source_data_and_rejects_output_from_different_inputs(
    spark, folder, lexicon
):
    statuses = make_df(
        spark,
        STATUSES,
        *[(at(5), at(0), "good", None)] * 2,
        (at(5), at(0), None, "Mixed"),
    )
    for _ in range(2):
        assert_rows_equal(
            maintenance.relabel_history(statuses, lexicon, folder / "new"),
            [(at(5), at(0), "good", "Positive", "unknown")] * 2
            + [(at(5), at(0), None, "Mixed", "mixed")],
        )
    for case_statuses, case_lexicon in [
        (statuses, build_starter_lexicon(spark)),
        (statuses.distinct(), lexicon),
    ]:
        with pytest.raises(ValueError, match="choose a new folder"):
            maintenance.relabel_history(case_statuses, case_lexicon, folder / "new")


def test_duplicate_delivery_is_merged_once(spark, folder, lexicon):
    HourlyCountStore(folder).start_from(
        make_df(
            spark,
            STATUSES,
            (at(0), at(0), "", "POSITIVE"),
            (at(0), at(0), "", "Neutral"),
        )
    )
    messages = make_messages_df(spark, payload(1, "good"), payload(HOUR, "bad"), "ping")
    for delivery in ("monday", "tuesday", "monday"):
        HourlyCountStore(folder).merge(
            messages.withColumn("delivery", F.lit(delivery)), lexicon
        )
    assert_rows_equal(
        HourlyCountStore(folder).read(),
        [
            (ms(0), "positive", 1, 2, 3),
            (ms(0), "neutral", 1, 0, 1),
            (ms(HOUR), "negative", 0, 2, 2),
        ],
    )
