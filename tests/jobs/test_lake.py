"""Check that write jobs produce complete tables, are safe to rerun and do not modify their inputs."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetwake.functions.times import utc_date
from fleetwake.plans.lake import repair
from fleetwake.plans.lake.backfill import append_backlog
from fleetwake.plans.lake.compaction import (
    SnapshotInventory,
    compact,
    compact_in_place,
    build_compaction_report,
    build_inventory,
)
from fleetwake.plans.lake.inspection import scan_area
from fleetwake.plans.lake.repair import deduplicate_lake, repartition_by_utc_date
from fleetwake.plans.lake.retention import build_hourly_report, retire
from fleetwake.plans.quality.validation import split_by_validity
from fleetwake.plans.serving.state import write_merged_store
from fleetwake.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from fleetwake.sources.lake import (
    FILE_ID,
    Lake,
    partition_date_between,
    read_lake,
    write_lake,
)
from fleetwake.sources.messages import parse_raw_events, rover_reports
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import FolderTopic
from fleetwake.streaming.ingest import export_to_lake
from fleetwake.streaming.job import StreamJob
from fleetwake.workspace import checkpoint_to_parquet
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    records,
    collect_rows,
)


@pytest.fixture
def table(awkward, scenarios):
    return lambda name: read_table(awkward, scenarios.folders["made_up"], name)


@pytest.fixture
def lake_path(table, tmp_path):
    """Write the synthetic lake as small files partitioned by date and return its path."""
    path = str(tmp_path / "lake")
    table("telemetry_lake").write.partitionBy("event_date").option(
        "maxRecordsPerFile", 100
    ).parquet(path)
    return path


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, lake_path, tmp_path
):
    target = str(tmp_path / "compacted")
    compact(spark, lake_path, target)
    assert_same_table(read_lake(spark, target), read_lake(spark, lake_path))
    report = records(build_compaction_report(spark, lake_path, target))
    assert {row.files_after for row in report} == {1}
    assert max(row.files_before for row in report) > 4
    assert None in {row.event_date for row in report}


def test_compaction_splits_large_partitions_without_increasing_file_count(
    spark, lake_path, tmp_path
):
    target = str(tmp_path / "compacted")
    compact(spark, lake_path, target, target_file_bytes=40_000)
    report = records(build_compaction_report(spark, lake_path, target))
    assert all(1 <= row.files_after <= row.files_before for row in report)
    assert any(1 < row.files_after < row.files_before for row in report)
    assert sum(row.records for row in report) == read_lake(spark, lake_path).count()


def _write_single_partition_lake(spark, path, rows_per_file):
    """Write a lake with one file per entry in ``rows_per_file``, using hashes as synthetic ``json_text`` values."""
    empty_df = spark.createDataFrame([], LAKE_SCHEMA)
    for file_index, row_count in enumerate(rows_per_file):
        df = spark.range(row_count, numPartitions=1).selectExpr(
            f"concat('{file_index}-', id) AS event_id",
            "sha2(event_id, 512) AS json_text",
            "DATE '2025-03-05' AS event_date",
        )
        write_lake(
            df.unionByName(empty_df.limit(0), allowMissingColumns=True),
            str(path),
            append=True,
        )
    return Lake(spark, str(path))


@pytest.mark.parametrize("in_place", [True, False])
def test_compaction_task_input_does_not_exceed_target_size(spark, tmp_path, in_place):
    lake = _write_single_partition_lake(spark, tmp_path / "lake", [1000] * 6 + [5] * 12)
    target_bytes = 340_000
    source_df = lake.snapshot().rows(with_files=True)
    if in_place:
        compact_in_place(lake, target_file_bytes=target_bytes)
    else:
        compact(
            spark, lake.path, str(tmp_path / "archive"), target_file_bytes=target_bytes
        )
        lake = Lake(spark, str(tmp_path / "archive"))
    compacted_df = (
        lake.snapshot().rows(with_files=True).selectExpr("event_id", "file AS written")
    )
    file_lineage_df = (
        compacted_df.join(source_df, "event_id")
        .select("written", "file", "file_size")
        .distinct()
    )
    bytes_read = [
        total
        for _, total in collect_rows(
            file_lineage_df.groupBy("written").sum("file_size")
        )
    ]
    assert (
        target_bytes / 2 < min(bytes_read) <= max(bytes_read) <= target_bytes
    ), bytes_read
    assert len(bytes_read) == 3
    assert_same_table(lake.snapshot().rows(), source_df.select(LAKE_COLUMNS))
    assert not list(tmp_path.rglob("_staging-*"))


@pytest.mark.parametrize("small_files, files_after", [(0, 1), (3, 4)])
def test_compaction_splits_oversized_file_without_increasing_file_count(
    spark, tmp_path, small_files, files_after
):
    session = spark.newSession()
    archive_path = str(tmp_path / "archive")
    session.conf.set("parquet.block.size", "20000")
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    lake = _write_single_partition_lake(
        session, tmp_path / "lake", [5000] + [5] * small_files
    )
    compact(session, lake.path, archive_path, target_file_bytes=100_000)
    assert [
        row.files_after
        for row in records(build_compaction_report(session, lake.path, archive_path))
    ] == [files_after]
    assert_same_table(read_lake(session, archive_path), read_lake(session, lake.path))


def test_compaction_resumes_with_missing_partitions_and_includes_late_rows(
    spark, lake_path, tmp_path
):
    target = tmp_path / "archive"
    compact(
        spark,
        lake_path,
        str(target),
        partition_date_between("2025-03-05", "2025-03-06"),
    )
    archived_files = set(target.rglob("*.parquet"))
    assert {path.parent.name for path in archived_files} == {
        "event_date=2025-03-05",
        "event_date=2025-03-06",
    }
    read_lake(spark, lake_path).write.parquet(str(target / "_staging-of-a-crashed-run"))
    compact(spark, lake_path, str(target))
    assert archived_files < set(target.rglob("*.parquet"))
    assert_same_table(read_lake(spark, str(target)), read_lake(spark, lake_path))

    write_lake(read_lake(spark, str(target)).limit(1), lake_path, append=True)
    for _ in range(2):
        compact(spark, lake_path, str(target))
        assert_same_table(read_lake(spark, str(target)), read_lake(spark, lake_path))


def test_in_place_compaction_includes_late_rows_and_keeps_original_files(
    spark, table, lake_path
):
    lake = Lake(spark, lake_path)
    lake_df = table("telemetry_lake")
    original_files = set(Path(lake_path).rglob("*.parquet"))
    compact_in_place(lake)
    late_df = lake_df.where("event_date IS NULL OR sequence_no = 3")
    write_lake(late_df, lake_path, append=True)
    for _ in range(2):
        compact_in_place(lake)
    assert_same_table(read_lake(spark, lake_path), lake_df.union(late_df))
    assert {row.files for row in records(build_inventory(lake))} == {1}
    assert len(lake.snapshot().revisions) == 2
    lake.discard_replaced()
    assert original_files < set(Path(lake_path).rglob("*.parquet"))


def test_compaction_does_not_open_skipped_files(spark, tmp_path):
    lake = _write_single_partition_lake(spark, tmp_path / "a lake", [5, 5])
    skipped_file = Path(lake.path, "event_date=2025-03-06", "lone.parquet")
    skipped_file.parent.mkdir()
    # Deliberately invalid Parquet, so any attempt to read it fails.
    skipped_file.write_text("not to be read")
    compact_in_place(lake)
    assert len(lake.snapshot().replaced) == 2
    assert sorted(row.event_date.day for row in records(lake.snapshot().listing())) == [
        5,
        6,
    ]


def test_empty_files_are_not_counted_and_do_not_mask_late_rows(spark, tmp_path):
    lake = _write_single_partition_lake(spark, tmp_path / "lake", [5])
    archive_path = str(tmp_path / "archive")
    df = lake.snapshot().rows().drop("event_date")
    for day in ("2025-03-05", "2025-03-06", "2025-03-06"):
        df.limit(0).write.mode("append").parquet(f"{lake.path}/event_date={day}")
    compact(spark, lake.path, archive_path)
    compact_in_place(lake)
    for compacted_lake in (lake, Lake(spark, archive_path)):
        assert collect_rows(
            build_inventory(compacted_lake).select("event_date", "records", "files")
        ) == [(date(2025, 3, 5), 5, 1)]
    df.write.mode("append").parquet(f"{lake.path}/event_date=2025-03-06")
    compact(spark, lake.path, archive_path)
    assert_same_table(read_lake(spark, archive_path), read_lake(spark, lake.path))


def test_inventory_updates_incrementally_unless_files_were_replaced(
    spark, table, lake_path
):
    lake = Lake(spark, lake_path)
    previous_inventory = SnapshotInventory(
        lake.snapshot(), checkpoint_to_parquet(build_inventory(lake))
    )
    append_backlog(lake_path, table("raw_topic"))
    updated_df = build_inventory(lake, previous_inventory)
    assert not set(updated_df.inputFiles()) & set(
        previous_inventory.snapshot.rows().inputFiles()
    )
    assert_same_table(updated_df, build_inventory(lake))
    compact_in_place(lake)
    assert_same_table(build_inventory(lake, previous_inventory), build_inventory(lake))


def test_inventory_handles_nulls_duplicates_and_empty_commits(spark, tmp_path):
    lake, inventory, day = Lake(spark, str(tmp_path)), None, date(2025, 3, 5)
    null_date_row = {"event_id": "a", "json_text": "é"}
    null_json_row = {"event_id": "a", "event_date": day}
    batches = [
        ([], []),
        (
            [null_date_row, null_date_row, null_json_row],
            [(None, 2, 4, None, 1), (day, 1, None, None, 1)],
        ),
        ([], [(None, 2, 4, None, 1), (day, 1, None, None, 1)]),
        (
            [null_date_row, null_json_row | {"json_text": ""}],
            [(None, 3, 6, None, 2), (day, 2, 0, None, 2)],
        ),
    ]
    for batch_id, (new_rows, expected) in enumerate(batches):
        lake.commit(
            spark.createDataFrame(new_rows, LAKE_SCHEMA).coalesce(1), f"part-{batch_id}"
        )
        inventory = SnapshotInventory(
            lake.snapshot(), checkpoint_to_parquet(build_inventory(lake, inventory))
        )
        assert_same_rows(collect_rows(inventory.totals), expected)
        compact_in_place(lake)
    assert {row.files for row in records(build_inventory(lake, inventory))} == {1}


def test_failed_or_conflicting_revision_leaves_lake_unchanged(spark, table, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake"))
    for _ in range(2):
        lake.commit(table("telemetry_lake"), "history")
    base_snapshot = lake.snapshot()
    with pytest.raises(RuntimeError), lake.revising(
        base_snapshot, replaced=base_snapshot
    ) as revision_dir:
        write_lake(base_snapshot.rows().limit(1), revision_dir)
        raise RuntimeError
    retire(lake, "2025-03-06")
    expected = read_lake(spark, lake.path).toArrow()
    with pytest.raises(FileExistsError), lake.revising(
        base_snapshot, replaced=base_snapshot
    ):
        pass
    assert_same_table(read_lake(spark, lake.path), expected)
    assert (
        sum(
            row.retired_rows + row.kept_rows
            for row in records(build_hourly_report(lake))
        )
        == base_snapshot.rows().count()
    )


def test_retention_removes_expired_rows_but_preserves_hourly_report(
    awkward, table, tmp_path
):
    lake = Lake(awkward, str(tmp_path))
    lake_df = table("telemetry_lake")
    lake.commit(lake_df, "history")
    report_columns = [
        "rover_id",
        "hour_start",
        "retired_rows + kept_rows AS records",
        "mean_aqi",
        "max_aqi",
        "min_battery",
    ]
    original_report = build_hourly_report(lake).selectExpr(*report_columns).toArrow()
    for cutoff in ("2025-03-06", "2025-03-07", "2025-03-07"):
        retire(lake, cutoff)
    lake.discard_replaced()
    retained_df = lake_df.where(
        F.coalesce("event_date", utc_date("kafka_timestamp")) >= "2025-03-07"
    )
    assert_same_table(read_lake(awkward, lake.path), retained_df)
    assert_same_table(
        build_hourly_report(lake).selectExpr(*report_columns), original_report
    )
    assert not list(tmp_path.rglob("event_date=2025-03-06/*.parquet"))


def test_repartition_by_utc_date_changes_only_dates_and_is_idempotent(
    awkward, table, tmp_path
):
    lake_df = table("telemetry_lake")
    assert any(
        row.moved
        for row in records(repartition_by_utc_date(lake_df, str(tmp_path / "once")))
    )
    repaired_df = read_lake(awkward, str(tmp_path / "once"))
    assert_same_table(repaired_df.drop("event_date"), lake_df.drop("event_date"))
    assert not any(
        row.moved
        for row in records(
            repartition_by_utc_date(repaired_df, str(tmp_path / "twice"))
        )
    )


def test_failed_rewrite_leaves_no_output_and_can_be_retried(table, tmp_path):
    lake_df = table("telemetry_lake")
    target = str(tmp_path / "deduplicated")
    with pytest.raises(PySparkException, match="disk on fire"):
        deduplicate_lake(
            lake_df.withColumn(
                "event_type", F.raise_error("disk on fire").cast("string")
            ),
            target,
        )
    assert list(tmp_path.iterdir()) == []
    deduplicated_df = deduplicate_lake(lake_df, target).select(LAKE_COLUMNS)
    assert set(collect_rows(deduplicated_df)) < set(collect_rows(lake_df))
    with pytest.raises(FileExistsError):
        deduplicate_lake(lake_df, target)


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_deduplication_result_is_unchanged_when_duplicates_exceed_broadcast_limit(
    table, tmp_path, broadcast_bytes
):
    lake_df = table("telemetry_lake")
    shuffled_df = deduplicate_lake(lake_df, str(tmp_path / "shuffled"), broadcast_bytes)
    assert_same_table(
        shuffled_df, deduplicate_lake(lake_df, str(tmp_path / "broadcast"))
    )


def test_file_groups_are_scanned_separately_and_joined_without_shuffle(
    spark, lake_path
):
    lake_df = read_lake(spark, lake_path)
    scanned_files = []
    for group_df, duplicates_df in repair._iter_file_groups(
        lake_df.withColumn("file", F.expr(FILE_ID)), 2000
    ):
        unique_df = group_df.join(
            duplicates_df, F.xxhash64("event_id") == F.col("hash"), "left_anti"
        )
        assert "SortMergeJoin" not in get_physical_plan(unique_df)
        scanned_files.append(
            group_df._jdf.queryExecution()
            .sparkPlan()
            .collectLeaves()
            .head()
            .selectedPartitions()
        )
    assert len(scanned_files) > 1 and sum(
        files.totalNumberOfFiles() for files in scanned_files
    ) == len(lake_df.inputFiles())


def test_append_backlog_is_idempotent(awkward, table, lake_path):
    backlog_df = table("raw_topic")
    existing_ids = collect_rows(read_lake(awkward, lake_path).select("event_id"))
    new_ids = set(collect_rows(parse_raw_events(backlog_df).select("event_id"))) - set(
        existing_ids
    )
    for _ in range(2):
        append_backlog(lake_path, backlog_df)
        assert sorted(
            collect_rows(read_lake(awkward, lake_path).select("event_id"))
        ) == sorted([*existing_ids, *new_ids])


def test_stream_resumes_after_backfill_and_compaction(awkward, table, tmp_path):
    lake = Lake(awkward, str(tmp_path / "lake"))
    topic = FolderTopic(str(tmp_path / "topic"))
    first_df, backlog_df, last_df = (
        table("raw_topic").where(f"partition_id = {partition_id}")
        for partition_id in range(3)
    )

    def publish_and_ingest(messages_df):
        topic.publish(messages_df)
        with StreamJob(awkward, str(tmp_path / "home")) as job:
            export_to_lake(job, parse_raw_events(topic.read_stream(awkward)), lake.path)

    publish_and_ingest(first_df)
    append_backlog(lake.path, backlog_df)
    compact_in_place(lake)
    publish_and_ingest(last_df)
    first_ids, backlog_ids, last_ids = (
        collect_rows(parse_raw_events(df).select("event_id"))
        for df in (first_df, backlog_df, last_df)
    )
    expected = [*first_ids, *set(backlog_ids) - set(first_ids), *last_ids]
    assert sorted(
        collect_rows(read_lake(awkward, lake.path).select("event_id"))
    ) == sorted(expected)


def test_union_of_valid_and_quarantined_rows_equals_input(awkward, table, tmp_path):
    quarantined_df = split_by_validity(table("telemetry_lake"), str(tmp_path / "split"))
    valid_df = read_lake(awkward, str(tmp_path / "split" / "verdict=valid"))
    assert_same_table(
        valid_df.unionByName(quarantined_df.drop("broken_rules")),
        table("telemetry_lake"),
    )


def test_state_merge_preserves_other_entries_and_is_idempotent(
    awkward, table, tmp_path
):
    store_df = table("state_store")
    active_df = table("active_rovers")
    messages_df = table("clean_topic")
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    actions = {
        row.store_key: row.action
        for row in records(
            write_merged_store(store_df, active_df, messages_df, first_path)
        )
    }
    merged_store_df, merged_active_df = (
        read_table(awkward, first_path, name)
        for name in ("state_store", "active_rovers")
    )
    assert {
        row
        for row in collect_rows(store_df)
        if actions[row[0]] in ("kept", "untouched")
    } <= set(collect_rows(merged_store_df))
    reporting_rovers = {row.rover_id for row in records(rover_reports(messages_df))}
    upserted_rovers = {
        (rover,)
        for rover in reporting_rovers
        if actions[f"fleet:rover:{rover}:latest"] != "kept"
    }
    assert sorted(collect_rows(merged_active_df)) == sorted(
        set(collect_rows(active_df)) | upserted_rovers
    )

    rerun_df = write_merged_store(
        merged_store_df, merged_active_df, messages_df, second_path
    )
    assert {row.action for row in records(rerun_df)} == {"kept", "untouched"}
    assert_same_table(read_table(awkward, second_path, "state_store"), merged_store_df)


def test_scan_area_prunes_partitions_and_columns(spark, lake_path):
    plan = get_physical_plan(
        scan_area(read_lake(spark, lake_path), date(2025, 3, 7), "2025-03-08")
    )
    details = dict(line.split(": ", 1) for line in plan.splitlines() if ": " in line)
    assert "2025-03-07" in details["PartitionFilters"]
    assert "GreaterThanOrEqual(latitude,52.1697)" in details["PushedFilters"]
    assert "json_text" not in details["ReadSchema"]
