"""Tests for streaming sink tables, topics, and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetwake.schemas import MESSAGE_SCHEMA
from fleetwake.sources import batch_table
from fleetwake.sources.batch_table import BatchTable, UpsertTable, sum_by_key
from fleetwake.sources.files import exists
from fleetwake.sources.tables import read_table_for_parsing
from fleetwake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    iter_send_batches,
    to_kafka,
    topic_at,
)
from fleetwake.streaming.ingest import resolve_direct_source
from fleetwake.workspace import (
    checkpoint_to_parquet,
    releasing_steps,
    get_shared_folder,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = "key int, amount bigint"


def _row(spark, key, amount):
    return spark.sql(f"SELECT {key} AS key, {amount}L AS amount")


def test_replayed_and_uncommitted_batches_add_no_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.commit(_row(spark, 1, 10), 0)
    table.commit(_row(spark, 1, 10), 0)
    _row(spark, 9, 99).write.parquet(str(tmp_path / "data" / "1_1_crashed"))
    (tmp_path / "commits" / ".left-by-another-tool").touch()
    table.commit(_row(spark, 2, 20), 1)
    assert_same_rows(collect_rows(table.read()), [(1, 10), (2, 20)])
    assert collect_rows(table.read(before=1)) == [(1, 10)]


def test_table_rejects_commit_after_stream_checkpoint_loss(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.commit(_row(spark, 1, 10), 4)
    with pytest.raises(ValueError, match="ahead of its stream"):
        table.commit(_row(spark, 1, 10), 0)


def test_compaction_preserves_contents_and_bounds_folder_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLDERS_PER_REWRITE", 2)
    monkeypatch.setattr(batch_table, "READER_GRACE_SECONDS", 0)
    table = BatchTable(spark, str(tmp_path), SCHEMA, sum_by_key("key"))
    table.seed(_row(spark, 0, 1000))
    for batch_id in range(11):
        table.commit(_row(spark, batch_id % 2, batch_id), batch_id)
    assert_same_rows(collect_rows(table.read()), [(0, 1030), (1, 25)])
    assert len(list((tmp_path / "data").iterdir())) == 3


def test_restarted_table_retains_files_from_previous_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "READER_GRACE_SECONDS", 0)
    BatchTable(spark, str(tmp_path), SCHEMA).replace(_row(spark, 1, 0), 0)
    previous_paths = set(tmp_path.rglob("*"))
    restarted_table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (1, 2, 3):
        restarted_table.replace(_row(spark, 1, batch_id), batch_id)
    assert collect_rows(restarted_table.read()) == [(1, 3)]
    assert previous_paths <= set(tmp_path.rglob("*"))
    assert [Path(folder) for folder in restarted_table.superseded_folders()] == list(
        tmp_path.glob("data/0_0_*")
    )


def test_sweep_is_visible_to_readers_but_ignored_by_next_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, sum_by_key("key"))
    table.commit(_row(spark, 1, 10), 0)
    table.sweep(lambda df: df.where("amount > 10"))
    assert table.read().isEmpty()
    table.commit(_row(spark, 1, 5), 1)
    assert collect_rows(table.read()) == [(1, 15)]


def test_upsert_replaces_only_matching_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, (key, amount) in enumerate([(1, 50), (2, 60), (1, 5)]):
        table.commit(_row(spark, key, amount), batch_id)
    assert_same_rows(collect_rows(table.read()), [(1, 5), (2, 60)])


def test_address_resolves_to_kafka_or_folder_topic():
    assert topic_at("kafka://a:9092,b:9092/events") == KafkaTopic(
        "events", "a:9092,b:9092"
    )
    assert topic_at("archive/events") == FolderTopic("archive/events")
    with pytest.raises(ValueError, match="names no topic"):
        topic_at("kafka://a:9092")


def test_kafka_stream_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    options = topic_at("kafka://a:9092/events?maxOffsetsPerTrigger=500").stream_options(
        spark
    )
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("events", "500")


def test_kafka_sink_requires_unsplit_source_partitions_or_sorting(spark):
    kafka_topic = topic_at("kafka://a:9092/events?maxRecordsPerPartition=9")
    folder_topic = FolderTopic("events")
    split_options = {"minPartitions", "maxRecordsPerPartition"}
    assert (
        split_options
        <= resolve_direct_source(kafka_topic, folder_topic).stream_options(spark).keys()
    )
    assert (
        not split_options
        & resolve_direct_source(kafka_topic, kafka_topic).stream_options(spark).keys()
    )
    assert resolve_direct_source(folder_topic, kafka_topic) is None


def test_hot_key_is_sent_in_order_preserving_batches(spark):
    order_exprs = (
        "timestamp_seconds(1) AS msg_time",
        "0L AS partition_id",
        "id * 7 % 50 AS msg_offset",
    )
    messages_df = spark.range(50).selectExpr(
        "binary(IF(id < 45, 'busy', 'quiet')) AS msg_key", *order_exprs
    )
    batch_offsets = [
        [row.msg_offset for row in batch_df.collect() if row.msg_key == b"busy"]
        for batch_df in iter_send_batches(messages_df, 20)
    ]
    assert list(map(len, batch_offsets)) == [20, 20, 5]
    assert sum(batch_offsets, []) == sorted(i * 7 % 50 for i in range(45))


def test_kafka_rows_round_trip_through_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT X'6B' AS key, X'76' AS value, 't' AS topic, 3 AS partition, 9L AS offset, now() timestamp"
    )
    assert (
        from_kafka(kafka_df).dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    )
    assert to_kafka(from_kafka(kafka_df)).first().asDict() == {
        "key": b"k",
        "value": b"v",
    }


def test_only_large_single_file_is_repartitioned_for_parsing(spark, scenarios):
    has_shuffle = {
        scenario: "Exchange"
        in get_physical_plan(
            read_table_for_parsing(spark, scenarios.folders[scenario], "raw_topic")
        )
        for scenario in ("large", "sample", "made_up")
    }
    assert has_shuffle == {"large": True, "sample": False, "made_up": False}


def test_checkpoints_are_written_to_configured_folder(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in checkpoint_to_parquet(spark.range(3)).inputFiles()
    )


def test_only_intermediate_checkpoints_are_deleted(spark):
    checkpoints = []

    @releasing_steps
    def double_ids(df):
        checkpoints.append(checkpoint_to_parquet(df.selectExpr("2 * id")))
        return checkpoints[0]

    input_df = checkpoint_to_parquet(spark.range(2))
    assert sorted(collect_rows(double_ids(input_df).union(input_df))) == [
        (0,),
        (0,),
        (1,),
        (2,),
    ]
    assert not any(exists(spark, path) for path in checkpoints[0].inputFiles())


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
