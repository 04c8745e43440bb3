"""End-to-end CLI tests, from raw message ingestion to dashboard queries."""

import re
from pathlib import Path

import pytest

from fleetwake.cli import main
from fleetwake.plain_sql import load_job_queries
from fleetwake.sources.lake import read_lake
from fleetwake.sources.tables import RAW_TOPIC_END, read_table
from fleetwake.sources.topics import FolderTopic
from fleetwake.streaming.clock import filter_arrived_by
from tests.comparing import assert_same_table, query, collect_rows
from tests.scenarios import JOBS


def test_ingest_state_serving_and_lake_maintenance_end_to_end(
    spark, scenarios, tmp_path, monkeypatch, capsys
):
    data_dir = scenarios.folders["sample"]
    for name, folder in {
        "RAW": "raw",
        "CLEAN": "clean_topic.parquet",
        "ALERTS": "alerts",
        "LAKE": "lake",
    }.items():
        monkeypatch.setenv(f"FLEETWAKE_{name}", f"{tmp_path}/{folder}")
    FolderTopic(f"{tmp_path}/raw").publish(
        filter_arrived_by(read_table(spark, data_dir, "raw_topic"), RAW_TOPIC_END)
    )

    main(["ingest", f"{tmp_path}/ingest", "--keep-progress"])
    main(
        ["progress", f"{tmp_path}/ingest", "--runs", "--output", f"{tmp_path}/progress"]
    )
    assert set(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/progress").select("run", "backlog")
        )
    ) == {(1, 0)}
    main(["keep-state", f"{tmp_path}/state"])
    main(
        [
            "fleet",
            f"{tmp_path}/state",
            "--as-of",
            RAW_TOPIC_END,
            "--output",
            f"{tmp_path}/fleet",
        ]
    )
    expected_without_revivals = query(data_dir, load_job_queries()["raw_to_fleet_view"])
    served_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/fleet").select(
            expected_without_revivals.schema.names
        )
    )
    assert len(expected_without_revivals) > 0 and all(
        row in served_rows for row in collect_rows(expected_without_revivals)
    )
    expected = JOBS["expiring_fleet_view_stream"](
        spark, str(tmp_path), as_of=RAW_TOPIC_END
    )
    assert_same_table(spark.read.parquet(f"{tmp_path}/fleet"), expected)

    main(
        [
            "alerts",
            f"{tmp_path}/state",
            "--as-of",
            RAW_TOPIC_END,
            "--take",
            "500",
            "--output",
            f"{tmp_path}/latest",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/latest").count() == 100

    main(["compact", f"{tmp_path}/lake", f"{tmp_path}/compacted"])
    main(
        [
            "replay",
            f"{tmp_path}/compacted",
            "2025-03-10",
            "2025-03-10",
            "--clean",
            f"{tmp_path}/replayed",
        ]
    )
    partition_df = read_lake(spark, f"{tmp_path}/lake").where(
        "event_date = '2025-03-10'"
    )
    assert (
        FolderTopic(f"{tmp_path}/replayed").read(spark).count()
        == partition_df.count()
        > 0
    )

    main(["compact", f"{tmp_path}/lake"])
    main(["retire", f"{tmp_path}/lake", "2025-03-10"])
    main(["hours", f"{tmp_path}/lake", "--output", f"{tmp_path}/hours"])
    (reported_count,) = (
        spark.read.parquet(f"{tmp_path}/hours")
        .selectExpr("sum(retired_rows + kept_rows)")
        .first()
    )
    assert (
        reported_count
        == read_lake(spark, f"{tmp_path}/compacted").count()
        > read_lake(spark, f"{tmp_path}/lake").count()
    )
    main(["leftovers", "home", f"{tmp_path}/state"])
    main(["leftovers", "lake", f"{tmp_path}/lake"])
    assert "event_date=2025-03-09" in capsys.readouterr().out


def test_watch_runs_multiple_streams_in_one_job_directory(spark, scenarios, tmp_path):
    raw_path = str(scenarios.folders["made_up"] / "raw_topic.parquet")
    main(["watch", str(tmp_path), "traffic", "chatty-rovers", "--raw", raw_path])
    assert {path.parent.name for path in tmp_path.glob("*/commits")} == {
        "traffic",
        "chatty_rovers",
    }
    main(
        [
            "show",
            str(tmp_path),
            "traffic",
            "--raw",
            raw_path,
            "--output",
            f"{tmp_path}/shown",
        ]
    )
    expected = query(
        scenarios.folders["made_up"], load_job_queries()["ingest_metrics_stream"]
    )
    assert_same_table(spark.read.parquet(f"{tmp_path}/shown"), expected)


def test_run_passes_settings_to_a_job(spark, scenarios, capsys):
    main(["run", "latest_alerts_view", str(scenarios.folders["sample"]), "takes=[3]"])
    assert capsys.readouterr().out.count("take_3") == 3


def test_invalid_arguments_exit_with_descriptive_errors(spark, tmp_path):
    with pytest.raises(SystemExit, match="no setting colour"):
        main(["run", "aqi_heatmap", str(tmp_path), "colour=red"])
    with pytest.raises(SystemExit, match="no job has run"):
        main(["fleet", str(tmp_path / "typo")])


def test_docs_list_every_job_with_its_docstring_summary():
    page = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    documented_jobs = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", page, re.MULTILINE))
    assert documented_jobs == {
        name: job.__doc__.splitlines()[0] for name, job in JOBS.items()
    }


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.split("(")[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(JOBS)
