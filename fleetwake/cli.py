"""Run the fleet's streaming jobs, query their results, maintain the lake, or run any job on a data directory."""

import argparse
import json
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetwake import catalog
from fleetwake.functions.rules import LIFETIME_SECONDS, STALE_AFTER_SECONDS
from fleetwake.plans.lake.backfill import append_backlog
from fleetwake.plans.lake.compaction import compact, compact_in_place
from fleetwake.plans.lake.replay import replay
from fleetwake.plans.lake.retention import build_hourly_report, retire
from fleetwake.session import build_local_session, build_session
from fleetwake.sources import files
from fleetwake.sources.lake import Lake, partition_date_between, read_lake
from fleetwake.sources.topics import ALERT_TOPIC, CLEAN_TOPIC, RAW_TOPIC, topic_at
from fleetwake.streaming import (
    changes,
    cooldown,
    dedup,
    enrichment,
    expiry,
    sessions,
    silence,
    traffic,
    windows,
)
from fleetwake.streaming.ingest import start_ingest
from fleetwake.streaming.job import JobReader, StreamJob
from fleetwake.streaming.monitor import (
    positions,
    build_progress_report,
    record_run,
    read_run_history,
)
from fleetwake.streaming.read_model import FleetState, RecentAlerts, start_read_model

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

TOPICS = {"raw": RAW_TOPIC, "clean": CLEAN_TOPIC, "alerts": ALERT_TOPIC}

# Streaming jobs available to ``watch``, as name -> (start function, *input topics).
STREAMING_JOBS = {
    "dedup": (dedup.deduplicate_events, "raw"),
    "traffic": (traffic.keep_traffic_counters, "raw"),
    "chatty-rovers": (traffic.spot_chatty_rovers, "raw"),
    "expiring-state": (expiry.keep_expiring_state, "clean"),
    "silences": (silence.watch_for_silence, "clean"),
    "status-changes": (changes.feed_status_changes, "clean"),
    "jumps": (changes.flag_impossible_jumps, "clean"),
    "sessions": (sessions.keep_sessions, "clean"),
    "cell-windows": (windows.keep_cell_windows, "clean"),
    "notices": (cooldown.send_notices, "alerts"),
    "alert-rates": (windows.keep_alert_rates, "alerts"),
    "enrichment": (enrichment.enrich_alerts, "alerts", "clean"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--output``, or show the first rows if no output path is given."""
    options = _build_parser().parse_args(argv)
    if options.name == "list":
        for name, job in catalog.jobs().items():
            print(
                f"{name}({', '.join(catalog.get_job_defaults(job))})\n    {job.__doc__.splitlines()[0]}"
            )
        return
    spark = (
        build_local_session(options.cores)
        if options.cores
        else build_session(f"fleetwake {options.name}")
    )
    result = options.command(spark, options)
    if result is None:
        return
    if options.output:
        result.write.format(options.format).save(options.output)
    else:
        result.show(options.rows, truncate=False)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest raw telemetry, producing clean events, lake rows and alerts."""
    keep_progress = options.keep_progress or bool(options.report)
    with StreamJob(spark, options.home, options.every) as job:
        start_ingest(
            job, options.raw, options.clean, options.alerts, options.lake, keep_progress
        )
        while options.report and not job.wait(options.report):
            build_progress_report(job, options.raw).show(truncate=False)
    if keep_progress:
        record_run(job, options.raw)


def _progress(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show each sink's totals, position and backlog from the ingest job's home directory."""
    reader = _create_reader(spark, options.home)
    return read_run_history(reader) if options.runs else positions(reader, options.raw)


def _maintain_state(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain the read model: rover states, the active set, recent alerts and alerts by id."""
    with StreamJob(spark, options.home, options.every) as job:
        model = start_read_model(
            job, options.clean, options.alerts, options.lifetime, forget_expired=True
        )
        while options.every and not job.wait(options.lifetime):
            model.evict(datetime.now(timezone.utc))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected streaming jobs concurrently, storing their tables in the job home directory."""
    with StreamJob(spark, options.home, options.every, options.settle) as job:
        for name in options.streams:
            _start_streaming_job(job, name, options)


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read a stream's current results from the watch job's home directory."""
    return _start_streaming_job(
        _create_reader(spark, options.home), options.stream, options
    ).read()


def _read_fleet_view(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read the fleet view from the keep-state job's home directory."""
    return (
        FleetState(_create_reader(spark, options.home))
        .view(options.as_of, options.stale_after)
        .orderBy("rover_id")
    )


def _alerts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read the latest alerts from the keep-state job's home directory."""
    return (
        RecentAlerts(_create_reader(spark, options.home))
        .view(options.as_of, options.take)
        .orderBy("list_position")
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay a date range from the lake to the clean topic."""
    replay(read_lake(spark, options.lake), *options.dates, options.clean)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the lake with missing events from the raw topic."""
    append_backlog(options.lake, options.raw.read(spark))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the whole lake or a date range into fewer, larger files, either in place or as an archive copy."""
    partition_filter = (
        partition_date_between(*options.dates) if options.dates else "true"
    )
    if options.target:
        compact(spark, options.lake, options.target, partition_filter)
    else:
        compact_in_place(Lake(spark, options.lake), partition_filter)


def _roll_up_lake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll up lake rows before the cutoff date into hourly summaries."""
    retire(Lake(spark, options.lake), options.cutoff)


def _report_hourly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build an hourly report per rover from the lake's rollups and remaining detail rows."""
    return build_hourly_report(Lake(spark, options.lake))


def _list_obsolete_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """List paths that can be deleted: a lake's replaced files or a job's superseded table directories."""
    if options.kind == "lake":
        print(*Lake(spark, options.folder).snapshot().replaced.values(), sep="\n")
    else:
        print(*_create_reader(spark, options.folder).superseded_folders(), sep="\n")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on a data directory."""
    job = catalog.jobs()[options.job]
    settings = dict(options.settings)
    if unknown := settings.keys() - catalog.get_job_defaults(job).keys():
        raise SystemExit(
            f"{options.job} has no setting {', '.join(sorted(unknown))}; see 'fleetwake list'"
        )
    return job(spark, options.data_dir, **settings)


def _start_streaming_job(job: StreamJob, name: str, options: argparse.Namespace):
    start_fn, *topics = STREAMING_JOBS[name]
    return start_fn(
        job, *(getattr(options, topic).read_stream(job.spark) for topic in topics)
    )


def _create_reader(spark: SparkSession, job_dir: str) -> JobReader:
    if not files.exists(spark, job_dir):
        raise SystemExit(f"no job has run in {job_dir}")
    return JobReader(spark, job_dir)


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetwake", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="name", required=True)
    commands.add_parser("list", help="List the jobs that run on a data folder.")
    topics, lake, home, trigger, as_of, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    for name, topic in TOPICS.items():
        default = os.environ.get(f"FLEETWAKE_{name.upper()}", topic)
        topics.add_argument(
            f"--{name}",
            type=topic_at,
            default=default,
            help="kafka://host:port/topic, or a path",
        )
    lake.add_argument("lake", help="the folder of the lake")
    home.add_argument(
        "home", help="the folder for checkpoints and tables; use it again to resume"
    )
    trigger.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )
    as_of.add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(timezone.utc)
    )
    output.add_argument("--output", help="a new folder for the whole result")
    output.add_argument("--format", choices=["parquet", "json"], default="parquet")
    output.add_argument(
        "--rows", type=int, default=100, help="how many rows to show without --output"
    )

    ingest = add_command("ingest", _ingest, home, topics, trigger)
    ingest.add_argument(
        "--lake",
        default=os.environ.get("FLEETWAKE_LAKE"),
        help="by default in the home folder",
    )
    ingest.add_argument(
        "--report",
        type=float,
        metavar="SECONDS",
        help="show throughput and backlog this often",
    )
    ingest.add_argument(
        "--keep-progress",
        action="store_true",
        help="store each batch's figures; for a new home",
    )
    add_command("progress", _progress, home, topics, output).add_argument(
        "--runs", action="store_true", help="as runs ended"
    )
    add_command("keep-state", _maintain_state, home, topics, trigger).add_argument(
        "--lifetime", type=float, default=LIFETIME_SECONDS
    )
    watch = add_command("watch", _watch, home, topics, trigger)
    watch.add_argument("streams", nargs="+", choices=STREAMING_JOBS)
    watch.add_argument(
        "--settle",
        type=float,
        default=0,
        metavar="SECONDS",
        help="wait this long for stragglers",
    )
    add_command("show", _show, home, topics, output).add_argument(
        "stream", choices=STREAMING_JOBS
    )
    add_command("fleet", _read_fleet_view, home, as_of, output).add_argument(
        "--stale-after", type=float, default=STALE_AFTER_SECONDS
    )
    add_command("alerts", _alerts, home, as_of, output).add_argument("--take", type=int)
    add_command("replay", _replay, lake, topics).add_argument(
        "dates", nargs=2, metavar="date", help="the first and the last"
    )
    add_command("backfill", _backfill, lake, topics)
    compaction = add_command("compact", _compact, lake)
    compaction.add_argument(
        "target", nargs="?", help="an archive; without it, the lake itself is compacted"
    )
    compaction.add_argument("--dates", nargs=2, metavar=("FIRST", "LAST"))
    add_command("retire", _roll_up_lake, lake).add_argument(
        "cutoff", help="the first date to keep"
    )
    add_command("hours", _report_hourly, lake, output)
    list_obsolete = add_command("leftovers", _list_obsolete_paths)
    list_obsolete.add_argument("kind", choices=["lake", "home"])
    list_obsolete.add_argument("folder")
    run = add_command("run", _run, output)
    run.add_argument("job", choices=catalog.jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("settings", nargs="*", type=_parse_setting, metavar="name=value")
    return parser
