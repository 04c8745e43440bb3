"""Scenarios for end-to-end job tests.

sample     the sample tables, in the default session
large      ten times the sample size, for jobs that fit models or compute estimates
made_up    synthetic fleet data with faults and boundary values, in the stress session
copies     the same data, with a third of the rows being duplicates of one message
empty      empty tables
restarted  the synthetic topics delivered incrementally, with a restart before each increment and one crash

The remaining scenarios are like ``restarted``, but simulate delivery orders that a broker could produce:

by_offset     a third of every partition at a time
by_partition  one partition after the other
clean_first   the whole clean topic before any alert
alerts_first  the whole alert topic before any clean event
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from fleetwake.catalog import jobs
from fleetwake.operators.timeline import SLICE_ROWS_SETTING
from tests import made_up

JOBS = jobs()
NUM_INCREMENTS = 3
DELIVERY_SCENARIOS = (
    "restarted",
    "by_offset",
    "by_partition",
    "clean_first",
    "alerts_first",
)


def parametrize_job(job: str | list[str], *scenarios: str) -> pytest.MarkDecorator:
    """Parametrize a test to receive the ``result`` of each given job in each scenario."""
    job_names = [job] if isinstance(job, str) else job
    return pytest.mark.parametrize(
        "job, scenario",
        [(name, scenario) for scenario in scenarios for name in job_names],
    )


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a non-UTC session in which even keys with few rows span multiple slices and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set(SLICE_ROWS_SETTING, "16")
    return session


class ScenarioRunner:
    """Prepares the scenarios' data folders under ``scratch_dir`` and runs jobs on them."""

    def __init__(self, spark: SparkSession, samples_dir: Path, scratch_dir: Path):
        self._spark = spark
        self._awkward = create_stress_session(spark)
        self._scratch = scratch_dir
        self._tables = made_up.generate_tables()
        self.folders = {
            "sample": samples_dir / "sf0.01",
            "large": samples_dir / "sf0.1",
            "made_up": made_up.write_folder(scratch_dir / "made_up", self._tables),
            "copies": made_up.write_folder(
                scratch_dir / "copies", made_up.generate_tables(with_copies=True)
            ),
            "empty": made_up.write_folder(
                scratch_dir / "empty",
                {name: table[:0] for name, table in self._tables.items()},
            ),
            **dict.fromkeys(DELIVERY_SCENARIOS, scratch_dir / "made_up"),
        }

    def run(self, job: str, scenario: str) -> pa.Table:
        """Run a job in the given scenario and return its result as an Arrow table."""
        if scenario in DELIVERY_SCENARIOS:
            return self._run_in_instalments(job, scenario)
        session = self._awkward if scenario in ("made_up", "copies") else self._spark
        return JOBS[job](session, str(self.folders[scenario])).toArrow()

    def _run_in_instalments(self, job: str, scenario: str) -> pa.Table:
        data_dir, home = (
            self._scratch / scenario / job / name for name in ("data", "home")
        )
        made_up.write_folder(
            data_dir,
            {
                name: table
                for name, table in self._tables.items()
                if name not in made_up.TOPICS
            },
        )
        for increment in range(NUM_INCREMENTS):
            new_messages = {
                name: _share(name, self._tables[name], scenario, increment)
                for name in made_up.TOPICS
            }
            made_up.write_folder(
                data_dir, new_messages, prefix=f"instalment-{increment}"
            )
            if increment == NUM_INCREMENTS - 1:
                delete_last_commits(home)
            result_df = JOBS[job](self._awkward, str(data_dir), home=str(home))
        return result_df.toArrow()


def _share(topic: str, messages: pa.Table, scenario: str, increment: int) -> pa.Table:
    """Return a topic's messages for one increment. ``messages`` must be in arrival order."""
    offsets = messages.select(["partition_id", "msg_offset"]).to_pandas()
    progress = np.arange(len(messages)) / len(messages)
    increments_by_scenario = {
        "restarted": NUM_INCREMENTS * progress,
        "by_offset": np.ceil(
            NUM_INCREMENTS * offsets.groupby("partition_id").msg_offset.rank(pct=True)
        )
        - 1,
        "by_partition": offsets.partition_id % NUM_INCREMENTS,
        "clean_first": np.where(topic == "clean_topic", 2 * progress, 2),
        "alerts_first": np.where(topic == "alert_topic", 2 * progress, 2),
    }
    return messages.filter(
        np.asarray(increments_by_scenario[scenario], dtype=int) == increment
    )


def delete_last_commits(home: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in home.glob("checkpoints/*/commits"):
        max(
            (path for path in commits_dir.iterdir() if path.name.isdigit()),
            key=lambda path: int(path.name),
        ).unlink()
