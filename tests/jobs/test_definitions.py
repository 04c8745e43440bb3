"""Check every job that can be expressed in SQL against its reference query."""

from fleetwake.catalog import get_job_defaults
from fleetwake.plain_sql import load_job_queries
from tests.comparing import assert_same_table, query
from tests.scenarios import JOBS, parametrize_job

DEFINITIONS = load_job_queries()
STREAMING_JOBS = [
    name for name in DEFINITIONS if "home" in get_job_defaults(JOBS[name])
]

ORDER_INDEPENDENT_STREAMING_JOBS = [
    "alert_enrichment_stream",
    "alert_rate_sliding_stream",
    "cell_aqi_window_stream",
    "event_dedup_stream",
    "rover_session_stream",
]

# One job per strategy for handling large numbers of duplicates.
DUPLICATE_SENSITIVE_JOBS = [
    "alert_enrichment_stream",
    "alert_episodes",
    "alert_prior_reading",
    "clock_skew_report",
    "event_dedup_stream",
    "impossible_jumps",
    "lake_dedup",
    "lake_replay",
    "late_event_audit",
    "rolling_aqi",
    "status_change_stream",
    "status_history",
]


@parametrize_job(STREAMING_JOBS, "restarted")
def test_output_is_unaffected_by_batch_boundaries_restarts_and_crashes(
    result, job, data_dir
):
    assert_same_table(result, query(data_dir, DEFINITIONS[job]))


@parametrize_job(ORDER_INDEPENDENT_STREAMING_JOBS, "by_offset", "by_partition")
def test_no_messages_are_lost_when_one_partition_lags(result, job, data_dir):
    assert_same_table(result, query(data_dir, DEFINITIONS[job]))


@parametrize_job("alert_enrichment_stream", "clean_first", "alerts_first")
def test_no_join_matches_are_lost_when_one_topic_lags(result, job, data_dir):
    assert_same_table(result, query(data_dir, DEFINITIONS[job]))


@parametrize_job(list(DEFINITIONS), "sample", "made_up")
def test_job_matches_reference_sql(result, job, data_dir):
    assert len(result) > 0
    assert_same_table(result, query(data_dir, DEFINITIONS[job]))


@parametrize_job(DUPLICATE_SENSITIVE_JOBS, "copies")
def test_duplicate_handling_matches_reference_sql(result, job, data_dir):
    assert_same_table(result, query(data_dir, DEFINITIONS[job]))


@parametrize_job(list(JOBS), "empty")
def test_job_handles_empty_tables(result, job, data_dir):
    if job in DEFINITIONS:
        assert_same_table(result, query(data_dir, DEFINITIONS[job]))
    else:
        assert len(result) == {
            "charging_site_clusters": 9,
            "stream_progress_monitor": 3,
        }.get(job, 0)
