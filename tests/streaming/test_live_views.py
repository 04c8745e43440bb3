"""Compare the live dashboard and the evicting read model against a reference key-value store with TTLs."""

from collections import Counter

from tests.comparing import assert_same_rows, collect_rows, select
from tests.made_up import DUMP_TIME
from tests.scenarios import parametrize_job

MICROS_PER_SECOND = 1_000_000
DUMP_TIME_MICROS = round(DUMP_TIME.timestamp()) * MICROS_PER_SECOND
TTL_MICROS = 300 * MICROS_PER_SECOND
ACTIVE = "fleet:rovers:active"
LATEST = "fleet:alerts:latest"


class ExpiringKeyValueStore:
    """In-memory reference store with per-key expiry, updated one message at a time."""

    def __init__(self, data_dir):
        order_by = "ORDER BY msg_time, partition_id, msg_offset"
        reports = select(
            data_dir, f"-- uses: rover_reports\nFROM rover_reports {order_by}"
        )
        alerts = select(
            data_dir, f"-- uses: published_alerts\nFROM published_alerts {order_by}"
        )
        self.waiting = sorted(reports + alerts, key=lambda message: message.msg_time)[
            ::-1
        ]
        self.keys = {}

    def advance(self, now):
        while self.waiting and self.waiting[-1].msg_time <= now:
            self._apply(self.waiting.pop())
        self._expire(now)

    def get(self, key, default=None):
        return self.keys.get(key, [default])[0]

    def _expire(self, now):
        self.keys = {key: entry for key, entry in self.keys.items() if entry[1] > now}

    def _apply(self, message):
        self._expire(message.msg_time)
        state_key = f"fleet:rover:{message.rover_id}:latest"
        if message.source == "alert_topic":
            writes = {
                f"fleet:alert:{message.alert_id or ''}": message,
                LATEST: [message, *self.get(LATEST, [])][:100],
            }
        elif (
            self.get(state_key) is None
            or message.event_time > self.get(state_key).event_time
        ):
            writes = {
                state_key: message,
                ACTIVE: self.get(ACTIVE, set()) | {message.rover_id},
            }
        else:
            writes = {}
        self.keys |= {
            key: (value, message.msg_time + TTL_MICROS) for key, value in writes.items()
        }


@parametrize_job("read_model_eviction_stream", "sample", "made_up", "restarted")
def test_evicting_model_stores_exactly_the_unexpired_keys(result, data_dir):
    store = ExpiringKeyValueStore(data_dir)
    store.advance(DUMP_TIME_MICROS)
    expected = []
    for key, (value, expiry) in store.keys.items():
        if key == ACTIVE:
            expected += [(key, member, None, expiry) for member in value]
        elif key == LATEST:
            expected += [
                (key, str(index), alert.event_id, expiry)
                for index, alert in enumerate(value)
            ]
        else:
            expected.append((key, "", value.event_id, expiry))
    assert expected
    assert_same_rows(collect_rows(result), expected)


def _is_valid_state(state):
    has_ids = state.rover_id.strip() and (state.event_id or "").strip()
    return (
        has_ids and abs(state.latitude or 0) <= 90 and abs(state.longitude or 0) <= 180
    )


@parametrize_job("live_dashboard_stream", "sample", "made_up", "restarted")
def test_dashboard_matches_store_snapshot_at_each_poll(result, data_dir):
    store, expected, now = ExpiringKeyValueStore(data_dir), [], 0
    while store.keys or store.waiting:
        now = (
            now + 2 * MICROS_PER_SECOND
            if store.keys
            else -(-store.waiting[-1].msg_time // (2 * MICROS_PER_SECOND))
            * 2
            * MICROS_PER_SECOND
        )
        if now > DUMP_TIME_MICROS:
            break
        store.advance(now)
        fleet = [
            state
            for key, (state, _) in store.keys.items()
            if key.startswith("fleet:rover:") and _is_valid_state(state)
        ]
        stale_flags = [
            now - state.event_time > 30 * MICROS_PER_SECOND and state.status != "Dead"
            for state in fleet
        ]
        statuses = [
            "stale" if is_stale else state.status.lower()
            for state, is_stale in zip(fleet, stale_flags)
        ]
        counts = [
            len(fleet),
            *(
                Counter(statuses)[name]
                for name in ("healthy", "warning", "stale", "dead")
            ),
        ]
        panel_alerts = store.get(LATEST, [])[:20]
        top_alert = max(
            panel_alerts,
            key=lambda alert: (alert.event_time is not None, alert.event_time or 0),
            default=None,
        )
        for state, status in zip(fleet, statuses):
            x_percent = min(
                max(50 + ((state.longitude or 0) - 21.0122) / 0.06 * 50, 3.0), 97.0
            )
            expected.append(
                (
                    now,
                    state.rover_id,
                    state.event_id,
                    x_percent,
                    status,
                    *counts,
                    top_alert and top_alert.alert_id,
                )
            )
    assert expected
    assert_same_rows(
        collect_rows(
            result.drop_columns(["y_percent", "aqi_band", "heading", "seen_label"])
        ),
        expected,
    )
