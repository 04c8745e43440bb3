"""Compare jobs that cannot be expressed in SQL with row-by-row Python reference implementations."""

import math
from collections import defaultdict
from itertools import product
from statistics import fmean

from tests.comparing import (
    assert_same_rows,
    group_records,
    records,
    collect_rows,
    select,
)
from tests.made_up import DUMP_TIME
from tests.scenarios import parametrize_job

MICROS_PER_SECOND = 1_000_000
DUMP_TIME_MICROS = round(DUMP_TIME.timestamp()) * MICROS_PER_SECOND
METERS_PER_DEGREE_LONGITUDE = 111_320 * math.cos(math.radians(52.2297))

REPORTS_QUERY = "-- uses: rover_reports\nFROM rover_reports ORDER BY msg_time, partition_id, msg_offset"
TRACKS_QUERY = "-- uses: steps\nFROM steps ORDER BY event_time"


def _simulate_state_expiry(reports):
    """Yield each rover's last accepted report and its counts of accepted reports, rejected reports and revivals after expiry."""
    for rover_reports in group_records(reports, "rover_id").values():
        state, accepted, revivals = None, 0, 0
        for report in rover_reports:
            has_expired = (
                state is not None
                and report.msg_time >= state.msg_time + 300 * MICROS_PER_SECOND
            )
            if state is None or has_expired or report.event_time > state.event_time:
                state = report
                accepted = accepted + 1
                revivals = revivals + has_expired
        yield state, accepted, len(rover_reports) - accepted, revivals


@parametrize_job(
    "fleet_state_expiry_stream", "sample", "made_up", "copies", "restarted"
)
def test_out_of_order_events_are_rejected_until_state_expires(result, data_dir):
    expected = []
    for state, *counts in _simulate_state_expiry(select(data_dir, REPORTS_QUERY)):
        expiry = state.msg_time + 300 * MICROS_PER_SECOND
        expected.append(
            (
                state.rover_id,
                state.event_id,
                state.event_time,
                expiry,
                *counts,
                expiry > DUMP_TIME_MICROS,
            )
        )
    assert_same_rows(collect_rows(result), expected)
    assert any(row.revivals for row in records(result))


@parametrize_job("expiring_fleet_view_stream", "sample", "restarted")
def test_expiring_view_contains_only_valid_unexpired_states(result, data_dir):
    expected = [
        (
            state.rover_id,
            state.event_id,
            state.battery_percent or 0.0,
            (
                "Stale"
                if DUMP_TIME_MICROS - state.event_time > 30 * MICROS_PER_SECOND
                and state.status != "Dead"
                else state.status
            ),
        )
        for state, *_ in _simulate_state_expiry(
            row
            for row in select(data_dir, REPORTS_QUERY)
            if row.msg_time <= DUMP_TIME_MICROS
        )
        if state.msg_time + 300 * MICROS_PER_SECOND > DUMP_TIME_MICROS
        and state.rover_id.strip()
        and (state.event_id or "").strip()
        and abs(state.latitude or 0) <= 90
        and abs(state.longitude or 0) <= 180
    ]
    assert expected
    assert_same_rows(
        collect_rows(
            result.select(["rover_id", "last_event_id", "battery_percent", "status"])
        ),
        expected,
    )


@parametrize_job("alert_cooldown_stream", "sample", "made_up", "copies", "restarted")
def test_notifications_respect_cooldown_and_count_suppressed_alerts(result, data_dir):
    alerts = select(
        data_dir,
        """-- uses: published_alerts
        FROM published_alerts WHERE rover_id IS NOT NULL AND alert_type IS NOT NULL
        ORDER BY msg_time, partition_id, msg_offset""",
    )
    expected = []
    for key, key_alerts in group_records(alerts, "rover_id", "alert_type").items():
        notified_at, suppressed = -math.inf, 0
        for alert in key_alerts:
            if alert.msg_time - notified_at >= 60 * MICROS_PER_SECOND:
                expected.append((*key, alert.msg_time, alert.alert_id, suppressed))
                notified_at, suppressed = alert.msg_time, 0
            else:
                suppressed += 1
    assert_same_rows(collect_rows(result), expected)


@parametrize_job("track_outlier_filter", "sample", "made_up", "copies")
def test_outlier_filter_compares_against_last_accepted_position(result, data_dir):
    expected = []
    for first, *rest in group_records(
        select(data_dir, TRACKS_QUERY), "rover_id"
    ).values():
        anchor = first
        expected.append((first.rover_id, first.event_time, first.event_id, True, None))
        for fix in rest:
            seconds = (fix.event_time - anchor.event_time) / MICROS_PER_SECOND
            east_offset = (fix.longitude - anchor.longitude) * math.cos(
                math.radians(fix.latitude)
            )
            is_kept = (
                seconds > 30
                or math.hypot(fix.latitude - anchor.latitude, east_offset) * 111_320
                <= 7 * seconds + 25
            )
            expected.append(
                (fix.rover_id, fix.event_time, fix.event_id, is_kept, anchor.event_time)
            )
            anchor = fix if is_kept else anchor
    assert_same_rows(collect_rows(result), expected)
    assert not all(row.is_kept for row in records(result))


def _project_to_plane(latitude, longitude):
    return latitude * 111_320, longitude * METERS_PER_DEGREE_LONGITUDE


def _distance_to_segment_meters(fix, start, end):
    (y, x), (y0, x0), (y1, x1) = (
        _project_to_plane(row.latitude, row.longitude) for row in (fix, start, end)
    )
    length_squared = (y1 - y0) ** 2 + (x1 - x0) ** 2
    fraction = (
        min(max(((y - y0) * (y1 - y0) + (x - x0) * (x1 - x0)) / length_squared, 0), 1)
        if length_squared
        else 0
    )
    return math.hypot(y - y0 - fraction * (y1 - y0), x - x0 - fraction * (x1 - x0))


def _douglas_peucker_size(trip):
    distances = [
        _distance_to_segment_meters(fix, trip[0], trip[-1]) for fix in trip[1:-1]
    ]
    if max(distances, default=0) <= 5:
        return min(len(trip), 2)
    split_index = 1 + distances.index(max(distances))
    return (
        _douglas_peucker_size(trip[: split_index + 1])
        + _douglas_peucker_size(trip[split_index:])
        - 1
    )


@parametrize_job("track_simplification", "sample", "made_up", "copies")
def test_simplified_trips_preserve_endpoints_and_stay_within_five_meters(
    result, data_dir
):
    trips = []
    for track in group_records(select(data_dir, TRACKS_QUERY), "rover_id").values():
        for fix in track:
            if fix.dt is None or fix.dt > 30:
                trips.append([])
            trips[-1].append(fix)
    simplified_rows = set(collect_rows(result))
    vertex_count = 0
    for trip in trips:
        rows = [
            (
                fix.rover_id,
                fix.event_time,
                trip[0].event_time,
                fix.latitude,
                fix.longitude,
            )
            for fix in trip
        ]
        vertex_indices = [
            index for index, row in enumerate(rows) if row in simplified_rows
        ]
        assert (vertex_indices[0], vertex_indices[-1]) == (0, len(trip) - 1)
        for start, end in zip(vertex_indices, vertex_indices[1:]):
            assert all(
                _distance_to_segment_meters(fix, trip[start], trip[end]) <= 5 + 1e-6
                for fix in trip[start + 1 : end]
            )
        vertex_count += len(vertex_indices)
    assert vertex_count == len(result) <= 1.5 * sum(map(_douglas_peucker_size, trips))


@parametrize_job("pollution_zones", "large", "made_up")
def test_pollution_zones_match_flood_fill(result, data_dir):
    cells = select(
        data_dir,
        """-- uses: mapped_rows
        SELECT utc_date, floor(latitude * 1000)::INT AS y, floor(longitude * 1000)::INT AS x,
            avg(air_quality_index) AS aqi
        FROM mapped_rows GROUP BY ALL HAVING aqi >= 100""",
    )
    means = {(cell.utc_date, cell.y, cell.x): cell.aqi for cell in cells}
    unvisited, expected = set(means), []
    while unvisited:
        zone = [unvisited.pop()]
        for day, y, x in zone:
            neighbours = unvisited.intersection(
                product([day], range(y - 1, y + 2), range(x - 1, x + 2))
            )
            unvisited -= neighbours
            zone += neighbours
        expected += [(*cell, means[cell], *min(zone)[1:], len(zone)) for cell in zone]
    assert_same_rows(collect_rows(result), expected)


@parametrize_job("aqi_gap_fill", "sample", "made_up")
def test_gaps_are_filled_iteratively_with_neighbour_means(result, data_dir):
    cells = select(
        data_dir,
        """-- uses: mapped_rows
        SELECT hour_start, cell_y, cell_x, avg(air_quality_index) AS aqi
        FROM mapped_rows WHERE air_quality_index IS NOT NULL GROUP BY ALL""",
    )
    filled_cells = {
        (cell.hour_start, cell.cell_y, cell.cell_x): (cell.aqi, 0) for cell in cells
    }
    for ring in range(1, 6):
        neighbour_values = defaultdict(list)
        for (hour, y, x), (aqi, _) in filled_cells.items():
            for neighbour in (
                (hour, y + 1, x),
                (hour, y - 1, x),
                (hour, y, x + 1),
                (hour, y, x - 1),
            ):
                neighbour_values[neighbour].append(aqi)
        filled_cells = {
            cell: (fmean(values), ring) for cell, values in neighbour_values.items()
        } | filled_cells
    assert_same_rows(
        collect_rows(result), [(*cell, *value) for cell, value in filled_cells.items()]
    )


@parametrize_job("charging_site_clusters", "sample", "made_up")
def test_charging_sites_match_ten_kmeans_iterations(result, data_dir):
    points = select(
        data_dir,
        """FROM telemetry_lake WHERE battery_percent > 0 AND battery_percent <= 20
        AND latitude BETWEEN 52.1697 AND 52.2897 AND longitude BETWEEN 20.9522 AND 21.0722""",
    )
    centroids = [
        (52.2297 + 0.03 * north, 21.0122 + 0.03 * east)
        for north, east in product((-1, 0, 1), repeat=2)
    ]
    for _ in range(10):
        clusters = [[] for _ in centroids]
        for position in ((point.latitude, point.longitude) for point in points):
            distances = [
                math.dist(_project_to_plane(*position), _project_to_plane(*centroid))
                for centroid in centroids
            ]
            clusters[distances.index(min(distances))].append(position)
        centroids = [
            tuple(map(fmean, zip(*positions))) or centroid
            for centroid, positions in zip(centroids, clusters)
        ]
    assert_same_rows(
        collect_rows(result),
        [
            (index, *centroid, len(clusters[index]))
            for index, centroid in enumerate(centroids)
        ],
    )
