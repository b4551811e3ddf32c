"""Plain-SQL statements of what the staging, schedule and arrival operators return.

Each constant is a DuckDB query over the input tables registered as views
under their own names (``vehicle_positions``, ``timetable_stops``, ...). They
restate the rules in the most literal form, for example the closest approach
as a minimum joined back to the pairs, so that tests can check the Spark
plans against an independent formulation.
"""

# Ping staging: flatten, type, localise (UTC+8), then keep one row per
# (position_timestamp, trip_id) ordered by the survivor columns, nulls last.
FLATTEN_PINGS_SQL = """
SELECT poll_epoch,
       make_timestamp(e * 1000000) AS position_timestamp,
       CAST(make_timestamp((e + 28800) * 1000000) AS DATE) AS position_date,
       make_timestamp((e + 28800) * 1000000) AS actual_arrival_time,
       trip.tripId AS trip_id, trip.routeId AS route_id,
       CAST(position.latitude AS DECIMAL(38,9)) AS latitude,
       CAST(position.longitude AS DECIMAL(38,9)) AS longitude,
       CAST(position.bearing AS DECIMAL(38,9)) AS bearing,
       CAST(position.speed AS DECIMAL(38,9)) AS speed,
       vehicle.id AS vehicle_id, vehicle.licensePlate AS vehicle_license_plate
FROM (SELECT *, TRY_CAST(timestamp AS BIGINT) AS e FROM vehicle_positions)
"""

STAGE_VEHICLE_POSITIONS_SQL = f"""
SELECT position_timestamp, position_date, actual_arrival_time, trip_id, route_id, latitude, longitude,
       bearing, speed, vehicle_id, vehicle_license_plate
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY position_timestamp, trip_id
      ORDER BY vehicle_id NULLS LAST, route_id NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
               bearing NULLS LAST, speed NULLS LAST, vehicle_license_plate NULLS LAST) AS rn
  FROM ({FLATTEN_PINGS_SQL})
) WHERE rn = 1
"""

STOP_CALLS_WITH_COORDINATES_SQL = """
SELECT s.stop_id, s.stop_name, s.stop_lat, s.stop_lon, t.arrival_time, t.departure_time, t.trip_id, t.stop_sequence
FROM timetable_stop_times t JOIN timetable_stops s ON t.stop_id = s.stop_id
"""

LAST_STOP_SEQUENCE_SQL = f"""
SELECT trip_id, max(stop_sequence) AS max_stop_sequence
FROM ({STOP_CALLS_WITH_COORDINATES_SQL}) GROUP BY trip_id
"""


def _clock_seconds(col: str) -> str:
    pat = "'^([0-9]+):([0-9]+):([0-9]+)$'"
    parts = [f"TRY_CAST(regexp_extract(trim({col}), {pat}, {i}) AS BIGINT)" for i in (1, 2, 3)]
    return (f"CASE WHEN regexp_matches(trim({col}), {pat}) "
            f"THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END")


def _clock_hour(col: str) -> str:
    pat = "'^([0-9]+):([0-9]+):([0-9]+)$'"
    return f"CASE WHEN regexp_matches(trim({col}), {pat}) THEN TRY_CAST(regexp_extract(trim({col}), {pat}, 1) AS BIGINT) END"


PLANNED_CLOCK_TIMES_SQL = f"""
SELECT feed, trip_id, stop_id, stop_sequence,
       {_clock_seconds('arrival_time')} AS arrival_seconds,
       {_clock_seconds('departure_time')} AS departure_seconds,
       CAST(floor(({_clock_seconds('arrival_time')}) / 3600) % 24 AS INTEGER) AS arrival_hour,
       CASE WHEN ({_clock_seconds('arrival_time')}) IS NOT NULL THEN ({_clock_hour('arrival_time')}) >= 24 END
         AS arrival_next_day
FROM timetable_stop_times
"""

ELIGIBLE_CALLS_SQL = f"""
SELECT c.*, m.max_stop_sequence, {_clock_seconds('c.arrival_time')} AS arrival_seconds
FROM ({STOP_CALLS_WITH_COORDINATES_SQL}) c JOIN ({LAST_STOP_SEQUENCE_SQL}) m ON c.trip_id = m.trip_id
WHERE c.stop_sequence <> 1 AND c.stop_sequence <> m.max_stop_sequence
  AND floor(({_clock_seconds('c.arrival_time')}) / 3600) % 24 BETWEEN 5 AND 22
"""

_DISTANCE = """CASE WHEN p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND c.stop_lat IS NOT NULL
         AND c.stop_lon IS NOT NULL AND abs(CAST(p.latitude AS DOUBLE)) <= 90 AND abs(c.stop_lat) <= 90
  THEN 2 * 6371008.8 * asin(least(1.0, sqrt(
        pow(sin((radians(c.stop_lat) - radians(CAST(p.latitude AS DOUBLE))) / 2), 2)
        + cos(radians(CAST(p.latitude AS DOUBLE))) * cos(radians(c.stop_lat))
          * pow(sin(radians(c.stop_lon - CAST(p.longitude AS DOUBLE)) / 2), 2)))) END"""

_PAIRS = f"""
SELECT p.position_timestamp, p.actual_arrival_time, p.position_date, p.route_id, p.trip_id,
       p.latitude, p.longitude, c.stop_id, c.stop_lat, c.stop_lon, c.stop_sequence,
       c.arrival_time, c.departure_time, {_DISTANCE} AS distance
FROM ({STAGE_VEHICLE_POSITIONS_SQL}) p JOIN ({STOP_CALLS_WITH_COORDINATES_SQL}) c ON p.trip_id = c.trip_id
"""

MIN_STOP_DISTANCE_SQL = f"""
SELECT route_id, trip_id, stop_id, position_date, min(distance) AS md
FROM ({_PAIRS}) GROUP BY route_id, trip_id, stop_id, position_date
"""


def _planned(col: str) -> str:
    return (f"CAST(position_date - CAST(CASE WHEN ({_clock_hour(col)}) >= 24 THEN 1 ELSE 0 END AS INTEGER) AS TIMESTAMP)"
            f" + to_seconds({_clock_seconds(col)})")


CLOSEST_APPROACH_SQL = f"""
WITH pairs AS ({_PAIRS}),
md AS (SELECT route_id, trip_id, stop_id, position_date, min(distance) AS md
       FROM pairs GROUP BY route_id, trip_id, stop_id, position_date),
last AS ({LAST_STOP_SEQUENCE_SQL})
SELECT x.position_timestamp, x.actual_arrival_time,
       {_planned('x.arrival_time').replace('position_date', 'x.position_date')} AS planned_arrival_time,
       {_planned('x.departure_time').replace('position_date', 'x.position_date')} AS planned_departure_time,
       x.position_date, x.route_id, x.trip_id, x.stop_id, x.stop_sequence, x.longitude, x.latitude,
       x.stop_lon, x.stop_lat, x.distance AS min_distance
FROM pairs x
JOIN md ON md.trip_id = x.trip_id AND md.stop_id = x.stop_id
       AND md.position_date IS NOT DISTINCT FROM x.position_date
       AND md.route_id IS NOT DISTINCT FROM x.route_id AND x.distance = md.md
JOIN last ON last.trip_id = x.trip_id
WHERE x.stop_sequence <> 1 AND x.stop_sequence <> last.max_stop_sequence
  AND floor(({_clock_seconds('x.arrival_time')}) / 3600) % 24 BETWEEN 5 AND 22
"""

PUNCTUALITY_MART_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY position_timestamp, trip_id, stop_id
      ORDER BY stop_sequence, planned_arrival_time NULLS LAST, planned_departure_time NULLS LAST,
               stop_lon NULLS LAST, stop_lat NULLS LAST, min_distance NULLS LAST) AS rn
  FROM ({CLOSEST_APPROACH_SQL})
) WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Reports. The default dashboard window is the local days covered by the
# archive's polls (poll_epoch is the collector's clock, UTC+8 local days).
ARCHIVE_FIRST_DAY = "(SELECT CAST(make_timestamp((min(poll_epoch) + 28800) * 1000000) AS DATE) FROM vehicle_positions)"
ARCHIVE_LAST_DAY = "(SELECT CAST(make_timestamp((max(poll_epoch) + 28800) * 1000000) AS DATE) FROM vehicle_positions)"

MART_SLICE_SQL = f"""
SELECT * FROM ({PUNCTUALITY_MART_SQL})
WHERE position_date BETWEEN {ARCHIVE_FIRST_DAY} AND {ARCHIVE_LAST_DAY}
"""

_WEEK = f"""
SELECT *, date_diff('minute', planned_arrival_time, actual_arrival_time) AS delay
FROM ({MART_SLICE_SQL})
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT position_timestamp, trip_id, stop_id, route_id, position_date,
       date_diff('minute', planned_arrival_time, actual_arrival_time) AS delay_minutes,
       CAST(trunc(date_diff('second', planned_arrival_time, actual_arrival_time) / 60) AS BIGINT) AS elapsed_minutes
FROM ({PUNCTUALITY_MART_SQL})
"""

AVERAGE_DELAY_SQL = f"SELECT avg(delay) AS avg_delay, count(delay) AS arrivals FROM ({_WEEK})"

DELAY_BY_HOUR_SQL = f"""
SELECT hour(planned_arrival_time) AS hour,
       lpad(CAST(CASE WHEN hour(planned_arrival_time) % 12 = 0 THEN 12 ELSE hour(planned_arrival_time) % 12 END
            AS VARCHAR), 2, '0') || CASE WHEN hour(planned_arrival_time) < 12 THEN ' AM' ELSE ' PM' END AS hour_label,
       avg(delay) AS avg_delay, count(*) AS arrivals
FROM ({_WEEK}) WHERE planned_arrival_time IS NOT NULL GROUP BY 1, 2
"""

DELAY_BY_ROUTE_SQL = f"SELECT route_id, avg(delay) AS avg_delay, count(*) AS arrivals FROM ({_WEEK}) GROUP BY 1"

DELAY_BY_LOCATION_SQL = f"""
SELECT stop_lat, stop_lon, CAST(stop_lat AS VARCHAR) || ',' || CAST(stop_lon AS VARCHAR) AS location,
       sum(delay) AS total_delay, avg(delay) AS avg_delay, count(delay) AS arrivals
FROM ({_WEEK}) GROUP BY 1, 2
"""

DASHBOARD_REPORTS_SQL = f"""
WITH week AS (SELECT *, hour(planned_arrival_time) AS hour FROM ({_WEEK}))
SELECT 'average' AS report, NULL AS hour, NULL AS route_id, NULL AS stop_lat, NULL AS stop_lon,
       avg(delay) AS avg_delay, CAST(sum(delay) AS BIGINT) AS total_delay, count(*) AS arrivals FROM week
UNION ALL
SELECT 'hour', hour, NULL, NULL, NULL, avg(delay), CAST(sum(delay) AS BIGINT), count(*)
FROM week WHERE hour IS NOT NULL GROUP BY hour
UNION ALL
SELECT 'route', NULL, route_id, NULL, NULL, avg(delay), CAST(sum(delay) AS BIGINT), count(*) FROM week GROUP BY route_id
UNION ALL
SELECT 'location', NULL, NULL, stop_lat, stop_lon, avg(delay), CAST(sum(delay) AS BIGINT), count(*)
FROM week GROUP BY stop_lat, stop_lon
"""

MOST_DELAYED_ROUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, route_id ASC NULLS LAST) AS rank,
       route_id, avg_delay, arrivals
FROM ({DELAY_BY_ROUTE_SQL})
"""

STOP_DELAY_RANKING_K = 10
STOP_DELAY_RANKING_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_delay DESC, stop_id) AS rank, stop_id, avg_delay, arrivals
  FROM (SELECT stop_id, avg(delay) AS avg_delay, count(delay) AS arrivals FROM ({_WEEK}) GROUP BY 1
        HAVING count(delay) > 0)
) WHERE rank <= {STOP_DELAY_RANKING_K}
"""

ROUTE_HOUR_DELAY_SQL = f"""
SELECT route_id, hour(planned_arrival_time) AS hour, avg(delay) AS avg_delay, count(delay) AS arrivals,
       count(*) FILTER (WHERE delay > 0) AS late_arrivals
FROM ({_WEEK}) WHERE planned_arrival_time IS NOT NULL GROUP BY 1, 2
"""

DAILY_ROUTE_DELAY_SQL = f"""
SELECT position_date, route_id, count(*) AS arrivals, count(DISTINCT trip_id) AS trips, avg(delay) AS avg_delay,
       min(delay) AS min_delay, max(delay) AS max_delay
FROM ({_WEEK}) GROUP BY 1, 2
"""

DELAY_BY_STOP_SEQUENCE_SQL = f"""
SELECT route_id, stop_sequence, avg(delay) AS avg_delay, count(*) AS arrivals FROM ({_WEEK}) GROUP BY 1, 2
"""

TRIP_DAY_DELAY_SQL = f"""
SELECT trip_id, position_date, min(route_id) AS route_id, count(DISTINCT stop_id) AS stops, count(*) AS arrivals,
       min(actual_arrival_time) AS first_arrival, max(actual_arrival_time) AS last_arrival,
       avg(delay) AS avg_delay, max(delay) AS max_delay
FROM (SELECT *, date_diff('minute', planned_arrival_time, actual_arrival_time) AS delay
      FROM ({PUNCTUALITY_MART_SQL}))
GROUP BY 1, 2
"""

WEEKDAY_HOUR_DELAY_SQL = f"""
SELECT CAST(isodow(position_date) AS INTEGER) AS weekday, hour(planned_arrival_time) AS hour,
       avg(delay) AS avg_delay, count(*) AS arrivals, count(DISTINCT position_date) AS days
FROM ({_WEEK}) WHERE planned_arrival_time IS NOT NULL GROUP BY 1, 2
"""

ROUTE_STOP_DELAY_SQL = f"""
SELECT route_id, stop_id, stop_lat, stop_lon, avg(delay) AS avg_delay, sum(delay) AS total_delay,
       count(*) AS arrivals
FROM ({_WEEK}) GROUP BY 1, 2, 3, 4
"""

DELAY_BY_ROUTE_DIRECTION_SQL = f"""
SELECT m.route_id, t.direction_id, t.service_id, avg(m.delay) AS avg_delay, count(*) AS arrivals
FROM ({_WEEK}) m LEFT JOIN timetable_trips t ON m.trip_id = t.trip_id
GROUP BY 1, 2, 3
"""

ARRIVAL_MATCH_QUALITY_SQL = f"""
SELECT route_id, count(*) AS arrivals, count(DISTINCT (trip_id, stop_id, position_date)) AS groups,
       count(*) - count(DISTINCT (trip_id, stop_id, position_date)) AS tied_rows,
       avg(min_distance) AS mean_distance_m, max(min_distance) AS max_distance_m,
       count(*) FILTER (WHERE min_distance > 500) AS over_500m
FROM ({PUNCTUALITY_MART_SQL}) GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Quality and coverage reports.
FRESHNESS_AS_OF = "(SELECT max(poll_epoch) FROM vehicle_positions)"  # the archive's latest poll

VEHICLES_PER_POLL_SQL = """
SELECT poll_epoch, count(*) AS entities, count(DISTINCT vehicle.id) AS vehicles FROM vehicle_positions GROUP BY 1
"""

SOURCE_FRESHNESS_SQL = f"""
SELECT latest, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT make_timestamp(max(e) * 1000000) AS latest, ({FRESHNESS_AS_OF} - max(e)) / 3600.0 AS age_hours
      FROM (SELECT TRY_CAST(timestamp AS BIGINT) AS e FROM vehicle_positions) WHERE e <= {FRESHNESS_AS_OF})
"""

_REPORTS = """
SELECT *, TRY_CAST(timestamp AS BIGINT) AS e,
       CAST(make_timestamp((TRY_CAST(timestamp AS BIGINT) + 28800) * 1000000) AS DATE) AS report_date
FROM vehicle_positions
"""

PING_QUALITY_BY_DAY_SQL = f"""
SELECT report_date, count(*) AS rows,
       count(*) - count(DISTINCT (poll_epoch, timestamp, trip, position, vehicle)) AS exact_repeats,
       count(*) FILTER (WHERE trip IS NULL OR trip.tripId IS NULL) AS no_trip,
       count(*) FILTER (WHERE position IS NULL OR position.latitude IS NULL OR position.longitude IS NULL)
         AS no_position,
       count(*) FILTER (WHERE NOT (position IS NULL OR position.latitude IS NULL OR position.longitude IS NULL)
                        AND (abs(position.latitude) > 90 OR (position.latitude = 0 AND position.longitude = 0)))
         AS bad_position,
       count(*) FILTER (WHERE poll_epoch - e > 3600) AS late,
       count(*) FILTER (WHERE e > poll_epoch) AS from_future
FROM ({_REPORTS}) GROUP BY 1
"""

INGEST_LAG_BY_DAY_SQL = f"""
SELECT report_date, count(*) AS rows, avg(poll_epoch - e) AS mean_lag_s, max(poll_epoch - e) AS max_lag_s,
       count(*) FILTER (WHERE poll_epoch - e > 3600) AS over_1h
FROM ({_REPORTS}) WHERE e IS NOT NULL AND e <= poll_epoch GROUP BY 1
"""

COLLAPSED_PING_KEYS_SQL = f"""
SELECT position_timestamp, trip_id, count(*) AS raw_rows,
       count(DISTINCT (vehicle_id, latitude, longitude)) AS variants, count(DISTINCT vehicle_id) AS vehicles
FROM ({FLATTEN_PINGS_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT (vehicle_id, latitude, longitude)) >= 2
"""

VEHICLE_ACTIVITY_BY_DAY_SQL = f"""
SELECT vehicle_id, position_date, count(*) AS pings, count(trip_id) AS in_service, count(DISTINCT trip_id) AS trips,
       list_sort(list_distinct(list(route_id))) AS routes,
       min(position_timestamp) AS first_report, max(position_timestamp) AS last_report
FROM ({STAGE_VEHICLE_POSITIONS_SQL}) WHERE vehicle_id IS NOT NULL AND position_date IS NOT NULL GROUP BY 1, 2
"""

UNSCHEDULED_TRIP_PINGS_SQL = f"""
SELECT trip_id, position_date, count(*) AS pings, min(position_timestamp) AS first_report,
       max(position_timestamp) AS last_report, list_sort(list_distinct(list(route_id))) AS routes
FROM ({STAGE_VEHICLE_POSITIONS_SQL}) p
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM timetable_stop_times t WHERE t.trip_id = p.trip_id)
GROUP BY 1, 2
"""

TRIP_ROUTE_CONFLICTS_SQL = f"""
SELECT p.trip_id, p.position_date, t.route_id AS timetable_route_id,
       list_sort(list_distinct(list(p.route_id))) AS reported_routes, count(*) AS pings,
       count(*) FILTER (WHERE p.route_id IS NOT NULL AND p.route_id <> t.route_id) AS foreign_pings
FROM ({STAGE_VEHICLE_POSITIONS_SQL}) p JOIN timetable_trips t ON p.trip_id = t.trip_id
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE p.route_id IS NOT NULL AND p.route_id <> t.route_id) > 0
"""

_VALID_ARRIVAL = _clock_seconds("arrival_time") + " IS NOT NULL"
_VALID_DEPARTURE = _clock_seconds("departure_time") + " IS NOT NULL"

TIMETABLE_VALIDATION_SQL = f"""
WITH st AS (SELECT * FROM timetable_stop_times),
firsts AS (SELECT feed, trip_id, min(stop_sequence) AS s FROM st GROUP BY 1, 2)
SELECT feed, count(*) AS calls,
       count(*) FILTER (WHERE NOT ({_VALID_ARRIVAL})) AS bad_arrival,
       count(*) FILTER (WHERE NOT ({_VALID_DEPARTURE})) AS bad_departure,
       count(*) FILTER (WHERE stop_id NOT IN (SELECT stop_id FROM timetable_stops WHERE stop_id IS NOT NULL))
         AS unknown_stop,
       count(*) - count(DISTINCT (feed, trip_id, arrival_time, departure_time, stop_id, stop_sequence,
                                  stop_headsign, shape_dist_traveled)) AS repeated_calls,
       count(DISTINCT trip_id) AS trips,
       (SELECT count(*) FROM firsts f WHERE f.feed = st.feed AND f.s <> 1) AS trips_not_from_1,
       count(*) FILTER (WHERE ({_VALID_ARRIVAL}) AND ({_clock_hour('arrival_time')}) >= 24) AS past_midnight
FROM st GROUP BY feed
"""

TIMETABLE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT feed, trip_id, arrival_time, departure_time, stop_id, stop_sequence, stop_headsign, shape_dist_traveled,
         CASE WHEN NOT ({_VALID_ARRIVAL}) THEN 'bad_arrival'
              WHEN NOT ({_VALID_DEPARTURE}) THEN 'bad_departure'
              WHEN stop_id NOT IN (SELECT stop_id FROM timetable_stops WHERE stop_id IS NOT NULL) THEN 'unknown_stop'
         END AS reason
  FROM timetable_stop_times
) WHERE reason IS NOT NULL
"""

INGEST_LAG_QUANTILE_BASE_SQL = f"""
SELECT report_date, poll_epoch - e AS lag FROM ({_REPORTS}) WHERE e IS NOT NULL AND e <= poll_epoch
"""

_RUNS = f"""
SELECT t.trip_id, t.route_id, t.feed, CAST(d AS DATE) AS service_date
FROM timetable_trips t, generate_series({ARCHIVE_FIRST_DAY}, {ARCHIVE_LAST_DAY}, INTERVAL 1 DAY) g(d)
WHERE (t.service_id = 'WD' AND isodow(d) BETWEEN 1 AND 5) OR (t.service_id = 'WE' AND isodow(d) IN (6, 7))
"""

UNOBSERVED_TRIP_RUNS_SQL = f"""
SELECT r.trip_id, r.service_date, r.route_id, r.feed FROM ({_RUNS}) r
WHERE NOT EXISTS (SELECT 1 FROM ({STAGE_VEHICLE_POSITIONS_SQL}) p
                  WHERE p.trip_id = r.trip_id AND p.position_date = r.service_date)
"""

ROUTE_OBSERVATION_RATE_SQL = f"""
WITH runs AS ({_RUNS}),
seen AS (SELECT DISTINCT trip_id, position_date FROM ({STAGE_VEHICLE_POSITIONS_SQL})),
est AS (SELECT DISTINCT trip_id, position_date FROM ({PUNCTUALITY_MART_SQL}))
SELECT r.route_id, r.service_date, count(*) AS scheduled, count(s.trip_id) AS observed, count(e.trip_id) AS estimated,
       count(s.trip_id) / count(*) AS observed_share
FROM runs r
LEFT JOIN seen s ON s.trip_id = r.trip_id AND s.position_date = r.service_date
LEFT JOIN est e ON e.trip_id = r.trip_id AND e.position_date = r.service_date
GROUP BY 1, 2
"""

_PAIR_DISTANCE = _DISTANCE.replace("p.latitude", "a.lat").replace("p.longitude", "a.lon") \
    .replace("c.stop_lat", "b.lat").replace("c.stop_lon", "b.lon")

# Stop ids listed twice or more; the largest separation over all pairs of their distinct positions.
SHARED_STOP_CONFLICTS_SQL = f"""
WITH listed AS (
  SELECT stop_id, count(*) AS listings, list_sort(list_distinct(list(feed))) AS feeds
  FROM timetable_stops GROUP BY 1 HAVING count(*) >= 2),
pts AS (
  SELECT DISTINCT stop_id, stop_lat AS lat, stop_lon AS lon FROM timetable_stops
  WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL AND stop_id IN (SELECT stop_id FROM listed)),
spread AS (
  SELECT a.stop_id, count(DISTINCT (a.lat, a.lon)) AS positions, max(coalesce({_PAIR_DISTANCE}, 0.0)) AS sep
  FROM pts a JOIN pts b ON a.stop_id = b.stop_id GROUP BY 1)
SELECT l.stop_id, l.listings, l.feeds, coalesce(s.positions, 0) AS positions, s.sep AS max_separation_m
FROM listed l LEFT JOIN spread s ON l.stop_id = s.stop_id
"""

# Per-route mean delay over the whole mart, with no date or route filter.
STREAM_ROUTE_DELAY_SQL = f"""
SELECT route_id, avg(date_diff('minute', planned_arrival_time, actual_arrival_time)) AS avg_delay,
       count(*) AS arrivals
FROM ({PUNCTUALITY_MART_SQL}) GROUP BY 1
"""

# Freshness at the latest poll, counting only reports not after their own poll.
STREAM_FRESHNESS_SQL = """
SELECT make_timestamp(a * 1000000) AS as_of, make_timestamp(l * 1000000) AS latest, (a - l) / 3600.0 AS age_hours,
       CASE WHEN l IS NULL THEN 'error' WHEN (a - l) / 3600.0 <= 24 THEN 'pass'
            WHEN (a - l) / 3600.0 <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT max(poll_epoch) AS a, max(CASE WHEN e <= poll_epoch THEN e END) AS l
      FROM (SELECT poll_epoch, TRY_CAST(timestamp AS BIGINT) AS e FROM vehicle_positions))
"""


# ---------------------------------------------------------------------------
# Snapshot archive. A loadable line is one JSON object; poll_epoch comes from the path.
def _json_struct(key: str, fields: list[str], kinds: dict[str, str]) -> str:
    parts = []
    for f in fields:
        v = f"json_extract_string(line, '$.{key}.{f}')"
        if kinds.get(f) == "DOUBLE":
            v = (f"CASE WHEN json_type(line, '$.{key}.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
                 f"THEN CAST({v} AS DOUBLE) END")
        parts.append(f"'{f}': {v}")
    return f"CASE WHEN json_type(line, '$.{key}') = 'OBJECT' THEN {{{', '.join(parts)}}} END"


_DOUBLES = {f: "DOUBLE" for f in ("latitude", "longitude", "bearing", "speed")}
_LOADABLE = "CASE WHEN line IS NOT NULL AND json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"

READ_SNAPSHOTS_SQL = f"""
SELECT TRY_CAST(regexp_extract(path, 'poll_epoch=([0-9]+)', 1) AS BIGINT) AS poll_epoch,
       CASE WHEN json_type(line, '$.timestamp') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(line, '$.timestamp') END AS timestamp,
       {_json_struct('trip', ['tripId', 'startTime', 'startDate', 'routeId'], {})} AS trip,
       {_json_struct('position', ['latitude', 'longitude', 'bearing', 'speed'], _DOUBLES)} AS position,
       {_json_struct('vehicle', ['id', 'licensePlate'], {})} AS vehicle
FROM snapshot_lines WHERE {_LOADABLE}
"""

SNAPSHOT_LINE_REJECTS_SQL = f"""
SELECT path, line, CASE WHEN line IS NULL OR regexp_matches(line, '^\\s*$') THEN 'empty' ELSE 'malformed' END AS reason
FROM snapshot_lines WHERE NOT ({_LOADABLE})
"""

# Both loads read back together: every loadable line, with its top-level occupancyStatus text when present.
APPEND_RAW_PINGS_SQL = READ_SNAPSHOTS_SQL.replace(
    "AS vehicle\nFROM snapshot_lines",
    "AS vehicle,\n       CASE WHEN json_type(line, '$.occupancyStatus') IN ('OBJECT', 'ARRAY') "
    "THEN json_extract(line, '$.occupancyStatus')::VARCHAR "
    "ELSE json_extract_string(line, '$.occupancyStatus') END AS occupancyStatus\nFROM snapshot_lines")

_AS_OF = "(SELECT max(modified_at) + INTERVAL 1 SECOND FROM snapshot_lines)"

SELECT_SNAPSHOTS_SQL = f"""
SELECT path, modified_at, count(*) AS lines FROM snapshot_lines
WHERE modified_at >= {_AS_OF} - INTERVAL 1450 MINUTE AND modified_at < {_AS_OF}
GROUP BY 1, 2
"""

DAILY_REALTIME_LOAD_SQL = READ_SNAPSHOTS_SQL.replace(
    "FROM snapshot_lines WHERE",
    f"FROM snapshot_lines WHERE modified_at >= {_AS_OF} - INTERVAL 1450 MINUTE AND modified_at < {_AS_OF} AND",
)

# Arrivals derived from the pings of the latest daily load, poll_epoch ignored.
DAILY_MART_REFRESH_SQL = PUNCTUALITY_MART_SQL.replace("FROM vehicle_positions", f"FROM ({DAILY_REALTIME_LOAD_SQL})")

# Every landed snapshot file loaded once: the same rows as the whole archive.
STREAM_SNAPSHOT_LOAD_SQL = READ_SNAPSHOTS_SQL

# Raw pings written as snapshots and read back: every row, unchanged.
WRITE_SNAPSHOTS_SQL = "SELECT poll_epoch, timestamp, trip, position, vehicle FROM vehicle_positions"

# ---------------------------------------------------------------------------
# Merges at the default cutoff: the middle of the archive's poll range.
_CUTOFF = "(SELECT (min(poll_epoch) + max(poll_epoch)) // 2 FROM vehicle_positions)"
_STAGE_EARLY = STAGE_VEHICLE_POSITIONS_SQL.replace(
    "FROM vehicle_positions)", f"FROM vehicle_positions WHERE poll_epoch < {_CUTOFF})")
_STAGE_LATE = STAGE_VEHICLE_POSITIONS_SQL.replace(
    "FROM vehicle_positions)", f"FROM vehicle_positions WHERE poll_epoch >= {_CUTOFF})")

UPSERT_PINGS_SQL = f"""
WITH t AS ({_STAGE_EARLY}), b AS ({_STAGE_LATE})
SELECT * FROM b
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.position_timestamp IS NOT DISTINCT FROM t.position_timestamp
                    AND b.trip_id IS NOT DISTINCT FROM t.trip_id)
"""

_MART_EARLY = PUNCTUALITY_MART_SQL.replace(STAGE_VEHICLE_POSITIONS_SQL, _STAGE_EARLY)
_MART_MERGED = PUNCTUALITY_MART_SQL.replace(STAGE_VEHICLE_POSITIONS_SQL, UPSERT_PINGS_SQL)

UPSERT_ARRIVALS_SQL = f"""
WITH t AS ({_MART_EARLY}), b AS ({_MART_MERGED})
SELECT * FROM b
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.position_timestamp IS NOT DISTINCT FROM t.position_timestamp
                    AND b.trip_id IS NOT DISTINCT FROM t.trip_id AND b.stop_id IS NOT DISTINCT FROM t.stop_id)
"""

# ---------------------------------------------------------------------------
# Timetable tables after refresh and replace; empty text reads back as null.
TIMETABLE_REFRESH_SQL = """
SELECT feed, NULLIF(trip_id, '') AS trip_id, NULLIF(arrival_time, '') AS arrival_time,
       NULLIF(departure_time, '') AS departure_time, NULLIF(stop_id, '') AS stop_id, stop_sequence,
       NULLIF(stop_headsign, '') AS stop_headsign, shape_dist_traveled
FROM timetable_stop_times
"""

REPLACE_TIMETABLES_SQL = """
SELECT feed, trip_id, arrival_time, departure_time, stop_id, stop_sequence, stop_headsign, shape_dist_traveled
FROM timetable_stop_times WHERE feed <> 'feeder' OR stop_sequence % 2 = 0
"""

ARCHIVE_TIMETABLES_SQL = """
SELECT feed, DATE '2026-05-04' AS version, NULLIF(stop_id, '') AS stop_id, NULLIF(stop_code, '') AS stop_code,
       NULLIF(stop_name, '') AS stop_name, stop_lat, stop_lon
FROM timetable_stops
"""

# ---------------------------------------------------------------------------
# Every ping of a trip against every call on every service date around it.
SERVICE_DAY_ARRIVALS_SQL = f"""
WITH calls AS (
  SELECT DISTINCT trip_id, stop_id, stop_sequence, stop_lat, stop_lon, {_clock_seconds('arrival_time')} AS seconds
  FROM ({STOP_CALLS_WITH_COORDINATES_SQL})),
pairs AS (
  SELECT c.trip_id, c.stop_id, c.stop_sequence, CAST(p.actual_arrival_time AS DATE) - k AS service_date, p.actual_arrival_time,
         CAST(CAST(p.actual_arrival_time AS DATE) - k AS TIMESTAMP) + to_seconds(c.seconds) AS planned_arrival_time,
         p.route_id, {_DISTANCE} AS min_distance
  FROM ({STAGE_VEHICLE_POSITIONS_SQL}) p JOIN calls c ON p.trip_id = c.trip_id, (SELECT unnest(range(-1, 4))::INTEGER AS k)
  WHERE c.seconds IS NOT NULL)
SELECT trip_id, stop_id, stop_sequence, service_date, planned_arrival_time, actual_arrival_time, route_id, min_distance,
       date_diff('minute', planned_arrival_time, actual_arrival_time) AS delay_minutes
FROM pairs
WHERE min_distance IS NOT NULL AND abs(date_diff('second', planned_arrival_time, actual_arrival_time)) <= 3600
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_id, stop_sequence, service_date, planned_arrival_time
    ORDER BY min_distance, abs(date_diff('second', planned_arrival_time, actual_arrival_time)), actual_arrival_time) = 1
"""

SEGMENT_RUNNING_TIMES_SQL = f"""
WITH visits AS (
  SELECT route_id, trip_id, position_date, stop_sequence, stop_id,
         min(actual_arrival_time) AS seen, min(planned_arrival_time) AS planned
  FROM ({MART_SLICE_SQL}) GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY route_id, trip_id, position_date ORDER BY stop_sequence, stop_id) AS n FROM visits),
segments AS (
  SELECT a.route_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, CAST(hour(a.planned) AS INTEGER) AS hour,
         date_diff('second', a.planned, b.planned) AS planned_s, date_diff('second', a.seen, b.seen) AS observed_s
  FROM numbered a JOIN numbered b ON a.route_id IS NOT DISTINCT FROM b.route_id AND a.trip_id = b.trip_id
    AND a.position_date IS NOT DISTINCT FROM b.position_date AND b.n = a.n + 1)
SELECT route_id, from_stop_id, to_stop_id, hour, count(*) AS runs, avg(planned_s) AS planned_s, avg(observed_s) AS observed_s,
       quantile_cont(observed_s, 0.5) AS median_observed_s
FROM segments GROUP BY ALL
"""


def _wait(times: str) -> str:
    gaps = f"list_transform(range(2, len({times}) + 1), lambda i: {times}[i] - {times}[i - 1])"
    return f"list_sum(list_transform({gaps}, lambda g: g * g)) / nullif(2 * list_sum({gaps}), 0) / 60"


EXCESS_WAIT_BY_STOP_SQL = f"""
WITH planned AS (
  SELECT trip_id, stop_id, min(arrival_seconds % 86400) AS planned FROM ({ELIGIBLE_CALLS_SQL}) GROUP BY ALL),
seen AS (
  SELECT trip_id, stop_id, position_date, min(date_diff('second', CAST(position_date AS TIMESTAMP), actual_arrival_time)) AS seen
  FROM ({PUNCTUALITY_MART_SQL}) GROUP BY ALL),
stops AS (
  SELECT r.route_id, t.direction_id, p.stop_id, r.service_date, count(*) AS scheduled, count(s.seen) AS observed,
         list_sort(list(p.planned)) AS planned, coalesce(list_sort(list(s.seen) FILTER (s.seen IS NOT NULL)), []) AS seen
  FROM ({_RUNS}) r JOIN timetable_trips t ON t.trip_id = r.trip_id JOIN planned p ON p.trip_id = r.trip_id
  LEFT JOIN seen s ON s.trip_id = r.trip_id AND s.stop_id = p.stop_id AND s.position_date = r.service_date
  GROUP BY 1, 2, 3, 4)
SELECT route_id, direction_id, stop_id, service_date, scheduled, observed, {_wait('planned')} AS planned_wait,
       {_wait('seen')} AS observed_wait, {_wait('seen')} - {_wait('planned')} AS excess_wait
FROM stops WHERE scheduled >= 2
"""

DELAY_SUMS_SQL = f"""
SELECT position_date, route_id, CAST(hour(planned_arrival_time) AS INTEGER) AS hour, stop_lat, stop_lon,
       sum(date_diff('minute', planned_arrival_time, actual_arrival_time))::BIGINT AS total_delay, count(*) AS arrivals
FROM ({PUNCTUALITY_MART_SQL}) WHERE planned_arrival_time IS NOT NULL GROUP BY ALL
"""

POLLING_OUTAGES_SQL = f"""
WITH gaps AS (
  SELECT * FROM (SELECT poll_epoch AS last_poll, lead(poll_epoch) OVER (ORDER BY poll_epoch) AS next_poll
                 FROM (SELECT DISTINCT poll_epoch FROM vehicle_positions))
  WHERE next_poll - last_poll > 30),
spans AS (SELECT trip_id, min(s) AS a, max(s) AS b FROM (SELECT trip_id, {_clock_seconds('arrival_time')} AS s FROM timetable_stop_times)
          WHERE s IS NOT NULL GROUP BY 1),
runs AS (
  SELECT DISTINCT trip_id, d, epoch(d)::BIGINT - 28800 + a AS starts, epoch(d)::BIGINT - 28800 + b AS ends
  FROM timetable_trips JOIN spans USING (trip_id),
       generate_series({ARCHIVE_FIRST_DAY} - INTERVAL 5 DAY, {ARCHIVE_LAST_DAY} + INTERVAL 1 DAY, INTERVAL 1 DAY) g(d)
  WHERE (service_id = 'WD' AND isodow(d) BETWEEN 1 AND 5) OR (service_id = 'WE' AND isodow(d) IN (6, 7)))
SELECT last_poll, next_poll, CAST(ceil((next_poll - last_poll) / 30.0) - 1 AS BIGINT) AS missed_polls,
       count(trip_id) AS affected_runs, count(trip_id) FILTER (starts > last_poll AND ends < next_poll) AS hidden_runs
FROM gaps LEFT JOIN runs ON starts < next_poll AND ends > last_poll GROUP BY 1, 2
"""

_SINGLE_CALLS = "(trip_id, stop_id) NOT IN (SELECT (trip_id, stop_id) FROM timetable_stop_times GROUP BY trip_id, stop_id HAVING count(DISTINCT stop_sequence) > 1)"

TRIP_TURNAROUNDS_SQL = f"""
WITH seen AS (
  SELECT a.*, p.vehicle_id FROM ({SERVICE_DAY_ARRIVALS_SQL}) a JOIN ({STAGE_VEHICLE_POSITIONS_SQL}) p USING (trip_id, actual_arrival_time)
  WHERE p.vehicle_id IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (run ORDER BY actual_arrival_time, planned_arrival_time, stop_sequence, stop_id) AS n, count(*) OVER run AS size
  FROM (SELECT * FROM seen WHERE {_SINGLE_CALLS}) WINDOW run AS (PARTITION BY vehicle_id, service_date, trip_id)),
runs AS (
  SELECT vehicle_id, service_date, trip_id, a.actual_arrival_time AS begins, a.delay_minutes AS delay_after,
         b.actual_arrival_time AS ends, b.delay_minutes AS delay_at_end
  FROM placed a JOIN placed b USING (vehicle_id, service_date, trip_id) WHERE a.n = 1 AND b.n = b.size)
SELECT vehicle_id, service_date, trip_id, lag(trip_id) OVER day AS previous_trip_id,
       date_diff('second', lag(ends) OVER day, begins) AS layover_s, lag(delay_at_end) OVER day AS delay_before, delay_after
FROM runs WINDOW day AS (PARTITION BY vehicle_id, service_date ORDER BY begins, ends, trip_id)
QUALIFY previous_trip_id IS NOT NULL
"""

FLEET_STATUS_SQL = f"""
WITH latest AS (
  SELECT * FROM ({FLATTEN_PINGS_SQL}) WHERE vehicle_id IS NOT NULL AND epoch(position_timestamp) <= poll_epoch
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY position_timestamp DESC, trip_id NULLS LAST, route_id NULLS LAST,
                             latitude NULLS LAST, longitude NULLS LAST) = 1),
calls AS (SELECT *, {_clock_seconds('arrival_time')} AS seconds FROM ({STOP_CALLS_WITH_COORDINATES_SQL})),
pairs AS (
  SELECT p.vehicle_id, c.stop_id, c.stop_sequence, {_DISTANCE} AS distance_m, p.actual_arrival_time AS seen,
         CAST(CAST(p.actual_arrival_time AS DATE) - k AS TIMESTAMP) + to_seconds(c.seconds) AS planned_arrival_time
  FROM latest p JOIN calls c ON p.trip_id = c.trip_id, (SELECT unnest(range(-1, 5))::INTEGER AS k) WHERE c.seconds IS NOT NULL),
nearest AS (
  SELECT * FROM pairs WHERE distance_m IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY distance_m, abs(date_diff('second', planned_arrival_time, seen)),
                             planned_arrival_time, stop_sequence, stop_id) = 1)
SELECT vehicle_id, position_timestamp, trip_id, route_id, latitude, longitude, stop_id, stop_sequence, planned_arrival_time, distance_m,
       date_diff('minute', planned_arrival_time, seen) AS delay_minutes
FROM latest LEFT JOIN nearest USING (vehicle_id)
"""
