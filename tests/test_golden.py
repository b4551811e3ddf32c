"""The hand-worked fixture: ties, first/last stop rules, service hours, day anchoring, repeat visits."""

import datetime as dt
from fractions import Fraction

import golden
from transitlag.operators import arrivals, pings, reports


def _mart(spark):
    staged = pings.stage_pings(golden.raw_pings(spark))
    return staged, arrivals.punctuality_mart(staged, golden.stops(spark), golden.stop_times(spark))


def test_staging_collapses_repeats_and_tripless_pings(spark):
    staged, _ = _mart(spark)
    assert staged.count() == 12
    tripless = staged.filter("trip_id IS NULL").collect()
    assert len(tripless) == 1 and tripless[0].vehicle_id == "V7"


def test_mart_matches_hand_worked_rows(spark):
    _, mart = _mart(spark)
    got = []
    for r in reports.with_delay(mart).collect():
        assert r.position_date == dt.date(2026, 3, 23)
        got.append((r.trip_id, r.route_id, r.stop_id, r.stop_sequence, r.actual_arrival_time.strftime("%H:%M:%S"),
                    r.planned_arrival_time.strftime("%H:%M:%S"), r.planned_departure_time.strftime("%H:%M:%S"),
                    round(r.min_distance, 2), r.delay))
    assert sorted(got) == sorted(golden.EXPECTED_MART)


def test_departure_before_arrival_past_midnight(spark):
    _, mart = _mart(spark)
    c = mart.filter("trip_id = 'C'").first()
    assert c.planned_departure_time < c.planned_arrival_time


def test_reports(spark):
    _, mart = _mart(spark)
    avg = reports.average_delay(mart).first()
    assert Fraction(avg.avg_delay).limit_denominator(100) == Fraction(22, 9) and avg.arrivals == 9
    by_route = {r.route_id: Fraction(r.avg_delay).limit_denominator(100) for r in reports.delay_by_route(mart).collect()}
    assert by_route == {"R3": Fraction(13, 3), "R1": Fraction(5, 3), "R2": Fraction(4, 3)}
    ranked = [r.route_id for r in reports.most_delayed_routes(mart).orderBy("rank").collect()]
    assert ranked == ["R3", "R1", "R2"]
    assert [r.route_id for r in reports.most_delayed_routes(mart, k=1).collect()] == ["R3"]
    by_hour = {r.hour_label: (Fraction(r.avg_delay).limit_denominator(100)) for r in reports.delay_by_hour(mart).collect()}
    assert by_hour == {"05 AM": 0, "08 AM": Fraction(5, 3), "09 AM": 1, "10 AM": 6, "10 PM": 4}
    loc = {(r.stop_lat, r.stop_lon): (r.total_delay, r.arrivals) for r in reports.delay_by_location(mart).collect()}
    assert loc == {(3.11, 101.6): (5, 2), (3.12, 101.6): (4, 4), (3.2, 101.7): (1, 1), (3.21, 101.7): (11, 1),
                   (3.22, 101.7): (1, 1)}


def test_output_independent_of_input_order_and_partitioning(spark):
    staged, mart = _mart(spark)
    shuffled = golden.raw_pings(spark, list(reversed(golden.PINGS))).repartition(5)
    again = arrivals.punctuality_mart(pings.stage_pings(shuffled), golden.stops(spark).repartition(3),
                                      golden.stop_times(spark).repartition(4))
    assert sorted(map(tuple, mart.collect())) == sorted(map(tuple, again.collect()))


def test_trip_under_two_routes_gets_a_minimum_per_route(spark):
    extra = golden.PINGS + [(1774224380, "A", "R9", 3.11, 101.6001, "V9")]
    staged = pings.stage_pings(golden.raw_pings(spark, extra))
    mart = arrivals.punctuality_mart(staged, golden.stops(spark), golden.stop_times(spark))
    routes = {r.route_id for r in mart.filter("trip_id = 'A' AND stop_id = 'st2'").collect()}
    assert routes == {"R1", "R9"}


def test_null_coordinates_never_win(spark):
    rows = [(1774224300, "A", "R1", None, None, "V1"), (1774224400, "A", "R1", 3.2, 101.6, "V1")]
    mart = arrivals.punctuality_mart(pings.stage_pings(golden.raw_pings(spark, rows)), golden.stops(spark),
                                     golden.stop_times(spark))
    assert mart.filter("latitude IS NULL").count() == 0
    only_null = arrivals.punctuality_mart(pings.stage_pings(golden.raw_pings(spark, rows[:1])), golden.stops(spark),
                                          golden.stop_times(spark))
    assert only_null.count() == 0


def test_mart_independent_of_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        _, mart = _mart(spark)
        got = sorted((r.trip_id, r.stop_id, r.actual_arrival_time.strftime("%H:%M:%S"),
                      r.planned_arrival_time.strftime("%H:%M:%S"), r.delay)
                     for r in reports.with_delay(mart).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert got == sorted((t, s, a, p, d) for t, _, s, _, a, p, _, _, d in golden.EXPECTED_MART)
