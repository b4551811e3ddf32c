"""How arrivals are computed: the pairs of pings and stops are many, so they must not be sorted or shuffled."""

import golden
from transitlag.operators import arrivals, pings


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_are_reduced_before_they_are_ranked(spark):
    staged = pings.stage_trip_runs(golden.raw_pings(spark))
    plan = _plan(arrivals.closest_approach(staged, golden.stops(spark), golden.stop_times(spark)))
    rank = plan.index("Window [rank(distance")
    assert plan.index("Aggregate [", rank) < plan.index("Join ", rank)


def test_trip_runs_give_the_same_arrivals_as_staged_pings(spark):
    raw, timetable = golden.raw_pings(spark), (golden.stops(spark), golden.stop_times(spark))
    by_run = arrivals.punctuality_mart(pings.stage_trip_runs(raw), *timetable)
    plain = arrivals.punctuality_mart(pings.stage_pings(raw), *timetable)
    assert by_run.columns == plain.columns
    assert sorted(map(tuple, by_run.collect())) == sorted(map(tuple, plain.collect()))
