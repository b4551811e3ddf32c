"""What a small batch of pings costs: stored rows that it leaves alone take no part in its work."""

import datetime as dt

import golden
from transitlag.operators import pings
from transitlag.plans import store
from transitlag.schemas import STAGED_PINGS


def _bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_clearing_days_without_stored_rows_takes_no_job_for_each(spark, tmp_path):
    path = str(tmp_path / "staged")
    store.write_partitioned(pings.stage_pings(golden.raw_pings(spark)), path, "position_date")
    stored = _bag(store.read_table(spark, path, STAGED_PINGS))
    sc = spark.sparkContext
    sc.setJobGroup("clear absent days", "")
    store.clear_partitions(spark, path, STAGED_PINGS, "position_date", [dt.date(2030, 1, 1 + i) for i in range(20)])
    jobs = len(sc.statusTracker().getJobIdsForGroup("clear absent days"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 10
    assert _bag(store.read_table(spark, path, STAGED_PINGS)) == stored
