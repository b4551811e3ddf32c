"""Reports without a SQL statement, checked against plain-Python computations on the same rows."""

import math
import os
from collections import defaultdict

import numpy as np

from transitlag.inputs import read_table
from transitlag.operators import quality


def _haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_shared_stop_conflicts(spark, data_dir):
    for name in ("sf0.01", "odd"):
        stops = read_table(spark, os.path.join(data_dir, name), "timetable_stops")
        rows = stops.collect()
        by_id = defaultdict(list)
        for r in rows:
            by_id[r.stop_id].append(r)
        want = {}
        for sid, rs in by_id.items():
            if len(rs) < 2:
                continue
            pts = sorted({(r.stop_lat, r.stop_lon) for r in rs if r.stop_lat is not None and r.stop_lon is not None})
            sep = max((_haversine(a, b) for a in pts for b in pts), default=None) if pts else None
            want[sid] = (len(rs), sorted({r.feed for r in rs}), len(pts), sep)
        got = {r.stop_id: (r.listings, list(r.feeds), r.positions, r.max_separation_m)
               for r in quality.shared_stop_conflicts(stops).collect()}
        assert set(got) == set(want)
        for sid, (n, feeds, npos, sep) in want.items():
            g = got[sid]
            assert g[:3] == (n, feeds, npos)
            assert (g[3] is None) == (sep is None)
            if sep is not None:
                assert abs(g[3] - sep) < 1e-6 * max(1.0, sep)
