"""Reports over a stored mart: they follow from its rows and read only the days asked for."""

import os

from frames import assert_same_bag, duck, duck_rows, spark_rows
from transitlag.operators import equivalent_sql as Q
from transitlag.plans import jobs


def test_dashboard_reports_from_a_stored_mart(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    assert_same_bag(spark_rows(jobs.publish_dashboard_reports(spark, folder)), duck_rows(duck(folder), Q.DASHBOARD_REPORTS_SQL))

    mart, nowhere = str(tmp_path / "mart"), str(tmp_path / "no inputs here")
    jobs.write_mart_layout(spark, folder, mart)
    day = {"start_date": "2026-05-05", "end_date": "2026-05-05"}
    target = str(tmp_path / "reports")
    published = jobs.publish_dashboard_reports(spark, nowhere, **day, routes=["B100"], mart=mart, target=target)
    assert sorted(os.listdir(target)) == ["average", "hour", "location", "route"]
    by_route = published.where("report = 'route'").select("route_id", "avg_delay", "arrivals")
    report = jobs.delay_by_route(spark, nowhere, **day, routes=["B100"], mart=mart)
    assert_same_bag(spark_rows(by_route), spark_rows(report))
    assert_same_bag(spark_rows(report), spark_rows(jobs.delay_by_route(spark, folder, **day, routes=["B100"])))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(position_date" in plan

    nothing = jobs.publish_dashboard_reports(spark, nowhere, routes=["no such route"], mart=mart).collect()
    assert [tuple(r) for r in nothing] == [("average", None, None, None, None, None, None, 0)]
