"""Bus punctuality from GTFS Realtime vehicle positions and GTFS timetables, on Spark.

Subpackages:

* ``functions`` - column expressions (clocks, local time, distance, delay, labels);
* ``operators`` - DataFrame operators: ping staging, timetable dimensions,
  closest-approach arrivals, dashboard and quality reports;
* ``sources`` - realtime payloads, the JSON-lines snapshot archive and timetable archives;
* ``plans`` - stored tables (merge, partition replace), the daily pipeline and folder jobs;
* ``streaming`` - Structured Streaming ingestion and incremental maintenance.
"""
