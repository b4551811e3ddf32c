"""Column expressions used throughout the pipeline.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation; none is a UDF.
"""

from transitlag.functions.clocks import (
    clock_hour,
    clock_parts,
    clock_seconds,
    planned_datetime,
    service_date,
)
from transitlag.functions.geo import distance_m
from transitlag.functions.labels import hour_label, location_label, member_table_name, ping_json
from transitlag.functions.timeutil import (
    delay_minutes,
    elapsed_minutes,
    epoch_seconds,
    epoch_to_instant,
    hour_of_day,
    local_date,
    local_datetime,
)

__all__ = [
    "clock_hour",
    "clock_parts",
    "clock_seconds",
    "planned_datetime",
    "service_date",
    "distance_m",
    "hour_label",
    "location_label",
    "member_table_name",
    "ping_json",
    "hour_of_day",
    "delay_minutes",
    "elapsed_minutes",
    "epoch_seconds",
    "epoch_to_instant",
    "local_date",
    "local_datetime",
]
