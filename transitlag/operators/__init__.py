"""DataFrame operators: staging, timetable dimensions, arrivals, reports and quality checks."""
