"""Stored tables, the daily batch pipeline and jobs over a dataset folder."""
