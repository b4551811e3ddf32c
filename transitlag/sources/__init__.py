"""Readers and writers for payload files, the snapshot archive and timetable archives."""
