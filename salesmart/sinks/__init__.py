"""Sinks: JSON snapshots, grouped snapshots and CSV exports."""
