"""Readers and writers for log files, the roster, leaderboards, reports and state tables."""
