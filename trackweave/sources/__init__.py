"""Data sources and sinks: tables, log files, topics, CSV reports and scratch storage."""
