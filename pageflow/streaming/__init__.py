"""Structured Streaming jobs over raw hourly log files as they land."""
