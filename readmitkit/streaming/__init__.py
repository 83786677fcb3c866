"""Structured Streaming jobs: live KPIs over arriving extracts, and the
correction feed (applied corrections, hourly counts, late messages)."""
