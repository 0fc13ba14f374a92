"""Structured Streaming versions of the event log and its running totals."""
