"""Structured Streaming versions of the profile counters, the CSV ingester and the
frozen recipe. State lives in the checkpoint folder, so a query that is stopped and
started again with the same checkpoint continues without losing or repeating rows."""
