"""Structured Streaming versions of the jobs.

Each takes a streaming DataFrame from any source and returns the started query. When restarted with
the same checkpoint, a query resumes where it stopped, with exactly-once semantics.
"""
