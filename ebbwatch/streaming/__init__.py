"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one output directory and resumes from it with
exactly-once semantics. The jobs do not use event-time watermarks, which would make results depend
on the order in which events arrive.
"""
