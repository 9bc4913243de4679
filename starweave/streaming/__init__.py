"""Structured Streaming versions of the document jobs.

Order documents arrive as files (one delivery batch per file) and are read with
``readStream``; state (seen order ids, first sightings, per-day totals) lives in the
state store under the query's checkpoint, so a restarted query resumes where the last
committed micro-batch ended. Sinks are written so that replaying a micro-batch after a
failure replaces its output instead of duplicating it.
"""
