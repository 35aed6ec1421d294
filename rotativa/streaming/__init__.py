"""Structured Streaming versions of the ingest and counting jobs.

Every stream reads with an explicit schema, keeps its progress in a checkpoint folder,
and writes through an exactly-once file sink (or an idempotent ``foreachBatch`` table for
running aggregates), so a stopped stream resumes without losing or repeating rows.
"""
