"""Structured Streaming forms of the report jobs.

Each stream keeps its progress in a checkpoint folder, so a stopped stream
resumes where it left off: no input is lost or counted twice. Outputs are
written per micro-batch with idempotent partition overwrites keyed by the
batch id, so a replayed micro-batch rewrites, never duplicates.
"""
