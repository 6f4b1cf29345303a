"""Structured Streaming jobs: incremental ingest, curation, run logs, counts and alerts.

Streams run with ``availableNow`` triggers: they process what has arrived, record their
progress in a checkpoint and stop, so a rerun picks up only new input. Tables are kept as
the rows that each micro-batch changed, written once: a micro-batch replayed after a
failure finds its own result, and nothing is lost or counted twice.
"""
