"""Structured Streaming jobs over delivery records and landing files.

Each stream keeps its progress in a Spark checkpoint and is run with an
``availableNow`` trigger: it processes everything that has arrived, in micro-batches,
and stops.  Restarted with the same checkpoint, it resumes after the last completed
micro-batch.
"""
