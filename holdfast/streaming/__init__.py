"""Structured Streaming jobs.

Each job reads an input table as a file stream and keeps a stored table
current from ``foreachBatch``: every micro-batch is merged so that running the
same batch again (after a failure) changes nothing, and the stream's
checkpoint records progress so a restart resumes where it stopped. The jobs
run with ``availableNow`` triggers: they process what has arrived, then stop.
"""

__all__ = [
]
