"""Structured Streaming jobs.

Each job reads a streaming DataFrame and writes through ``foreachBatch``
into numbered folders (``batch=N``) under an output folder: a retried
micro-batch overwrites its own folder, Spark's ``_SUCCESS`` marker tells
readers which folders are complete, and the query checkpoint records which
input has been processed, so a restart neither repeats nor loses work.
"""
