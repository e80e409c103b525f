"""Structured Streaming jobs over the change feed and the action log.

Every job reads its feed as a file stream with a declared schema, keeps
its progress in a checkpoint below the shared folder, and writes each
micro-batch idempotently (a batch rewrites only its own ``batch_id``
folder, so a retried batch replaces its earlier attempt).  ``run_available``
processes everything available now and stops, which is how both scheduled
runs and tests drive the jobs; a restart resumes from the checkpoint.
"""
