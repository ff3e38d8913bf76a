"""Incremental jobs on Structured Streaming that end equal to their batch counterparts.

Each stream reads new landing records from a folder, processes every
micro-batch with ``foreachBatch`` and writes idempotently per batch id, so a
stop and restart from the checkpoint neither loses nor repeats a record.
"""
