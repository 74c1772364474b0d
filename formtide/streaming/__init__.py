"""Structured Streaming versions of the batch jobs.

Each ``*_job`` function builds a long-running ``StreamJob`` that reads from inbox directories.
Each ``stream_*`` function replays complete stored logs through a job, as in a backfill, and returns
the resulting output.
"""
