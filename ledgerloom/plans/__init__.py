"""Batch jobs. Each reads table folders, applies operators and publishes a single snapshot.

Every job is idempotent: rerunning it after an interruption or by mistake posts no duplicates.
`marks` are completion markers published atomically with a job's results; `plans.full_run` uses
them to skip completed stages.
"""
