"""Streaming jobs that incrementally update tables as new files arrive.

Rows may be duplicated or arrive arbitrarily late, so no watermark can safely expire a job's state.
State is therefore stored in tables rather than on executors, and is committed in the same snapshot
as the results and the batch ID. Each micro-batch is applied exactly once, and results do not
depend on arrival order, batch boundaries or restarts.
"""
