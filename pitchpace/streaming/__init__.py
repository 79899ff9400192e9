"""Structured Streaming jobs that keep stored tables up to date.

Corrections can arrive days late and must still be applied, so no watermark could safely evict
state. The jobs persist their state in partitioned tables instead. Each micro-batch appends new
frames and rewrites only the partitions with corrections, which cover a few minutes each. Results
are independent of arrival order, batch boundaries and restarts.
"""
