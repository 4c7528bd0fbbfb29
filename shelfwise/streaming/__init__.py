"""Structured Streaming jobs that keep stored tables up to date.

Late events are always processed, so no job uses an event-time watermark. Every write is keyed by
its micro-batch, which gives exactly-once semantics when Spark replays a batch after a failure.
"""
