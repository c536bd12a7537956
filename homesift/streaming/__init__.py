"""Structured Streaming jobs that incrementally update stored tables.

The jobs never drop late data, so none uses a watermark: results are independent of row order, duplicates,
micro-batch boundaries and restarts. Each job has a class that can consume a live stream and a function
that replays a stored table through it.
"""
