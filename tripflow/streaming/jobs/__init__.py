"""Streaming job definitions.

Each job takes a :class:`~tripflow.streaming.job.StreamJob` and its input streams, starts its queries,
and returns a function that reads the current result. Jobs run on both live and stored input.
"""
