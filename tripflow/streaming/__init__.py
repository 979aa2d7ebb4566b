"""Structured Streaming: sources, sinks, windows, joins and state. The jobs are in ``jobs``."""
