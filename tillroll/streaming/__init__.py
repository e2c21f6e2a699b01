"""Structured Streaming jobs that incrementally update stored tables.

Results depend only on the messages, regardless of arrival order, batch boundaries or restarts.
"""
