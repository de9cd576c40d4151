"""Structured Streaming versions of the loads (see ``larder.streaming.jobs``)."""
