"""Structured Streaming jobs. Each ``start_*`` function takes a :class:`~tickpane.streaming.runtime.Run`."""
