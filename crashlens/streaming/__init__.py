"""Structured Streaming jobs over arriving crash extracts.

Sources are file streams: each new file landing in a folder is read once, and
the stream's checkpoint records which files were taken, so a restart neither
skips nor repeats a file.  Jobs run with ``trigger(availableNow=True)`` by
default, which processes everything that has landed and stops; the same code
runs continuously with a processing-time trigger.
"""
