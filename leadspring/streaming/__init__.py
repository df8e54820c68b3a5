"""Structured Streaming jobs that process files as they arrive.

These jobs must not drop late data, so they do not use watermarks. Each stores its checkpoint and
tables in one ``output`` folder and resumes from the checkpoint when restarted on that folder.
"""
