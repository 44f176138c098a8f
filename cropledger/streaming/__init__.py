"""Structured Streaming jobs that incrementally update tables as files and rows arrive.

Each module has a ``maintain_*`` function that starts a query on any streaming DataFrame, and a
``stream_*`` job that processes all available data in an archive table and returns the result. Late
data is always accepted, so no job uses a watermark. Results don't depend on arrival order, duplicates
or batch boundaries, and a job restarted with the same ``output_dir`` resumes where it stopped.
"""
