"""Spark jobs that turn hand-formatted coffee statistics into tidy supply, trade and price tables."""

__version__ = "0.1.0"
