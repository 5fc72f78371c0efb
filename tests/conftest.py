"""Fixtures of all tests; see ``support``."""

from support import scratch, spark

__all__ = ["scratch", "spark"]
