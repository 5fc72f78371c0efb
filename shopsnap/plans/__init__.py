"""Composed jobs: the snapshot plan, publishing and the ready-to-run jobs."""
