"""Sources and sinks: raw tables, staged copies and published snapshots."""
