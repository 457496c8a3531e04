"""Structured Streaming jobs: incremental refinement and failure alarms over arriving points."""
