"""Structured Streaming jobs that process the available data, stop, and resume from a checkpoint on the next run."""
