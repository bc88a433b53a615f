"""Incremental jobs on Structured Streaming: progress lives in checkpoints, output in append-only sinks."""
