"""Incremental forms of the batch reports, fed by Structured Streaming."""
