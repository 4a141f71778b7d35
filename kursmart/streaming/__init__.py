"""Structured Streaming forms of the loads: files land, micro-batches apply them to published tables."""
