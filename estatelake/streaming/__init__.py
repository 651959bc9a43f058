"""Structured Streaming jobs: landed tables read as file streams, checkpointed in the
shared folder, with sinks that make every micro-batch idempotent (exactly once
across stops and restarts)."""
