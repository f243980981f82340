"""Structured Streaming jobs over the in-service feed.

The feed is a folder where Parquet files of service readings land in arrival
order. Jobs read it with the declared schema, keep per-engine state across
micro-batches in Spark's state store, write through exactly-once or
idempotent sinks, and resume from their checkpoint after a stop.
"""
