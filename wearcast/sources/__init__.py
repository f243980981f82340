"""Readers for telemetry tables and delivered text files, and table sinks."""
