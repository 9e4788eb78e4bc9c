"""Incremental ingestion of release feeds with Structured Streaming."""
