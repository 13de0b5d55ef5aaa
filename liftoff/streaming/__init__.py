"""Structured Streaming ingestion of landed launch documents."""
