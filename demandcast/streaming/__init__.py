"""Structured Streaming ingestion of sale records and traffic."""
