"""Structured Streaming jobs that keep their state in durable tables."""
