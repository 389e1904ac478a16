"""Structured Streaming jobs over the order and decision queues."""
