"""Typed table scans and writes, and the order-message codec."""
