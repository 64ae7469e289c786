"""Readers: stored tables, CSV deliveries, JSON insert requests, backup listings."""
