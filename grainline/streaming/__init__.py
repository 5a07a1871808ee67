"""Structured Streaming jobs that keep ledger and lifecycle state current."""
