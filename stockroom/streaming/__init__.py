"""Structured Streaming jobs over the ledger and the movement-request feed."""
