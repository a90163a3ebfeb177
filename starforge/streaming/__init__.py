"""Structured Streaming jobs for exports and sales deliveries."""
