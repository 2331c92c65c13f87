"""Structured Streaming forms of the landing monitor, the quarantine and the refresh."""
