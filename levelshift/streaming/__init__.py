"""Structured Streaming versions of the counting, deduplication, quarantine and detection jobs."""
