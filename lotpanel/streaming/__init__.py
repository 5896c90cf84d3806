"""Structured Streaming jobs: continuous page extraction, keyed upserts of scraped
rows and running probe-status counts, each restartable from its checkpoint."""
