"""Structured Streaming jobs: leaderboards, the total ranker, the growing mention graph and feed ingest."""
