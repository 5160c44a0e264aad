"""Structured Streaming jobs that keep curated tables and features current."""
