"""Structured Streaming jobs that keep cohort, features and daily counts current."""
