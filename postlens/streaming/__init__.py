"""Structured Streaming jobs that keep outputs up to date as input arrives."""
