"""Structured Streaming jobs that keep the tables of a lakehouse up to date."""
