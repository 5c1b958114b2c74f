"""Data sources: stored datasets, the message bus and replays of stored rows."""
