"""Streaming and incremental jobs: answering requests as they arrive, an
hourly request monitor, the latest request per session, and refreshing the
prepared cutoffs one yearly sheet at a time."""
