"""Structured Streaming jobs over feeds arriving as files in a folder (or on a
topic): ingest with quarantine, windowed counts and rankings with event-time
lateness, stream-stream joins and keyed state with timers."""
