"""Structured Streaming jobs: event-time windows with lateness, de-duplication,
dead-letter routing and restart from checkpoints."""
