"""Change-feed jobs run as Structured Streaming queries with checkpoints."""
