"""Streaming jobs that update versioned tables, committing one snapshot per micro-batch."""
