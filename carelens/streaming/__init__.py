"""carelens.streaming."""
