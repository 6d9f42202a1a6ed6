"""carelens.functions."""
