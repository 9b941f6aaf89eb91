"""Streaming jobs, run over all available input."""
