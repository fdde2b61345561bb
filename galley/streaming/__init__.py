"""Structured Streaming jobs: continuous stage loads and running daily sales."""
