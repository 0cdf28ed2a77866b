"""Structured Streaming jobs: change feeds kept applied, and running daily revenue."""
