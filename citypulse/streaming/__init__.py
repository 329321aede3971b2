"""Structured Streaming jobs that keep signals and memory current."""
