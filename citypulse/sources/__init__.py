"""Readers for the panel and the run-record tables."""
