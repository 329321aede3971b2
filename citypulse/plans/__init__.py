"""Composed jobs: builds, investigations and the per-table entry points."""
