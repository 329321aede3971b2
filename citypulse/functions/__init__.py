"""Column-level helpers: rounding, percent changes, audits and text rules."""
