"""citypulse: find and explain unusual movements in city-level retail sales, on Spark.

The library rolls a store x product x day panel up to daily city facts, computes expected
sales from recent and same-weekday history, labels drops and lifts, gathers the evidence
around each one, audits the written decision briefs and keeps the results current as new
panel rows arrive. Every operator maps DataFrames to DataFrames over all cities and days at
once; a lookup for one city-day is a filter on the result.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
