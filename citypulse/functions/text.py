"""Text column helpers shared by the operators.

Spark's ``trim`` removes only the space character; these helpers strip any Unicode white
space, the way people read a field as blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, EDGE_WS, "")


def blank_to_empty(col: Column) -> Column:
    """Null becomes the empty string."""
    return F.coalesce(col, F.lit(""))


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return strip_ws(blank_to_empty(col)) == ""


def split_lines(col: Column) -> Column:
    """Split text into lines on LF or CRLF (a lone CR stays inside its line)."""
    return F.split(col, "\r?\n")


def collapse_ws(col: Column) -> Column:
    """Runs of white space become one space, and the ends are stripped."""
    return strip_ws(F.regexp_replace(col, r"(?U)\s+", " "))
