"""Text column expressions used before export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, line
# breaks).  Control characters such as U+0096 are not white space and stay.
UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def strip_edges(value: Column) -> Column:
    """Remove outer Unicode white space; inner characters are kept."""
    return F.regexp_replace(value, UNICODE_EDGE_SPACE, "")


def clean(value: Column) -> Column:
    """Outer white space stripped; an empty result becomes NULL."""
    return F.nullif(strip_edges(value), F.lit(""))
