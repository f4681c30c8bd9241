"""Text normalisation for grouping dirty names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (including no-break
# and ideographic spaces and the ASCII separator controls).
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove surrounding white space, Unicode-aware."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def name_key(col: Column | str) -> Column:
    """Grouping key for a name: surrounding white space removed, lower-cased, accents kept."""
    return F.lower(strip_unicode(col))
