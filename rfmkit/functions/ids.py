"""Profile-id normalisation and validation, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space: spaces, tabs, line breaks, form feeds.
_EDGE_SPACE = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+\z"
# A profile id: 8-4-4-4-12 hexadecimal digits, either case, joined by dashes.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def strip_space(c: Column | str) -> Column:
    """The text without leading and trailing white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def lookup_key(c: Column | str) -> Column:
    """The matching key of a typed id: trimmed and lower-cased; NULL if empty."""
    t = strip_space(c)
    return F.when(F.length(t) > 0, F.lower(t))


def well_formed(c: Column | str) -> Column:
    """Whether a trimmed id has the 8-4-4-4-12 hexadecimal form."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(UUID_PATTERN)
