"""Column expressions for text cells: blank tests and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: ASCII white space plus every space separator
# (no-break space, ideographic full-width space, ...).
_WS = r"[\s\p{Z}]"


def is_blank(col: Column) -> Column:
    """Null, empty, or only white space (Unicode spaces included)."""
    return col.isNull() | col.rlike(f"^{_WS}*$")


def non_empty(col: Column) -> Column:
    """Present and not the empty string (white space counts as a value)."""
    return col.isNotNull() & (col != F.lit(""))


def null_if_empty(col: Column) -> Column:
    return F.when(non_empty(col), col)


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def list_pieces(col: Column, sep: str = ",") -> Column:
    """Array of the trimmed, non-empty pieces of a delimited list, order kept.

    Null or blank input gives an empty array.
    """
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), sep), strip_ws)
    return F.filter(pieces, lambda p: p != F.lit(""))


def distinct_pieces(col: Column, sep: str = ",") -> Column:
    """Like `list_pieces` with repeated pieces kept once (first position wins)."""
    return F.array_distinct(list_pieces(col, sep))
