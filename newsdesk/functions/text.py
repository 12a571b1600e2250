"""Text helpers: trimming roster keys, parsing publication times and goals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``strip``: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def publication_date(col: Column | str) -> Column:
    """Date of a publication text ``H:M d/m/yyyy``; NULL when malformed.

    Outer white space is trimmed and inner runs collapse to one space, then
    hour, minute, day and month may have one or two digits. Impossible dates
    such as 31/02 and any other format give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    normal = F.regexp_replace(strip(c), r"\s+", " ")
    shaped = normal.rlike(r"^\d{1,2}:\d{1,2} \d{1,2}/\d{1,2}/\d{4}$")
    return F.when(shaped, F.try_to_date(normal, "H:m d/M/yyyy"))


def integer_goal(col: Column | str) -> Column:
    """A goal typed by hand, read as an integer only when it is one.

    ``' 3 '`` gives 3; ``'2.5'``, ``'n/a'``, ``''``, NULL and integers beyond
    64 bits give NULL.
    """
    c = strip(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast("bigint"))
