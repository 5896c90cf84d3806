"""Text cleaning expressions shared by every table.

Scraped and spreadsheet text carries padding with ordinary spaces, tabs and the
ideographic space U+3000. Stripping uses the full set of characters that Python's
``str.isspace`` treats as whitespace, so a value is cleaned the same way whatever
tool produced it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point for which str.isspace() is true: ASCII controls 0x09-0x0D and
# 0x1C-0x1F, space, NEL, NBSP, OGHAM SPACE MARK, U+2000-U+200A, line and paragraph
# separators, narrow NBSP, medium math space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A number as published: ASCII digits with an optional decimal fraction.
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def ustrip(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; NULL stays NULL.

    Most values have none, which their first and last characters tell faster than a strip.
    """
    c = F.col(col) if isinstance(col, str) else col
    padded = F.substring(c, 1, 1).isin(*WHITESPACE) | F.substring(c, -1, 1).isin(*WHITESPACE)
    return F.when(padded, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)


def strip_or_empty(col: Column | str) -> Column:
    """Strip Unicode whitespace and turn NULL into the empty string."""
    return F.coalesce(ustrip(col), F.lit(""))


def parse_number(col: Column | str) -> Column:
    """Parse stripped text into a double when it is plain ASCII digits, else NULL.

    Empty text, 'N/A', dashes and full-width digits all give NULL, never NaN.
    """
    s = ustrip(col)
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def blank_to_null(col: Column | str) -> Column:
    """Stripped text, with the empty string mapped to NULL."""
    s = ustrip(col)
    return F.when(s != "", s)
