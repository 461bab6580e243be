"""Text normalisation.

Spark's ``trim`` strips only the space character, while the raw exports carry tabs,
newlines and no-break spaces around values. These helpers strip every Unicode
white-space character from both ends and keep inner characters as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space, en quad through hair space,
# line and paragraph separators, narrow no-break space, medium math space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    "           "
    "    　"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip white space of any kind from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def norm(c) -> Column:
    """Trim white space of any kind, then lower-case."""
    return F.lower(trim_ws(c))
