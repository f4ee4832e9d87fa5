"""Normalising free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def trim_white_space(label: str | Column) -> Column:
    """The label without white space at either end (no regular expression involved)."""
    col = F.col(label) if isinstance(label, str) else label
    return F.btrim(col, F.lit(WHITE_SPACE))


def normalise_label(label: str | Column) -> Column:
    """Trimmed of white space and lower-cased."""
    return F.lower(trim_white_space(label))
