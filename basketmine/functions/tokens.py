"""Turning raw text into item tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line or an item: U+0000 to U+0020.
EDGE_CHARS = "".join(map(chr, range(0x21)))
# Characters that separate tokens inside a line: space, tab, CR, LF, VT, FF.
SEPARATORS = "[ \\t\\r\\n\\x0B\\f]+"


def strip_edges(col: Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends of a string.

    Left to itself Spark's ``trim`` removes only spaces, so tabs and carriage
    returns would survive and produce empty tokens.
    """
    return F.btrim(col, F.lit(EDGE_CHARS))


def split_tokens(line: Column) -> Column:
    """Split a raw line into its item tokens, in line order with repeats.

    A null, blank or whitespace-only line gives an empty array.  No-break and
    ideographic spaces are not separators, so a token may hold one; case and
    every other character are kept.
    """
    stripped = strip_edges(line)
    return (
        F.when(line.isNull() | (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATORS))
    )


def clean_item(item: Column) -> Column:
    """An item code as scanned at a till, with U+0000-U+0020 stripped from both
    ends; null when the code is null or nothing is left.  Case, zero-width and
    non-ASCII characters are kept."""
    stripped = strip_edges(item)
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)
