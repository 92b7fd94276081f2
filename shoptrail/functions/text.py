"""Expressions for brand names and dot-separated category paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    substring_index,
    trim,
    when,
)

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def strip_or_default(text: Column | str, default: str) -> Column:
    """Trim leading and trailing space separators, returning ``default`` if the result is empty or null."""
    # ASCII fast path: trimming a character set is ten times slower, and ASCII has only one space separator.
    is_ascii = octet_length(text) == length(text)
    stripped = when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACE_SEPARATORS)))
    return coalesce(nullif(stripped, lit("")), lit(default))


def path_level(path: Column | str, level: int) -> Column:
    """Return the segment of a dot-separated path at ``level`` (1-based), or an empty string if the path is shorter."""
    # Several times faster than split_part, which compiles a pattern for every row.
    padded = concat(path, lit("." * (level - 1))) if level > 1 else path
    return substring_index(substring_index(padded, ".", level), ".", -1)
