"""Text normalization on columns.

White space means Unicode white space (Java's ``(?U)\\s``) plus the four ASCII
separator controls U+001C to U+001F, which Python's ``str.strip`` also removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters trimmed from text, in code point order: the
# characters for which Python's str.isspace is true (tab, line feed, vertical
# tab, form feed, carriage return, the separators U+001C to U+001F, space,
# next line, no-break space, Ogham space mark, U+2000 to U+200A, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class.
WHITE_SPACE = r"[\s\x1c-\x1f]"


def strip_white_space(col: Column) -> Column:
    """Remove white space at both ends; inner white space and null are kept.

    Spark's ``trim`` with a character set runs in generated code, which is
    much cheaper than a Unicode regular expression.
    """
    return F.trim(col, F.lit(WHITE_SPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space; null stays null.

    A regular expression stops at the first other character, so long lines
    are not copied the way a trim would copy them.
    """
    return col.rlike(rf"(?U)^{WHITE_SPACE}*\z")


def lower_case(col: Column) -> Column:
    """``lower``, called only for text with capitals or other than ASCII characters.

    Its Unicode rules cost many times as much as the test, and most names need none.
    """
    return F.when(col.rlike(r"^[\x00-@\[-\x7f]*\z"), col).otherwise(F.lower(col))


def normalize_event(col: Column) -> Column:
    """Trim white space at both ends, then lower-case.  Null stays null."""
    return lower_case(strip_white_space(col))
