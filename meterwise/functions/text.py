"""Text rules of ingest.

Producers pad values with all kinds of Unicode white space. Trimming follows
the ECMAScript definition of white space and line terminators, which is wider
than Spark's ``trim`` (spaces only) and narrower than ``\\s`` in Unicode mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ECMAScript WhiteSpace and LineTerminator code points, as a Java regex class:
# tab, LF, VT, FF, CR, space, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE, and the byte-order mark.
JS_WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"
)


def js_trim(col: Column) -> Column:
    """Strip leading and trailing ECMAScript white space; case is kept."""
    pattern = rf"\A{JS_WHITESPACE_CLASS}+|{JS_WHITESPACE_CLASS}+\z"
    return F.regexp_replace(col, pattern, "")


def is_usable(col: Column) -> Column:
    """True when something is left after :func:`js_trim` and the text holds no U+0000."""
    return col.rlike(rf"\A{JS_WHITESPACE_CLASS}*+[^\x00]++\z")
