"""Character-level expressions: the cleaning rule and script classes.

The word test sees only ASCII digits, ASCII letters and the CJK unified
ideographs U+4E00 to U+9FA5.  Everything else is deleted, not replaced, so
its neighbours join.  All but :func:`clean_whole_col` are JVM expressions that
stay inside whole-stage code generation.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters that survive cleaning, as a Java regex class:
# 0-9, A-Z, a-z and U+4E00 to U+9FA5.
ALLOWED_CLASS = r"0-9A-Za-z\x{4E00}-\x{9FA5}"
REMOVED_PATTERN = f"[^{ALLOWED_CLASS}]"
HAN_FIRST = 0x4E00
HAN_LAST = 0x9FA5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_col(text) -> Column:
    """Delete every character outside the allowed set; NULL reads as ''."""
    return F.regexp_replace(F.coalesce(_col(text), F.lit("")), f"{REMOVED_PATTERN}+", "")


def _cleaned(text: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(text, f"{REMOVED_PATTERN}+", "")


def clean_whole_col(text) -> Column:
    """The same as :func:`clean_col`, through Arrow: much faster over a whole corpus, but outside of generated code."""
    return F.arrow_udf(_cleaned, StringType())(F.make_valid_utf8(F.coalesce(_col(text), F.lit(""))))


def code_point_col(ch) -> Column:
    """Unicode code point of a one-character string (supplementary planes included)."""
    return F.ascii(_col(ch)).cast("int")


def script_of_char(ch) -> Column:
    """'digit', 'upper', 'lower' or 'han' for a character that survives cleaning."""
    c = _col(ch)
    return (
        F.when(c.rlike("^[0-9]$"), F.lit("digit"))
        .when(c.rlike("^[A-Z]$"), F.lit("upper"))
        .when(c.rlike("^[a-z]$"), F.lit("lower"))
        .when(c.rlike(r"^[\x{4E00}-\x{9FA5}]$"), F.lit("han"))
    )


def script_of_word(word) -> Column:
    """'han' if every character is U+4E00-U+9FA5, 'ascii' if every one is an
    ASCII letter or digit, else 'mixed'."""
    w = _col(word)
    return (
        F.when(w.rlike(r"^[\x{4E00}-\x{9FA5}]+$"), F.lit("han"))
        .when(w.rlike("^[0-9A-Za-z]+$"), F.lit("ascii"))
        .otherwise(F.lit("mixed"))
    )
