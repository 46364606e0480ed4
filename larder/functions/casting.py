"""Lenient reading of integer fields that arrive as text.

Exports write numeric order fields as text with stray forms: padding
(`` 4``), zero padding (``0012``), a fraction (``15.0``, ``4.9``), a sign
(``+8``). The raw loader keeps the value whenever the text is a number and
drops the fraction toward zero, like Spark's non-ANSI cast, and gives NULL for
everything else (empty text, names, exponents, values beyond 32 bits).

Plain numbers (digits with at most one point, whole part up to nine digits,
which always fits 32 bits) are read with string functions and a cast that
cannot fail. Anything else (signs, padding, junk) takes one ``regexp_replace``
that turns every readable form into plain digits, then a ``try_cast``: a
``try_cast`` that fails (``'15.0'`` under ANSI rules) pays for a caught
exception per value, so only the few unreadable texts reach that case. All of
it stays inside whole-stage code generation; keeping the common case cheap
matters because the optimizer may copy the expression into pushed-down filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space, an optional sign, then digits with an optional fraction; at least
# one digit or a point must follow the sign. White space is what Spark's cast
# trims (code points up to U+0020), so both paths agree. The rewrite keeps the
# sign and the whole part ("-4.9" -> "-04", "." -> "0"); text that does not
# match is left as it is, and try_cast turns it into NULL.
LENIENT_INT_PATTERN = r"^[\x00-\x20]*(?<sign>[+-]?)(?=[\d.])(?<whole>\d*)(?:\.\d*)?[\x00-\x20]*$"
LENIENT_INT_REWRITE = "${sign}0${whole}"


def lenient_int(col: Column | str) -> Column:
    """Read text as a 32-bit integer, truncating a fraction; NULL when not a number."""
    c = F.col(col) if isinstance(col, str) else col
    rest = F.translate(c, "0123456789", "")
    whole = F.substring_index(c, ".", 1)
    plain = (F.length(c) >= 1) & ((rest == F.lit("")) | (rest == F.lit("."))) & (F.length(whole) <= 9)
    plain_value = F.when(whole == F.lit(""), F.lit(0)).otherwise(whole.cast("int"))
    rewritten = F.regexp_replace(c, F.lit(LENIENT_INT_PATTERN), F.lit(LENIENT_INT_REWRITE)).try_cast("int")
    return F.when(plain, plain_value).otherwise(rewritten)


def read_ints(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the named text columns with their lenient integer reading, in place."""
    return df.withColumns({c: lenient_int(c) for c in columns})
