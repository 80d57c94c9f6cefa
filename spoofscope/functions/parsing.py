"""Parsing of numeric text fields.

Receivers write every measure as text, and the text is dirty: empty fields,
``nan``, ``inf``, junk such as ``1d`` or ``1,5``, padding with spaces or tabs.
A field is a number only when, trimmed of spaces and tabs, it is a plain
decimal (optional sign, digits with optional fraction or a fraction alone,
optional exponent) with a finite value. Everything else becomes NULL.

A plain ``try_cast`` is not enough: Spark accepts ``1d``, ``nan`` and
``Infinity``. The regular expression runs inside the JVM, so parsing stays in
generated code. It also matches the padding, which the cast ignores: trimming
first would make the code for all fields of a row too large to be compiled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole string; "$" would also accept a trailing newline.
DECIMAL_PATTERN = r"\A[ \t]*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"

_INF = float("inf")


def finite(c: Column) -> Column:
    """``c`` when it is a finite double, else NULL (NaN and infinities become NULL)."""
    return F.when(F.abs(c) < F.lit(_INF), c)


def parse_number(c: Column | str) -> Column:
    """Parse a text field into a finite double, NULL when it is not a number."""
    col = F.col(c) if isinstance(c, str) else c
    return finite(F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double")))


def is_number(c: Column | str) -> Column:
    """True when the text field parses as a number (never NULL)."""
    return parse_number(c).isNotNull()
