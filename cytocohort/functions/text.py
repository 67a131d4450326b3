"""Trimming and integer parsing with the semantics of Python's ``str.strip`` and ``int``.

Spark's ``trim`` removes only spaces, so text is stripped with a Unicode-aware
regular expression instead. The class is Unicode white space plus the
separators U+001C to U+001F, which Python also treats as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# An optional sign followed by ASCII digits only.
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming."""
    return clean(c).isNull()


def parse_int(c: Column | str) -> Column:
    """The trimmed value as a 64-bit integer, or NULL when blank or not an integer."""
    t = strip(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def int_is_valid(c: Column | str, allow_blank: bool = True) -> Column:
    """Whether the field parses: blank is valid only when ``allow_blank`` is set."""
    t = strip(c)
    parsed = F.when(t.rlike(_INTEGER), t.try_cast("bigint"))
    if allow_blank:
        return t.isNull() | (t == F.lit("")) | parsed.isNotNull()
    return parsed.isNotNull()
