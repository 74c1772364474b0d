"""String helpers that follow browser semantics for whitespace and length."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    encode,
    length,
    lit,
    octet_length,
    shiftright,
    translate,
)

# The 25 characters that ECMAScript defines as whitespace or line terminators.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
# The same characters, for use inside a regex character class.
WHITESPACE_CLASS = (
    r"\t-\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def null_to_empty(value: Column) -> Column:
    """Replace null with the empty string, which is the value of an untouched form control."""
    return coalesce(value, lit(""))


def trim_value(value: Column) -> Column:
    """Strip leading and trailing whitespace, including characters that SQL's ``trim`` ignores."""
    return btrim(value, lit(WHITESPACE))


def is_blank(value: Column) -> Column:
    """Check whether a value is empty or contains only whitespace."""
    return ~value.rlike(f"[^{WHITESPACE_CLASS}]")


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def is_ascii(value: Column) -> Column:
    """Check whether a value contains only ASCII characters."""
    return octet_length(value) == length(value)


def utf16_length(value: Column) -> Column:
    """Return the length in UTF-16 code units, where an emoji counts as two."""
    return shiftright(octet_length(encode(value, "UTF-16BE")), 1)
