"""Text normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITE_SPACE_CODES += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_spaces(text: Column) -> Column:
    """Collapse repeated spaces and trim both ends."""
    return F.trim(
        F.when(text.contains("  "), F.regexp_replace(text, " +", " ")).otherwise(text)
    )


def fold(text: Column) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return F.lower(F.trim(text))


def to_lower_alphanumeric(text: Column) -> Column:
    """Lowercase text and keep only ASCII letters and digits."""
    return F.regexp_replace(
        F.lower(text), f"[^{string.ascii_lowercase}{string.digits}]+", ""
    )


def digest(text: Column | str) -> Column:
    """Return a 128-bit MD5 hash for equality checks, to avoid shuffling long strings."""
    return F.unhex(F.md5(text))
