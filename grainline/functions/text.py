"""Text comparison in the C locale: only ASCII letters fold."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 26 ASCII capitals and their lower-case forms; accented letters such as
# É are left alone, as the C locale does.
ASCII_UPPER = string.ascii_uppercase
ASCII_LOWER = string.ascii_lowercase


def ascii_lower(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def like(c: str | Column, pattern: str) -> Column:
    """``LIKE`` with ``%`` and ``_`` as the only special characters: a backslash
    matches itself."""
    c = F.col(c) if isinstance(c, str) else c
    return c.like(pattern.replace("\\", "\\\\"))


def like_ascii_ci(c: str | Column, pattern: str) -> Column:
    """``LIKE`` after ASCII-only case folding of both sides."""
    return like(ascii_lower(c), pattern.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER)))
