"""Strict reading of numbers that arrive as text.

Spark's casts trim spaces, round extra decimals and read ``1e3`` as a number.
Here a text is a number of a type only if it is written as one: an optional
minus sign and plain digits, with a point and no more decimals than the type
has for decimals, and within the type's range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = r"^-?[0-9]+\z"


def strict_number(text: Column, dtype: T.DataType) -> Column:
    """``text`` as a number of ``dtype`` (an integer or decimal type), null unless
    it is written as one."""
    if isinstance(dtype, T.DecimalType):
        shape = rf"^-?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?\z" if dtype.scale else _WHOLE
    elif isinstance(dtype, T.IntegralType):
        shape = _WHOLE
    else:
        raise ValueError(f"no number type: {dtype.simpleString()}")
    return F.when(text.rlike(shape), text.try_cast(dtype))


def strict_value(text: Column, dtype: T.DataType) -> Column:
    """``text`` as a value of ``dtype``; strings are taken as they are."""
    return text if isinstance(dtype, T.StringType) else strict_number(text, dtype)


def is_misfit(text: Column, dtype: T.DataType) -> Column:
    """True for a text, not null, that is no value of ``dtype``."""
    return text.isNotNull() & strict_value(text, dtype).isNull()
