"""Coercion of loaded values to declared staging types and widths.

Every rule is one SQL expression over a column's name, so a whole record is
coerced by built-in operations and its plan is quick to build.  ``typed_value``
gives the converted value and ``rejection`` the reason against it (``too_long`` or
``invalid_value``, NULL when the value is accepted).

* Text is never trimmed or case-folded; a declared width counts characters.
* A numeric field accepts plain decimal or scientific notation only: no type
  suffix, hexadecimal digits or surrounding space.
* Integer targets accept integral numbers (``"39"`` and ``39.0`` alike) in
  range; anything else non-empty is invalid.
* Decimal targets round half away from zero to their scale, from the number's
  text (a double converts from its shortest decimal text).
* ``""`` in a numeric field is NULL, as is NULL itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import INVALID_VALUE, TOO_LONG
from ..schemas import Column as Spec

_INT_RANGE = {
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.ByteType: (-(2**7), 2**7 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}

#: A number as text.  Casts alone would also take "39d", "0x1p5" and " 39 ".
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _present(value: str, source: T.DataType) -> str:
    # "" in a numeric field is NULL
    return f"{value} <> ''" if isinstance(source, T.StringType) else f"{value} IS NOT NULL"


def _integral(value: str, source: T.DataType, target: T.DataType) -> str:
    lo, hi = _INT_RANGE[type(target)]
    name = target.simpleString()
    if isinstance(source, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return f"CASE WHEN {value} BETWEEN {lo} AND {hi} THEN CAST({value} AS {name}) END"
    if isinstance(source, T.DecimalType):
        return (
            f"CASE WHEN {value} = floor({value}) AND {value} BETWEEN {lo} AND {hi} THEN CAST({value} AS {name}) END"
        )
    # Text or floating point: integral values in range only.  Exact integer
    # text is cast directly so that large values keep every digit.
    text = f"CAST({value} AS STRING)"
    number = f"TRY_CAST({text} AS DOUBLE)"
    return (
        f"coalesce(TRY_CAST({text} AS {name}), CASE WHEN NOT isnan({number}) AND {number} = floor({number})"
        f" AND {number} BETWEEN {lo} AND {hi} THEN CAST({number} AS {name}) END)"
    )


def typed_value(name: str, source: T.DataType, spec: Spec) -> Column:
    """The column ``name`` of type ``source`` converted to the declared type;
    NULL when absent or invalid."""
    value, target = _quoted(name), spec.dtype
    if isinstance(target, T.StringType):
        return F.expr(f"CAST({value} AS STRING)")
    if isinstance(target, T.DecimalType):
        typed = f"TRY_CAST({value} AS {target.simpleString()})"
    else:
        typed = _integral(value, source, target)
    given = _present(value, source)
    if isinstance(source, T.StringType):
        given += f" AND {value} RLIKE r'{_PLAIN_NUMBER}'"
    return F.expr(f"CASE WHEN {given} THEN {typed} END")


def rejection(name: str, typed: str, source: T.DataType, spec: Spec) -> Column:
    """The reason why the value of column ``name`` is rejected (``too_long``,
    ``invalid_value``) or NULL; ``typed`` is the column that holds its ``typed_value``."""
    if isinstance(spec.dtype, T.StringType):
        if spec.width is None:
            return F.lit(None).cast("string")
        return F.expr(f"CASE WHEN char_length({_quoted(typed)}) > {spec.width} THEN '{TOO_LONG}' END")
    given = _present(_quoted(name), source)
    return F.expr(f"CASE WHEN {given} AND {_quoted(typed)} IS NULL THEN '{INVALID_VALUE}' END")
