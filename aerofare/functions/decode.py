"""Lenient text-to-type decoding for delimited exports.

A bad field becomes NULL and its row is kept; nothing here can fail a job,
whatever the session's ANSI setting, because every conversion is guarded by a
pattern and uses ``try_cast``.
"""

from pyspark.sql import Column, functions as F

# The export writes SQL NULL as this two-character marker.
NULL_MARKER = "\\N"

# Optional sign, then digits with an optional fraction, or a bare fraction.
_INTEGRAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Decimal or exponent notation, or the special values NaN and Infinity.
_FLOATING = "^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)$|^NaN$"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF endings).

    A suffix test and a substring, so the line is not scanned by a regex.
    """
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def decode_sql(field: str, target: str) -> str:
    """SQL that decodes the text column ``field`` to ``target`` (string, int, bigint, float, boolean).

    ``\\N`` is NULL for every type. STRING keeps the text as is (an empty
    field stays the empty string). INT and BIGINT take the integer part of
    ``[sign]digits[.fraction]`` if it fits, so ``12.7`` is 12 and ``.5`` is 0;
    spaces, exponents, letters and overflow give NULL. BOOLEAN accepts only
    true and false in any letter case. FLOAT accepts decimal and exponent
    notation, NaN and Infinity, rounded to 32 bits.
    """
    value = f"nullif({field}, r'{NULL_MARKER}')"
    if target == "string":
        return value
    if target in ("int", "bigint"):
        whole = f"substring_index({value}, '.', 1)"
        whole = f"if({whole} IN ('', '+', '-'), '0', {whole})"
        return f"CASE WHEN {value} RLIKE '{_INTEGRAL}' THEN try_cast({whole} AS {target}) END"
    if target == "boolean":
        return f"CASE lower({value}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if target == "float":
        return f"CASE WHEN {value} RLIKE '{_FLOATING}' THEN try_cast({value} AS float) END"
    raise ValueError(f"unsupported declared type: {target}")


def decode_field(field: str, target: str) -> Column:
    """The text column ``field`` decoded to ``target``, as ``decode_sql`` says."""
    return F.expr(decode_sql(field, target))
