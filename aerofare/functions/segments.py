"""Helpers for the per-segment fields, which join one value per flight with ``||``."""

from pyspark.sql import Column, functions as F

# Separator between per-segment values inside one field.
SEGMENT_SEP = "||"
_SEP_PATTERN = r"\|\|"

# Duration text: P, optional days, T, optional days, hours and minutes
# (P1DT2H and PT1D2H are both read as one day and two hours).
_DURATION = r"^P(?:([0-9]{1,9})D)?T(?:([0-9]{1,9})D)?(?:([0-9]{1,9})H)?(?:([0-9]{1,9})M)?$"


def pieces(field: Column) -> Column:
    """Array of the segment values; NULL for NULL, one empty piece for ''."""
    return F.split(field, _SEP_PATTERN, -1)


def first_piece(field: Column) -> Column:
    """Value of the first segment (the text before the first ``||``)."""
    return F.substring_index(field, SEGMENT_SEP, 1)


def piece_count(field: Column) -> Column:
    """Number of segment values in a field; NULL for NULL.

    Explicit, because ``size`` of NULL is -1 when ANSI mode is off.
    """
    return F.when(field.isNotNull(), F.size(pieces(field)))


def duration_minutes(text: Column) -> Column:
    """Minutes of a ``PT5H30M`` / ``P1DT2H`` style duration, NULL if malformed
    (``PT`` alone has no part and is malformed)."""
    ok = F.regexp_like(text, F.lit(_DURATION)) & (text != "PT")

    def part(i):
        raw = F.regexp_extract(text, _DURATION, i)
        return F.when(raw == "", F.lit(0)).otherwise(raw.try_cast("bigint"))

    minutes = (part(1) + part(2)) * 1440 + part(3) * 60 + part(4)
    return F.when(ok, minutes.try_cast("int"))
