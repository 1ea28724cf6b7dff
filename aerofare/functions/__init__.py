"""Column expressions: lenient decoding, date and time parsing, segment fields.

All functions return built-in Spark Column expressions, so they run inside
whole-stage code generation on the executors.
"""

from aerofare.functions.decode import decode_field, strip_cr, NULL_MARKER
from aerofare.functions.dates import parse_date, epoch_to_utc_text
from aerofare.functions.segments import (
    SEGMENT_SEP,
    pieces,
    first_piece,
    piece_count,
    duration_minutes,
)

__all__ = [
    "decode_field",
    "strip_cr",
    "NULL_MARKER",
    "parse_date",
    "epoch_to_utc_text",
    "SEGMENT_SEP",
    "pieces",
    "first_piece",
    "piece_count",
    "duration_minutes",
]
