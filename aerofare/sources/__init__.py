"""Sources and sinks: table reads, raw export lines, landing and layer storage."""

from aerofare.sources.tables import read_table, path_exists, is_complete, SUCCESS_MARKER
from aerofare.sources.raw import (
    decode_text,
    decode_lines,
    decode_export_lines,
    land_raw_exports,
    read_landed,
    preview_raw_lines,
    register_bronze_table,
)

__all__ = [
    "read_table",
    "path_exists",
    "is_complete",
    "SUCCESS_MARKER",
    "decode_text",
    "decode_lines",
    "decode_export_lines",
    "read_landed",
]
