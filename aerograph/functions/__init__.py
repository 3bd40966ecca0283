"""Column expressions shared by the queries; all are built-in Spark functions."""

from aerograph.functions.expressions import (
    format_array,
    format_label,
    haversine_miles,
    null_text,
    south_west,
)

__all__ = ["format_array", "format_label", "haversine_miles", "null_text", "south_west"]
