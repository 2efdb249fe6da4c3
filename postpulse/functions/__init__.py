"""Scalar column expressions shared by the operators (all built-in, JVM-side)."""

from postpulse.functions.columns import (
    display_number,
    display_time,
    epoch_second_from_ms,
    floor_to,
    is_count_text,
    json_field_type,
    mention_line,
    or_zero,
    row_id,
    trim_space,
)

__all__ = [
    "display_number",
    "display_time",
    "epoch_second_from_ms",
    "floor_to",
    "is_count_text",
    "json_field_type",
    "mention_line",
    "or_zero",
    "row_id",
    "trim_space",
]
