"""Column expressions: comfort formulas, clock handling, JSON and text helpers."""

from skymetrics.functions.comfort import dew_point, heat_index, wind_chill, with_comfort_metrics
from skymetrics.functions.clock import (local_reading_time, parse_wall_clock, parse_zulu_text,
                                        wall_clock_key, wall_clock_text, zulu_text)
from skymetrics.functions.jsontext import json_object_text, missing_keys, utf8_text
from skymetrics.functions.text import collapse_spaces, field_label, field_label_text

__all__ = [
    "heat_index", "dew_point", "wind_chill", "with_comfort_metrics",
    "local_reading_time", "parse_wall_clock", "parse_zulu_text", "wall_clock_key",
    "wall_clock_text", "zulu_text",
    "utf8_text", "json_object_text", "missing_keys",
    "collapse_spaces", "field_label", "field_label_text",
]
