"""Column expressions shared by batch and streaming jobs."""

from faresight.functions.parsing import (
    RIDE_SCHEMA,
    decode_ride,
    parse_decimal,
    parse_event_time,
    parse_integer,
)

__all__ = ["RIDE_SCHEMA", "decode_ride", "parse_decimal", "parse_event_time", "parse_integer"]
